"""Fault-tolerant lineage truncation that survives executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources import filesystem
from factorloom.sources.filesystem import child

CHECKPOINT_DIR = "spark.checkpoint.dir"

_lock = threading.RLock()
_scratch_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="factorloom-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that outlives the application."""
    return child(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, deleted on application or scope exit."""
    if scope_dir := _scope.get():
        return child(scope_dir, uuid.uuid4().hex)
    cache_key = (spark.sparkContext.applicationId, get_shared_dir(spark))
    with _lock:
        if cache_key not in _scratch_folders:
            scratch_dir = new_output_path(spark, "scratch")
            filesystem.create_temporary_folder(spark, scratch_dir)
            _scratch_folders[cache_key] = scratch_dir
    return child(_scratch_folders[cache_key], uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Required for jobs that run indefinitely."""
    scope_dir = new_scratch_path(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_dir(spark, scope_dir)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result in a scratch table.

    Unlike a checkpoint, a table supports column pruning and gives the planner size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession))


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize`, then delete the upstream shuffle files.

    Spark otherwise keeps them until garbage collection, using disk space the next large step needs.
    """
    spark = rows.sparkSession
    jrdd = rows._jdf.queryExecution().toRdd()
    jdf = spark._jsparkSession.internalCreateDataFrame(jrdd, rows._jdf.schema(), False)
    materialized_df = materialize(DataFrame(jdf, spark))
    jrdd.cleanShuffleDependencies(True)
    return materialized_df


def clean_shuffles(rows: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that has been computed and is no longer needed."""
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


class RollingCheckpoint:
    """Keeps only the latest checkpoint of a loop, deleting the files of the previous one."""

    def __init__(self) -> None:
        self._latest: DataFrame | None = None

    def take(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` to the shared directory and return them with truncated lineage."""
        get_shared_dir(rows.sparkSession)
        checkpointed_df = rows.checkpoint()
        self.release()
        self._latest = checkpointed_df
        return checkpointed_df

    def take_and_free(self, rows: DataFrame) -> DataFrame:
        """Run :meth:`take`, then delete the upstream shuffle files."""
        checkpointed_df = self.take(rows)
        clean_shuffles(rows)
        return checkpointed_df

    def release(self) -> None:
        """Delete the latest checkpoint's files, invalidating the result of the last ``take``."""
        if self._latest is not None:
            path_option = (
                self._latest._jdf.queryExecution().logical().rdd().getCheckpointFile()
            )
            if path_option.isDefined():
                _delete_scratch_dir(self._latest.sparkSession, path_option.get())
            self._latest = None


def _delete_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named directory that this module created during this run."""
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
