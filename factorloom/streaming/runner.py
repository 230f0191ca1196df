"""Streaming file sources and exactly-once micro-batch processing."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorloom.plans.lineage import scratch_scope
from factorloom.settings import overridden
from factorloom.sources import filesystem
from factorloom.sources.committed import CommittedFolder

# Use RocksDB so that state that grows with the data is stored on executor disks, not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream a directory of Parquet files, or read a single file as one micro-batch."""
    path = str(path)
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and glob patterns.
        directory, filename = posixpath.split(path)
        path = posixpath.join(directory, f"{{{filename}}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start(
    stream: DataFrame,
    target: CommittedFolder,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its commit name.

    ``process_batch`` must commit to ``target`` under that name as its last step. The checkpoint is
    also stored in ``target``. On restart Spark replays the unfinished batch, which is skipped if
    it has already been committed.

    Args:
        interval: the trigger interval, such as ``"1 minute"``. If omitted, the query stops after
            processing all available data.
        stateful: whether the stream aggregates, in which case each batch holds the updated rows.
    """
    spark = stream.sparkSession

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        commit_name = f"batch-{batch_id}"
        if not target.has(commit_name):
            with scratch_scope(spark):
                process_batch(batch_df, commit_name)
        elif stateful:
            # Force evaluation: the state store is only updated when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", filesystem.child(target.path, "_progress"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with ExitStack() as stack:
        for key, value in _ROCKSDB_STATE_CONF.items():
            if stateful and spark.conf.get(key, None) is None:
                stack.enter_context(overridden(spark, key, value))
        return writer.start()
