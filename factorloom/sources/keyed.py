"""Committed Parquet tables with one row per key, for jobs that upsert a few rows at a time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.sources.committed import Commit, CommittedFolder
from factorloom.sources.filesystem import child, create_marker, list_names

_SNAPSHOT = "snapshot"
# Directory containing one empty file whose name is the table's partition count.
_PART_COUNT = "_parts"
_PART = "_part"
_FEWEST_PARTS = 8


class KeyedTable(CommittedFolder):
    """A merge-on-read table with one row per non-null key, hash-partitioned by key.

    An upsert writes only the changed rows, and reads return the latest row per key. A partition
    with more than ``snapshot_every`` writes is compacted into a snapshot, which later reads start
    from. A job therefore reads and rewrites only the partitions containing its keys, with a
    bounded number of files per partition.

    Args:
        parts: number of partitions, fixed by the first write. Defaults to one per cluster core,
            with a minimum of 8.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 8,
        parts: int | None = None,
    ):
        require_at_least(1, snapshot_every=snapshot_every, parts=parts)
        super().__init__(spark, path)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._wanted_parts = parts
        self._parts_written: dict[Commit, set[int]] = {}

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys. No-op if ``name`` is already committed."""
        if name == _SNAPSHOT:
            raise ValueError(f"the name {name!r} is reserved")
        if self.has(name):
            return
        if not list_names(self.spark, child(self.path, _PART_COUNT)):
            num_cores = self.spark.sparkContext.defaultParallelism
            num_partitions = self._wanted_parts or max(num_cores, _FEWEST_PARTS)
            create_marker(
                self.spark, child(self.path, _PART_COUNT, str(num_partitions))
            )
        partitions = self._write(name, rows)
        commits = self.commits()
        to_compact = [
            p
            for p in partitions
            if len(self._folders(commits, p)) > self.snapshot_every
        ]
        if to_compact:
            self._write(_SNAPSHOT, self._current(commits, to_compact))

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current rows, or the rows immediately after the upsert named ``as_of``."""
        commits = self._up_to(as_of)
        return self._current(commits, range(self._part_count()))

    def fetch(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``, reading only their partitions."""
        commits = self._up_to(None)
        keys = lookup_df.select(self.keys)
        partitions = keys.select(self._part_of_key()).distinct().collect()
        paths = [
            path
            for (partition,) in partitions
            for path in self._folders(commits, partition)
        ]
        if not paths:
            return self._current(commits[:1], self._parts_of(commits[0])).limit(0)
        return self._newest(
            self.spark.read.parquet(*paths).join(keys, self.keys, "left_semi")
        )

    def changes(self, name: str) -> DataFrame:
        """Return the rows written by the upsert ``name``."""
        commit = self._up_to(name)[-1]
        return self._current([commit], self._parts_of(commit))

    def _current(self, commits: list[Commit], parts: Iterable[int]) -> DataFrame:
        partition_paths = [paths for p in parts if (paths := self._folders(commits, p))]
        base_df = self.spark.read.parquet(
            *(paths[-1] for paths in partition_paths)
        ).drop("_commit")
        if delta_paths := [path for paths in partition_paths for path in paths[:-1]]:
            changes = self._newest(self.spark.read.parquet(*delta_paths))
            unchanged = base_df.join(changes, self.keys, "left_anti")
            return unchanged.unionByName(changes).select(base_df.columns)
        return base_df

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*rows.drop(*self.keys, "_commit").columns)
        latest = rows.groupBy(self.keys).agg(
            F.max_by(values, "_commit").alias("_newest")
        )
        return latest.select(*self.keys, "_newest.*")

    def _write(self, name: str, rows: DataFrame) -> set[int]:
        """Commit ``rows`` and return the ids of the partitions written."""
        with self.commit(name) as commit:
            rows = rows.withColumn("_commit", F.lit(commit.number))
            partitioned = rows.withColumn(_PART, self._part_of_key())
            writer = partitioned.repartitionById(
                self._part_count(), _PART
            ).write.partitionBy(_PART)
            writer.parquet(commit.folder)
            if not self._parts_of(commit):
                # An empty write must still record its schema.
                rows.limit(0).write.parquet(child(commit.folder, f"{_PART}=0"))
                self._parts_written[commit] = {0}
        return self._parts_of(commit)

    def _folders(self, commits: list[Commit], partition: int) -> list[str]:
        """Return a partition's directories, from the newest back to its latest snapshot."""
        paths = []
        for commit in reversed(commits):
            if partition in self._parts_of(commit):
                paths.append(child(commit.folder, f"{_PART}={partition}"))
                if commit.name == _SNAPSHOT:
                    break
        return paths

    def _parts_of(self, commit: Commit) -> set[int]:
        if commit not in self._parts_written:
            entries = (
                name.partition("=") for name in list_names(self.spark, commit.folder)
            )
            self._parts_written[commit] = {
                int(value) for key, _, value in entries if key == _PART
            }
        return self._parts_written[commit]

    def _part_count(self) -> int:
        return int(list_names(self.spark, child(self.path, _PART_COUNT))[0])

    def _part_of_key(self) -> Column:
        """Compute the partition id, hashing keys as strings so integer width does not matter."""
        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in self.keys))
        return F.pmod(key_hash, F.lit(self._part_count())).cast("int")

    def _up_to(self, name: str | None) -> list[Commit]:
        commits = self.commits()
        names = [commit.name for commit in commits]
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no complete write")
        if name is not None and name not in names:
            raise KeyError(f"{self.path} has no upsert named {name!r}")
        return commits if name is None else commits[: names.index(name) + 1]
