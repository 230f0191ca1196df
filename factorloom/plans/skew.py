"""Skew-resistant joins and running aggregates for data with hot keys.

Sampling only determines how the work is partitioned. Results are always computed from all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from factorloom.functions.columns import column, quote_identifier
from factorloom.plans.lineage import materialize
from factorloom.settings import HOT_KEY_ROWS

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# A key is hot above half the average partition size. Each salt bucket targets a quarter of it.
_HOT_KEY_FRACTION = 1 / 2
_SALT_BUCKET_FRACTION = 1 / 4
# Sampling is skipped if a table is too small to contain a hot key, even at this row size.
_MIN_BYTES_PER_ROW = 8
# Maximum on-disk bytes of the build side per task in a shuffled hash join.
_TASK_HASH_BYTES = 16 * 2**20
# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


class HotKeys(NamedTuple):
    """A table's hot keys, identified by 64-bit hash, and the number of salt buckets for each."""

    key_hash: str
    salts: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.salts)

    def marked(self, df: DataFrame) -> DataFrame:
        """Add the salt count ``_salts`` (1 for non-hot keys) to any table with the key columns."""
        if not self:
            return df.withColumn("_salts", F.lit(1))
        # Safe to broadcast: there are at most two hot keys per target partition.
        salt_counts = pa.table(
            {"_hot": list(self.salts), "_salts": list(self.salts.values())}
        )
        salt_counts_df = F.broadcast(df.sparkSession.createDataFrame(salt_counts))
        joined_df = df.join(salt_counts_df, F.expr(f"{self.key_hash} = _hot"), "left")
        return joined_df.withColumn("_salts", F.expr("coalesce(_salts, 1)")).drop(
            "_hot"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        marked = self.marked(df)
        return marked.filter("_salts = 1").drop("_salts"), marked.filter(
            "_salts > 1"
        ).drop("_salts")


@dataclass(frozen=True)
class _KeyColumn:
    """A cache key wrapping a table's key hashes, compared by plan hash and estimated size."""

    plan: int
    size: int
    hashes: DataFrame = field(compare=False)


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: the table's file size, or a huge value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """The bytes that ``spark.sql.autoBroadcastJoinThreshold`` allows."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df`` is known to be within :func:`broadcast_threshold`."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table small enough to be read by one task, to parallelize costly row work."""
    if estimated_bytes(df) > _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column(key))


def find_hot_keys(df: DataFrame, keys: Sequence[str], parts: int) -> HotKeys:
    """Find the keys that would cause skew when shuffling ``df`` into ``parts`` partitions.

    Up to sampling error, a key is hot if its row count exceeds half the average partition size and
    is at least ``HOT_KEY_ROWS``. There are at most ``2 * parts`` hot keys and ``6 * parts`` salts
    in total. Results are cached, so an input is sampled once even if several joins use it.
    """
    types = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quote_identifier(k)} AS {types[k]})' for k in keys)})"
    min_rows = HOT_KEY_ROWS.of(df.sparkSession)
    size_bytes = estimated_bytes(df)
    if parts == 1 or size_bytes < min_rows * _MIN_BYTES_PER_ROW:
        return HotKeys(key_hash, {})
    hashes = df.selectExpr(f"{key_hash} AS hash")
    source = _KeyColumn(hashes.semanticHash(), size_bytes, hashes)
    return HotKeys(key_hash, _estimate_salt_counts(source, parts, min_rows))


@lru_cache(maxsize=32)
def _estimate_salt_counts(
    source: _KeyColumn, parts: int, fewest_rows: int
) -> dict[int, int]:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / fewest_rows)
    frequent_keys = (
        source.hashes.sample(fraction, seed=0)
        .rollup("hash")
        .count()
        .filter(F.col("count") >= round(fewest_rows * fraction))
        .orderBy(F.desc("count"), "hash")
        .limit(math.ceil(parts / _HOT_KEY_FRACTION) + 1)
    )
    counts = dict(frequent_keys.collect())
    rows_per_partition = counts.pop(None, 0) / parts
    return {
        key: min(parts, math.ceil(count / (_SALT_BUCKET_FRACTION * rows_per_partition)))
        for key, count in counts.items()
        if count > _HOT_KEY_FRACTION * rows_per_partition
    }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    A small lookup table is broadcast. Otherwise both sides are shuffled. Hot keys are salted in
    proportion to their row counts, and only their lookup rows are replicated, once per salt.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_from: a cheaper DataFrame to sample for hot keys, such as ``df`` before a join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    num_partitions = shuffle_partitions(df)
    hot_keys = find_hot_keys(
        df if keys_from is None else keys_from, keys, num_partitions
    )
    # A shuffled hash join avoids a sort, but its hash table cannot spill to disk.
    fits_hash = estimated_bytes(lookup_df) <= num_partitions * _TASK_HASH_BYTES
    if hot_keys:
        df, lookup_df = _salt_join_inputs(df, lookup_df, hot_keys, num_partitions)
        keys.append("_salt")
    return df.join(
        lookup_df.hint("shuffle_hash") if fits_hash else lookup_df, keys, how
    ).drop("_salt")


def _salt_join_inputs(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Repartition both join inputs by a new ``_salt`` column that holds the target partition id.

    The salt of a hot-key row is derived from its source partition. This spreads even duplicate
    rows and, unlike a random salt, is deterministic across task retries.
    """

    def salt_and_repartition(input_df: DataFrame, salt_expr: str) -> DataFrame:
        task_id = F.expr(
            f"int((pmod({hot_keys.key_hash}, {num_tasks}) + _salt) % {num_tasks})"
        )
        salted_df = (
            hot_keys.marked(input_df)
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_salts")
        )
        return salted_df.withColumn("_salt", task_id).repartitionById(
            num_tasks, "_salt"
        )

    return (
        salt_and_repartition(df, "spark_partition_id() % _salts"),
        salt_and_repartition(lookup_df, "explode(sequence(0, _salts - 1))"),
    )


def add_group_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add each row's 0-based position within its group."""
    return add_preceding_sum(df, F.lit(1), group_by, order_by, name)


def add_preceding_sum(
    df: DataFrame,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group; 0 for the first row."""

    def add_null_safe(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _aggregate_preceding(
        df, value, F.sum, add_null_safe, group_by, order_by, name
    )


def add_preceding_min(
    df: DataFrame,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add the minimum ``value`` over the preceding rows in each group; null for the first row."""
    return _aggregate_preceding(df, value, F.min, F.least, group_by, order_by, name)


def _aggregate_preceding(
    df: DataFrame,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a running aggregate of ``value`` over the preceding rows in each group.

    Non-hot groups use a single window. Hot groups are range-partitioned by ``order_by``, and the
    window result within each range is combined with the aggregate of the preceding ranges.
    """
    keys = [column(key) for key in group_by]
    group_agg = combine(
        aggregate(value).over(_preceding_rows_window(keys, order_by)), F.lit(None)
    )
    num_ranges = shuffle_partitions(df)
    hot_keys = find_hot_keys(df, group_by, num_ranges)
    if not hot_keys:
        return df.withColumn(name, group_agg)

    # Range boundaries are sampled, so materialize to ensure that both uses see the same ranges.
    non_hot_df, hot_df = hot_keys.split(df)
    ranged_df = materialize(
        hot_df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(num_ranges, *keys, *order_by, "_range")
        .withColumn("_range", F.spark_partition_id())
    )
    carry_df = (
        ranged_df.groupBy("_range", F.struct(*keys).alias("_group"))
        .agg(aggregate(value).alias("_carry"))
        .withColumn(
            "_carry",
            aggregate(F.col("_carry")).over(
                _preceding_rows_window(["_group"], ["_range"])
            ),
        )
    )
    range_agg = aggregate(value).over(
        _preceding_rows_window([*keys, "_range"], order_by)
    )
    hot_result_df = (
        ranged_df.repartitionById(num_ranges, "_range")
        .withColumns({name: range_agg, "_group": F.struct(*keys)})
        # Safe to broadcast: at most one row per range plus one per hot group.
        .join(F.broadcast(carry_df), ["_range", "_group"])
        .withColumn(name, combine(F.col(name), F.col("_carry")))
        .drop("_range", "_group", "_carry")
    )
    return non_hot_df.withColumn(name, group_agg).unionByName(hot_result_df)


def _preceding_rows_window(
    keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
