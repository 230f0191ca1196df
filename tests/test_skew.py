"""Tests that hot keys are split across tasks and results match the standard join or window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from factorloom.plans.skew import (
    add_group_position,
    find_hot_keys,
    lookup_join,
    add_preceding_min,
)
from factorloom.settings import overridden
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are duplicates with key 0, and a sixth have a null key."""
    return spark.range(3000, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN int(id % 500) END AS key",
        "if(id % 3 = 0, 7, id * 7919 % 1000) AS value",
    )


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr("id AS key", "string(id) AS name")


def max_rows_per_task(df):
    with overridden(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(count["counts"].as_py() for count in partition_ids.value_counts())


def test_only_frequent_keys_are_hot(rows, large_scale):
    hot_keys = find_hot_keys(rows, ["key"], parts=8)
    assert collect_sorted_rows(hot_keys.split(rows)[1].select("key").distinct()) == [
        (None,),
        (0,),
    ]


def test_uniformly_distributed_keys_are_not_hot(spark, large_scale):
    uniform_df = spark.range(80_000).selectExpr("id % 800 AS key")
    assert not find_hot_keys(uniform_df, ["key"], parts=200)


@pytest.mark.parametrize("parts", [20, 200])
def test_salt_counts_scale_with_key_frequency_and_are_bounded(
    spark, large_scale, parts
):
    skewed_df = spark.range(1, 2**16).selectExpr("int(log2(id) * 4) AS key")
    salt_counts_df = find_hot_keys(skewed_df, ["key"], parts).marked(
        skewed_df.groupBy("key").count()
    )
    salt_counts = [row["_salts"] for row in salt_counts_df.orderBy("count").collect()]
    assert (
        salt_counts == sorted(salt_counts)
        and salt_counts[0] == 1
        and len(set(salt_counts)) > 5
    )
    assert sum(salt_counts) - len(salt_counts) <= 6 * parts


def test_hot_keys_are_cached_for_equivalent_inputs(rows, large_scale):
    first, second = (
        find_hot_keys(rows.filter("value >= 0"), ["key"], 8) for _ in range(2)
    )
    assert first and first.salts is second.salts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(rows, names, large_scale, how):
    assert collect_sorted_rows(
        lookup_join(rows, names, "key", how)
    ) == collect_sorted_rows(rows.join(names, "key", how))


def test_lookup_join_splits_hot_keys_across_tasks(rows, names, large_scale):
    assert max_rows_per_task(rows.join(names, "key", "left")) > 1000
    assert max_rows_per_task(lookup_join(rows, names, "key", "left")) < 500


def test_lookup_join_respects_broadcast_threshold(spark, rows, names):
    def get_physical_plan():
        return (
            lookup_join(rows, names, "key", "left")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_physical_plan()
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "100"):
        assert "Broadcast" not in get_physical_plan()


def test_group_positions_are_contiguous_across_hot_key_ranges(rows, large_scale):
    order_by = [F.desc("value")]
    result_df = add_group_position(rows, ["key"], order_by, "position")
    expected_position = (
        F.row_number().over(Window.partitionBy("key").orderBy(order_by)) - 1
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        rows.withColumn("position", expected_position)
    )
    assert max_rows_per_task(result_df) < 700


def test_running_minimum_propagates_across_ranges(spark, large_scale):
    df = spark.range(500).selectExpr(
        "1 AS key", "id", "1000 - id + id * 7919 % 90 AS value"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = add_preceding_min(df, F.col("value"), ["key"], ["id"], "least")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.withColumn("least", F.min("value").over(preceding_window))
    )
