"""Reports over a table of logged runs, in which a failed run has a null ``relative_error``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.plans.skew import add_group_position, lookup_join, add_preceding_min


def summarize_runs(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate run statistics for each non-null grouping key ``by``.

    Returns the ``runs`` and ``failed`` counts and, over successful runs, the minimum, mean and
    standard deviation of the error and the exact median training time.
    """
    by = list(by)
    stats = runs.groupBy(by).agg(
        F.count("*").alias("runs"),
        F.count_if(F.isnull("relative_error")).alias("failed"),
        F.min("relative_error").alias("best_error"),
        F.avg("relative_error").alias("mean_error"),
        F.stddev_samp("relative_error").alias("error_stddev"),
    )
    # Use row numbers because Spark's exact median collects all of a group's values in one task.
    durations = runs.filter("relative_error IS NOT NULL").select(*by, "train_ms")
    ranked = add_group_position(durations, by, ["train_ms"], "position")
    last_positions = stats.selectExpr(*by, "runs - failed - 1 AS last")
    medians = (
        lookup_join(ranked, last_positions, by, keys_from=durations)
        .filter("position IN (last div 2, (last + 1) div 2)")
        .groupBy(by)
        .agg(F.avg("train_ms").alias("median_ms"))
    )
    return stats.join(medians, by, "left")


def find_pareto_frontier(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the runs that are Pareto-optimal in training time and error for each non-null
    grouping key ``by``.

    A non-dominated run has the lowest error for its training time and a lower error than every
    faster run. A running minimum finds these runs without pairwise comparisons.
    """
    successful_runs = runs.filter("relative_error IS NOT NULL")
    join_keys = [*by, "train_ms", "relative_error"]
    best_per_time = successful_runs.groupBy(*by, "train_ms").agg(
        F.min("relative_error").alias("relative_error")
    )
    frontier = (
        add_preceding_min(
            best_per_time, F.col("relative_error"), by, ["train_ms"], "best_faster"
        )
        .filter("best_faster IS NULL OR relative_error < best_faster")
        .select(join_keys)
    )
    return lookup_join(successful_runs, frontier, join_keys, "left_semi").select(
        runs.columns
    )
