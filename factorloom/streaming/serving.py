"""Streaming scoring and error monitoring for a fixed model.

Joins run inside each micro-batch, where they can measure their inputs and salt hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.factors import Factorization
from factorloom.operators.metrics import error_aggregates, relative_error
from factorloom.operators.ratings import usable
from factorloom.operators.scoring import score_requests, residuals
from factorloom.sources.committed import AppendTable
from factorloom.sources.keyed import KeyedTable
from factorloom.streaming.runner import start


def score_request_stream(
    requests: DataFrame,
    model: Factorization,
    target: AppendTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each request to ``target`` exactly once, with its ``status`` and ``prediction``."""

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        target.append(commit_name, score_requests(batch_df, model))

    return start(requests, target, process_batch, interval)


def monitor_error(
    ratings: DataFrame,
    model: Factorization,
    period: Column,
    is_late: Column,
    metrics_table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the model's relative error per ``period`` into a table keyed by that column.

    Late rows are counted but not scored. Lateness is a per-row predicate rather than a
    watermark, so the metrics do not depend on micro-batch boundaries.
    """

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        sums = (
            residuals(batch_df, model, "left")
            .withColumn("residual", F.expr("if(late, NULL, residual)"))
            .groupBy("period")
            .agg(
                F.count_if("late").alias("late_rows"),
                F.expr("count_if(NOT late AND residual IS NULL) AS unscored_rows"),
                *error_aggregates(),
            )
        )
        if metrics_table.exists():
            existing = metrics_table.read().select(
                "period", F.struct("*").alias("earlier")
            )
            totals = [
                f"{c} + coalesce(earlier.{c}, 0) AS {c}"
                for c in sums.drop("period").columns
            ]
            sums = sums.join(existing, "period", "left").selectExpr("period", *totals)
        metrics_table.upsert(commit_name, sums.select("*", relative_error()))

    late = F.coalesce(is_late, F.lit(False)).alias("late")
    valid_ratings = usable(ratings).select(
        "user", "item", "rating", period.alias("period"), late
    )
    return start(
        valid_ratings.filter("period IS NOT NULL"),
        metrics_table,
        process_batch,
        interval,
    )
