"""Streaming ingestion into the training input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.plans.lineage import materialize
from factorloom.sources.committed import AppendTable
from factorloom.sources.deliveries import land_lines
from factorloom.sources.keyed import KeyedTable
from factorloom.streaming.runner import start


def ingest_rating_lines(
    lines: DataFrame,
    ratings: AppendTable,
    quarantine: AppendTable,
    header: bool,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse streamed lines, appending valid rows to ``ratings`` and rejects to ``quarantine``."""

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        parsed = land_lines(batch_df, header)
        quarantine.append(commit_name, parsed.rejected)
        ratings.append(commit_name, parsed.accepted)

    return start(lines, ratings, process_batch, interval)


def count_events(
    events: DataFrame, matrix: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``events`` count and ``last_time`` in a table keyed by user and item.

    The stream has the columns ``event_id``, ``user``, ``item`` and ``time``. Duplicates can arrive
    arbitrarily late, so there is no watermark and event ids stay in the state store indefinitely.
    """
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. The arrival time
    # is the batch timestamp, even on replay, so an event is new if it has only one arrival time.
    deduplicated = (
        events.dropna(subset=["user", "item"])
        .withColumn("arrival", F.current_timestamp())
        .groupBy("event_id", "user", "item", "time")
        .agg(F.expr("min(arrival) = max(arrival) AS is_new"))
    )

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        updates = batch_df.filter("is_new")
        updates = updates.selectExpr(
            "user", "item", "1L AS events", "time AS last_time"
        )
        if matrix.exists():
            updates = materialize(updates)
            updates = updates.unionByName(matrix.fetch(updates))
        agg_exprs = F.sum("events").alias("events"), F.max("last_time").alias(
            "last_time"
        )
        matrix.upsert(commit_name, updates.groupBy("user", "item").agg(*agg_exprs))

    return start(deduplicated, matrix, process_batch, interval, stateful=True)
