"""Streaming updates that refit each user's factor vector to their full rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions import vectors
from factorloom.operators.factors import collect_gram, cross_product, sweep_features
from factorloom.operators.ratings import usable
from factorloom.plans.lineage import materialize
from factorloom.sources.keyed import KeyedTable
from factorloom.streaming.runner import start


def maintain_user_factors(
    ratings: DataFrame,
    item_factors: DataFrame,
    rank: int,
    target: KeyedTable,
    sweeps: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Refit user factors against fixed item factors and upsert them into a table keyed by ``id``.

    Each refit starts from a zero vector and needs only the user's rating-weighted sum of item
    vectors. The table stores that sum as ``products``, so past ratings are never reread. Ratings
    of unknown items are ignored.
    """
    item_gram = collect_gram(item_factors, rank)

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        sums = cross_product(batch_df, item_factors, "user", rank, how="inner")
        if target.exists():
            sums = materialize(sums)
            existing = target.fetch(sums).selectExpr(
                "id", "entries AS counted", "products AS summed"
            )
            totals = vectors.vector(
                f"products[{j}] + coalesce(summed[{j}], 0)" for j in range(rank)
            )
            sums = sums.join(existing, "id", "left").select(
                "id",
                F.expr("entries + coalesce(counted, 0) AS entries"),
                totals.alias("products"),
            )
        initial = sums.withColumn("features", vectors.zeros(rank))
        target.upsert(
            commit_name,
            initial.withColumn("features", sweep_features(item_gram, sweeps)),
        )

    return start(
        usable(ratings).select("user", "item", "rating"),
        target,
        process_batch,
        interval,
    )
