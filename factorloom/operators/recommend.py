"""Top-k recommendations, nearest-neighbour search and ranking metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions import vectors
from factorloom.operators.factors import Factorization
from factorloom.operators.matrix import distinct_ids, other_side
from factorloom.plans.lineage import materialize
from factorloom.plans.search import top_matches
from factorloom.plans.search_tasks import Similarity
from factorloom.plans.skew import lookup_join


def recommend(
    model: Factorization,
    seen: DataFrame,
    side: str = "user",
    count: int = 10,
    *,
    tolerance: float = 0.0,
    with_zero_scores: bool = False,
    stream_shards: bool = False,
) -> DataFrame:
    """Return the top ``count`` unseen candidates with a positive score for each id of ``side``.

    Each row has both ids, a 1-based ``place`` and a ``score``. Ties go to the smaller candidate id.

    Args:
        seen: ``(user, item)`` pairs to exclude.
        tolerance: if positive, the search is approximate and may miss candidates that exceed the
            last result's score by at most this fraction. Returned scores are always exact.
        with_zero_scores: pad short result lists with zero-score candidates.
        stream_shards: have every task read all candidates if they are the smaller side and fit in
            at most 64 shards. Gives the same results with more reads and a much smaller shuffle.
    """
    candidate_side = other_side(side)
    excluded = seen.selectExpr(f"{side} AS id", f"{candidate_side} AS match")
    similarity = Similarity(tolerance=tolerance, with_zeros=with_zero_scores)
    queries = model.side(side)
    candidates = model.side(candidate_side)
    matches = top_matches(
        queries, candidates, excluded, model.rank, count, similarity, stream_shards
    )
    return matches.selectExpr(
        f"id AS {side}", "place", f"match AS {candidate_side}", "score"
    )


def filter_to_users(
    df: DataFrame, model: Factorization, seen: DataFrame
) -> tuple[Factorization, DataFrame]:
    """Filter the inputs of :func:`recommend` to the users present in ``df``."""
    user_ids = materialize(distinct_ids(df, "user"))
    users = model.users.join(user_ids, "id", "left_semi")
    return replace(model, users=users), lookup_join(
        seen, user_ids.toDF("user"), "user", "left_semi"
    )


def most_similar(
    factors: DataFrame, rank: int, count: int = 10, *, tolerance: float = 0.0
) -> DataFrame:
    """Return each id's ``count`` nearest neighbours as ``(id, place, similar_id, cosine)``.

    Cosine similarities are rounded to nine decimals, so parallel vectors tie and the smaller id
    comes first. Self-matches and zero vectors are excluded. With a ``tolerance``, the k-th result
    is at most ``1 + tolerance`` times as far away as the true k-th neighbour (Arya et al., 1998).
    """
    unit_vector = vectors.vector(f"features[{j}] / length" for j in range(rank))
    normalized = (
        factors.filter("array_max(features) > 0")
        .withColumn("length", F.sqrt(vectors.dot("features", "features", rank)))
        .select("id", unit_vector.alias("features"))
    )
    similarity = Similarity(cosine=True, tolerance=tolerance, with_zeros=True)
    matches = top_matches(normalized, normalized, None, rank, count, similarity)
    return matches.selectExpr("id", "place", "match AS similar_id", "score AS cosine")


def ranking_quality(
    model: Factorization, seen: DataFrame, holdout: DataFrame, count: int
) -> DataFrame:
    """Evaluate each user's top ``count`` recommendations against their unseen ``holdout`` items.

    Returns one row per user with a factor vector and at least one such item: ``relevant``,
    ``hits``, ``precision``, ``recall`` and ``ndcg`` (normalised discounted cumulative gain).
    """
    join_keys = ["user", "item"]
    holdout = holdout.select(join_keys).dropna()
    filtered_model, seen = filter_to_users(
        holdout, model, seen.select(join_keys).dropna()
    )
    relevant = (
        holdout.withColumn("seen", F.lit(False))
        .union(seen.withColumn("seen", F.lit(True)))
        .groupBy(join_keys)
        .agg(F.max("seen").alias("seen"))
        .filter("NOT seen")
    )
    recommendations = recommend(filtered_model, seen, "user", count)
    ideal_positions = f"sequence(1, least(relevant, {count}))"
    ideal_dcg = (
        f"aggregate({ideal_positions}, 0D, (sum, place) -> sum + 1 / log2(place + 1))"
    )
    return (
        relevant.join(recommendations, join_keys, "left")
        .groupBy("user")
        .agg(
            F.count("*").alias("relevant"),
            F.count("place").alias("hits"),
            F.expr("coalesce(sum(1 / log2(place + 1)), 0D) AS gain"),
        )
        .join(model.keyed("user"), "user", "left_semi")
        .selectExpr(
            "user",
            "relevant",
            "hits",
            f"hits / {count} AS precision",
            "hits / relevant AS recall",
            f"gain / {ideal_dcg} AS ndcg",
        )
    )
