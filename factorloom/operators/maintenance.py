"""Incremental updates to stored ratings and models between full training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.solvers import solve_nnls
from factorloom.operators.factors import (
    Factorization,
    collect_gram,
    cross_product,
    apply_vector_kernel,
    sweep_features,
    with_current_features,
)
from factorloom.operators.matrix import distinct_ids, other_side
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join
from factorloom.sources.keyed import KeyedTable


def fold_in(ratings: DataFrame, model: Factorization, side: str = "user") -> DataFrame:
    """Fit factors to convergence for the ids of ``side`` that are missing from the model.

    The other side is held fixed and, as in training, missing ratings are treated as zeros.
    """
    new_id_ratings = lookup_join(
        ratings, model.keyed(side).select(side), side, "left_anti"
    )
    fixed_factors = model.side(other_side(side))
    rank = model.rank
    fixed_gram = collect_gram(fixed_factors, rank)
    solved = apply_vector_kernel(
        lambda products: solve_nnls(products, fixed_gram), rank, "products"
    )
    products = cross_product(
        new_id_ratings, fixed_factors, side, rank, keys_from=ratings
    )
    return products.select("id", solved.alias("features"))


def refit(
    ratings: DataFrame,
    model: Factorization,
    side: str,
    ids: DataFrame,
    sweeps: int = 10,
) -> DataFrame:
    """Refit factors for the given ``ids`` of ``side`` against all factors of the other side."""
    selected_ratings = lookup_join(
        ratings, ids.withColumnRenamed("id", side), side, "left_semi"
    )
    fixed = model.side(other_side(side))
    rank = model.rank
    products = cross_product(selected_ratings, fixed, side, rank, keys_from=ratings)
    problem = with_current_features(products, model.side(side), rank)
    return problem.select(
        "id", sweep_features(collect_gram(fixed, rank), sweeps).alias("features")
    )


def refresh_users(
    table: KeyedTable,
    commit_name: str,
    ratings: DataFrame,
    new_ratings: DataFrame,
    item_factors: DataFrame,
    rank: int,
    sweeps: int = 10,
) -> None:
    """Refit the users in ``new_ratings`` on all their ratings and upsert them into ``table``.

    A refit starts from the stored vector, so repeating it would change the result. The update is
    applied once per ``commit_name``, which makes reruns and restarts idempotent.
    """
    if table.has(commit_name):
        return
    user_ids = materialize(distinct_ids(new_ratings, "user"))
    model = Factorization(table.fetch(user_ids), item_factors, rank)
    table.upsert(commit_name, refit(ratings, model, "user", user_ids, sweeps))


def merge_latest(
    table: KeyedTable, commit_name: str, ratings: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert ratings into a table keyed by user and item, keeping the latest rating per key.

    Rows are ordered by the ``order_by`` columns (nulls are oldest), then by rating. Only rows with
    a new key or a higher version than the stored row are written, so the merge is idempotent.
    """
    key_cols = ["user", "item"]
    version = F.struct(*order_by, "rating")
    latest = ratings.groupBy(key_cols).agg(F.max(version).alias("version"))
    if table.exists():
        latest = materialize(latest)
        stored = table.fetch(latest).select(*key_cols, version.alias("stored"))
        latest = latest.join(stored, key_cols, "left").filter(
            "stored IS NULL OR version > stored"
        )
    table.upsert(commit_name, latest.select(*key_cols, "version.*"))
