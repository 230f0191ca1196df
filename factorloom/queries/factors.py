"""Jobs that run individual factorization steps or maintain the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.ml import NMFModel
from factorloom.operators import factors
from factorloom.operators.factors import weights
from factorloom.operators.maintenance import fold_in, refresh_users
from factorloom.operators.matrix import other_side
from factorloom.operators.metrics import gradient_norm
from factorloom.plans.lineage import new_output_path
from factorloom.queries.inputs import (
    MOVIE_SIDES,
    NOISE_FLOOR,
    RANK,
    union_sides,
    model_to_rows,
    load_stored_model,
    read_usable_ratings,
)
from factorloom.sources.keyed import KeyedTable

# Factors are refreshed for users with a rating received on or after this date.
REFRESH_START = "2025-06-24"


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly initialize the user and movie factors, using seed 0 for reproducibility."""
    return model_to_rows(
        factors.initialize(read_usable_ratings(spark, data_dir), RANK, seed=0)
    )


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored factor table's Gram matrix, an input to every factor update."""
    model = load_stored_model(spark, data_dir)
    return union_sides(lambda side: factors.gram(model.side(side), RANK))


def cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse rating matrix and its transpose by the matching stored factor tables."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    products = union_sides(
        lambda side: factors.cross_product(
            ratings, model.side(other_side(side)), side, RANK
        )
    )
    return products.selectExpr(
        "side", "id", "posexplode(products) AS (component, total)"
    )


def update_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one training half-step: refit rated movies with the stored user factors held fixed."""
    movie_factors = factors.update(
        read_usable_ratings(spark, data_dir), load_stored_model(spark, data_dir), "item"
    )
    return weights(movie_factors, floor=NOISE_FLOOR).withColumnRenamed("id", "movie_id")


def normalize_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the stored model so that each user component sums to 1, preserving predictions."""
    return model_to_rows(factors.normalize(load_stored_model(spark, data_dir)))


def projected_gradient_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's projected gradient norm per side on the current ratings."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return union_sides(lambda side: gradient_norm(ratings, model, side))


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit factors for users missing from the stored model, keeping the movie factors fixed."""
    user_factors = fold_in(
        read_usable_ratings(spark, data_dir), load_stored_model(spark, data_dir)
    )
    return weights(user_factors, floor=1e-12).withColumnRenamed("id", "user_id")


def fold_in_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit factors for movies missing from the stored model so that they can be recommended."""
    movie_factors = fold_in(
        read_usable_ratings(spark, data_dir), load_stored_model(spark, data_dir), "item"
    )
    return weights(movie_factors, floor=1e-12).withColumnRenamed("id", "movie_id")


def refresh_user_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit users with recent ratings and upsert them into a copy of the stored user factors."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    table = KeyedTable(spark, output_dir or new_output_path(spark, "users"), ["id"])
    table.upsert(
        "stored", model.users.selectExpr("id", "CAST(features AS array<double>)")
    )
    batch_id = f"since-{REFRESH_START}"
    recent_ratings = ratings.filter(F.col("received_at") >= REFRESH_START)
    refresh_users(table, batch_id, ratings, recent_ratings, model.items, RANK)
    actions = (
        table.changes(batch_id)
        .join(model.users.selectExpr("id", "true AS stored"), "id", "left")
        .selectExpr("id", "if(stored, 'updated', 'inserted') AS action")
    )
    merged = weights(table.read().join(actions, "id", "left").fillna("kept", "action"))
    is_noise = f"action != 'kept' AND weight < {NOISE_FLOOR}"
    return merged.selectExpr(
        "id AS user_id", "component", f"if({is_noise}, 0D, weight) AS weight", "action"
    )


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored factors as an ``NMFModel`` and return the reloaded factors and params."""
    path = output_dir or new_output_path(spark, "model")
    factorization = load_stored_model(spark, data_dir)
    NMFModel(
        factorization, maxIter=16, maxInternIter=5, seed=42, userCol="user_id"
    ).save(path)
    loaded = NMFModel.read().session(spark).load(path)
    return loaded.factors.stacked(MOVIE_SIDES).withColumns(
        {
            "features": F.col("features").cast("array<double>"),
            "model_rank": F.lit(loaded.getRank()),
            "max_iter": F.lit(loaded.getMaxIter()),
            "sweeps": F.lit(loaded.getMaxInternIter()),
            "seed": F.lit(loaded.getSeed()).cast("long"),
            "user_col": F.lit(loaded.getUserCol()),
            "rating_col": F.lit(loaded.getRatingCol()),
        }
    )
