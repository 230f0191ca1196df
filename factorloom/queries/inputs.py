"""Read the input tables and convert them to the schemas that the operators expect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.factors import Factorization, weights
from factorloom.operators.matrix import SIDES
from factorloom.operators.ratings import to_ratings, usable
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join
from factorloom.sources.catalog import read_table

RANK = 10
# Ratings on or after this date are held out from training.
HOLDOUT_START = "2025-06-01"
# Weights below this threshold are floating-point rounding noise.
NOISE_FLOOR = 1e-15
MOVIE_SIDES = ("user", "movie")


def as_ratings(df: DataFrame) -> DataFrame:
    """Convert batch or streaming ``ratings`` rows to the ratings schema, keeping timestamps."""
    return df.selectExpr(
        "user_id AS user",
        "movie_id AS item",
        "double(rating) AS rating",
        "rated_at",
        "received_at",
    )


def read_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_ratings(read_table(spark, data_dir, "ratings"))


def read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(read_all_ratings(spark, data_dir))


def load_stored_model(spark: SparkSession, data_dir: str) -> Factorization:
    """Load the previously trained rank-10 model from the data directory."""
    users, movies = (
        read_table(spark, data_dir, f"{side}_factors") for side in MOVIE_SIDES
    )
    return Factorization(users, movies, RANK)


def read_distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read play events, dropping rows with null ids and deduplicating redelivered events."""
    plays = read_table(spark, data_dir, "plays").select(
        "play_id", "user_id", "movie_id"
    )
    return materialize(plays.dropna().distinct().drop("play_id"))


def story_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the positive term counts as ratings, with stories as users and terms as items."""
    counts = read_table(spark, data_dir, "term_counts").dropna().filter("freq > 0")
    return to_ratings(counts, "story_key", "term", "freq")


def read_purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order line items with customers as users, parts as items and quantities as ratings."""
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    line_items = lookup_join(
        read_table(spark, data_dir, "lineitem"), orders, "l_orderkey"
    )
    return to_ratings(line_items, "o_custkey", "l_partkey", "l_quantity")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize :func:`read_purchase_ratings` so that repeated reads do not rerun the join."""
    return materialize(read_purchase_ratings(spark, data_dir))


def rename_to_movie_columns(df: DataFrame) -> DataFrame:
    """Rename an operator's ``user`` and ``item`` output columns to ``user_id`` and ``movie_id``."""
    return df.withColumnsRenamed({"user": "user_id", "item": "movie_id"})


def union_sides(compute_side: Callable[[str], DataFrame]) -> DataFrame:
    """Union the user and movie results, labeling each row with a ``side`` column."""
    users, movies = (
        compute_side(side).selectExpr(f"'{label}' AS side", "*")
        for side, label in zip(SIDES, MOVIE_SIDES)
    )
    return users.union(movies)


def model_to_rows(
    model: Factorization, sides: tuple[str, str] = MOVIE_SIDES, floor: float = 0.0
) -> DataFrame:
    """Flatten a model into ``(side, id, component, weight)`` rows."""
    return weights(model.stacked(sides), floor=floor)
