"""Jobs that describe the components of the stored model and of earlier restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.components import health, segments, top_members
from factorloom.operators.stability import cluster_stability, match_components
from factorloom.queries.inputs import MOVIE_SIDES, RANK, load_stored_model
from factorloom.sources.catalog import read_table


def component_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies by weight for each component."""
    top_movies = top_members(
        read_table(spark, data_dir, "movie_factors"), RANK, count=20
    )
    return top_movies.selectExpr(
        "component", "place", "id AS movie_id", "weight", "share", "running_share"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by the component that contributes most to their predicted ratings."""
    return segments(load_stored_model(spark, data_dir)).selectExpr(
        "id AS user_id", "component AS segment", "strength", "size AS segment_size"
    )


def factor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-component sparsity and flag dead components in every saved factor table."""
    stored_factors = load_stored_model(spark, data_dir).stacked(MOVIE_SIDES)
    restart_factors = read_table(spark, data_dir, "restart_factors")
    all_factors = stored_factors.selectExpr("side AS source", "features").union(
        restart_factors.selectExpr("concat('trial_', trial)", "features")
    )
    return health(all_factors, "source")


def restart_component_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match components across restarts to identify recurring patterns."""
    return match_components(read_table(spark, data_dir, "restart_factors"), RANK)


def restart_cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how consistently each movie is clustered with the same movies across restarts."""
    restart_factors = read_table(spark, data_dir, "restart_factors")
    return cluster_stability(restart_factors).withColumnRenamed("id", "movie_id")
