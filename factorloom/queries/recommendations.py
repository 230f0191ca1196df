"""Jobs that rank movies or users with the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators import recommend
from factorloom.queries.inputs import (
    HOLDOUT_START,
    RANK,
    read_all_ratings,
    rename_to_movie_columns,
    load_stored_model,
)
from factorloom.sources.catalog import read_table


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated movies for each user."""
    model = load_stored_model(spark, data_dir)
    ratings = read_all_ratings(spark, data_dir)
    return rename_to_movie_columns(recommend.recommend(model, ratings, "user"))


def approx_recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies, pruning groups that could improve scores by at most 10%."""
    model = load_stored_model(spark, data_dir)
    ratings = read_all_ratings(spark, data_dir)
    return rename_to_movie_columns(
        recommend.recommend(model, ratings, "user", tolerance=0.1)
    )


def recommend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the ten highest-scoring users who have not rated it."""
    model = load_stored_model(spark, data_dir)
    ratings = read_all_ratings(spark, data_dir)
    return rename_to_movie_columns(recommend.recommend(model, ratings, "item"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbors by cosine similarity of their factor vectors."""
    movies = read_table(spark, data_dir, "movie_factors")
    return recommend.most_similar(movies, RANK, count=10).withColumnRenamed(
        "id", "movie_id"
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per user, within 1.5 times the optimal distance."""
    users = read_table(spark, data_dir, "user_factors")
    neighbors = recommend.most_similar(users, RANK, count=5, tolerance=0.5)
    return neighbors.withColumnRenamed("id", "user_id")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG for each user's top ten as of May against later plays."""
    prior_ratings = read_all_ratings(spark, data_dir).filter(
        F.col("rated_at") < HOLDOUT_START
    )
    holdout_plays = (
        read_table(spark, data_dir, "plays")
        .filter(F.col("played_at") >= HOLDOUT_START)
        .selectExpr("user_id AS user", "movie_id AS item")
    )
    metrics = recommend.ranking_quality(
        load_stored_model(spark, data_dir), prior_ratings, holdout_plays, count=10
    )
    metric_aliases = {name: f"{name}_at_10" for name in ("precision", "recall", "ndcg")}
    return rename_to_movie_columns(metrics.withColumnsRenamed(metric_aliases))
