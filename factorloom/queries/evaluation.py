"""Jobs that score user-movie pairs with the stored model and measure its error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators import metrics
from factorloom.operators.scoring import explain, predict
from factorloom.queries.inputs import (
    rename_to_movie_columns,
    load_stored_model,
    read_usable_ratings,
)
from factorloom.sources.catalog import read_table


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested user-movie pair. The score is null if either id is not in the model."""
    requests = read_table(spark, data_dir, "score_requests").drop("requested_at")
    return predict(requests, load_stored_model(spark, data_dir), "user_id", "movie_id")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usable rating with the stored model's prediction."""
    ratings = read_usable_ratings(spark, data_dir).select("user", "item", "rating")
    return rename_to_movie_columns(predict(ratings, load_stored_model(spark, data_dir)))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each prediction by its top component and the rated movie that most supports it."""
    requests = read_table(spark, data_dir, "score_requests").selectExpr(
        "request_id", "user_id AS user", "movie_id AS item"
    )
    explanations = explain(
        requests,
        read_usable_ratings(spark, data_dir),
        load_stored_model(spark, data_dir),
    )
    return explanations.selectExpr(
        "request_id",
        "prediction",
        "component",
        "share",
        "because_item AS because_movie_id",
    )


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's residual norm and relative error over the stored ratings."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return metrics.reconstruction_error(ratings, model)


def residual_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's residual norm over scored ratings, and count unscored rows."""
    return reconstruction_error(spark, data_dir).select(
        "residual_norm", "unscored_rows"
    )


def monthly_relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's relative error by month received, to detect model drift."""
    month = F.trunc(F.to_date("received_at"), "month")
    ratings = read_usable_ratings(spark, data_dir).withColumn("month_start", month)
    errors = metrics.error_by(
        ratings, load_stored_model(spark, data_dir), "month_start"
    )
    return errors.select("month_start", "scored_rows", "relative_error")


def all_cells_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error that training minimises, treating missing cells as zeros."""
    return metrics.all_cells_error(
        read_usable_ratings(spark, data_dir), load_stored_model(spark, data_dir)
    )


def sampled_relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative error from a 10% random sample of the ratings, as a quick check."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return metrics.sampled_error(ratings, model, fraction=0.1, seed=0)


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the stored model's absolute errors, to set outlier thresholds."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return metrics.residual_quantiles(ratings, model, percents=(25, 50, 75, 90, 99))


def error_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error per movie, to identify where it fits poorly."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return rename_to_movie_columns(metrics.error_by(ratings, model, "item"))


def worst_fit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 users the model fits worst, each with their highest-error rating."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    worst_users = metrics.get_worst_fit_ids(ratings, model, "user", count=100)
    return rename_to_movie_columns(worst_users).withColumnRenamed(
        "worst_item", "worst_movie_id"
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming ratings per day that the model cannot score, to decide when to retrain."""
    ratings = read_usable_ratings(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    return metrics.coverage(ratings, model, F.to_date("received_at")).selectExpr(
        "period AS received_day",
        """CASE WHEN user_known AND item_known THEN 'known'
                WHEN item_known THEN 'new_user'
                WHEN user_known THEN 'new_movie'
                ELSE 'both_new' END AS status""",
        "entries",
        "users",
        "items AS movies",
        "share",
    )
