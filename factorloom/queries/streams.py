"""Streaming jobs. Each processes all available input and returns the table it maintains.

When rerun with the same ``output_dir``, a job processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.factors import weights
from factorloom.operators.matrix import SIDES
from factorloom.plans.lineage import new_output_path
from factorloom.queries.inputs import (
    NOISE_FLOOR,
    RANK,
    as_ratings,
    rename_to_movie_columns,
    model_to_rows,
    load_stored_model,
)
from factorloom.sources.catalog import SCHEMAS, read_table, table_path
from factorloom.sources.committed import AppendTable
from factorloom.sources.filesystem import child
from factorloom.sources.keyed import KeyedTable
from factorloom.sources.models import ModelStore
from factorloom.streaming.ingestion import ingest_rating_lines, count_events
from factorloom.streaming.learning import train_online
from factorloom.streaming.runner import read_parquet_stream
from factorloom.streaming.serving import score_request_stream, monitor_error
from factorloom.streaming.user_tracking import maintain_user_factors


def stream_convert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming CSV lines into the typed ratings table with exactly-once semantics."""
    output_path = output_dir or new_output_path(spark, "converted")
    ratings, quarantine = (
        AppendTable(spark, child(output_path, n)) for n in ("ratings", "quarantine")
    )
    lines = _stream(spark, data_dir, "rating_lines")
    ingest_rating_lines(lines, ratings, quarantine, header=True).awaitTermination()
    return rename_to_movie_columns(ratings.read())


def stream_play_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain play counts per user and movie, dropping duplicates however late they arrive."""
    matrix = KeyedTable(
        spark, output_dir or new_output_path(spark, "play-counts"), SIDES
    )
    plays = _stream(spark, data_dir, "plays").toDF("event_id", "user", "item", "time")
    count_events(plays, matrix).awaitTermination()
    counts = matrix.read().selectExpr(
        *SIDES, "events AS plays", "date(last_time) AS last_day"
    )
    return rename_to_movie_columns(counts)


def stream_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request with the stored model, or report why it cannot be scored."""
    predictions_table = AppendTable(
        spark, output_dir or new_output_path(spark, "answers")
    )
    requests = _stream(spark, data_dir, "score_requests").selectExpr(
        "request_id", "user_id AS user", "movie_id AS item"
    )
    score_request_stream(
        requests, load_stored_model(spark, data_dir), predictions_table
    ).awaitTermination()
    predictions = predictions_table.read().select("request_id", "status", "prediction")
    return predictions.replace("unknown_item", "unknown_movie", "status")


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the stored model's daily relative error, excluding ratings over 24 hours late."""
    metrics = KeyedTable(
        spark, output_dir or new_output_path(spark, "daily-error"), ["period"]
    )
    ratings = as_ratings(_stream(spark, data_dir, "ratings"))
    model = load_stored_model(spark, data_dir)
    is_late = F.expr("received_at > rated_at + INTERVAL 24 HOURS")
    monitor_error(
        ratings, model, F.to_date("rated_at"), is_late, metrics
    ).awaitTermination()
    return metrics.read().selectExpr(
        "period AS rated_day",
        "late_rows",
        "scored_rows",
        "unscored_rows",
        "relative_error",
    )


def stream_user_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user factors as ratings arrive, holding the stored movie factors fixed."""
    user_factors = KeyedTable(
        spark, output_dir or new_output_path(spark, "user-factors"), ["id"]
    )
    ratings = as_ratings(_stream(spark, data_dir, "ratings"))
    movie_factors = read_table(spark, data_dir, "movie_factors")
    maintain_user_factors(ratings, movie_factors, RANK, user_factors).awaitTermination()
    user_weights = weights(user_factors.read(), floor=NOISE_FLOOR)
    return user_weights.selectExpr("id AS user_id", "component", "entries", "weight")


def stream_online_nmf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the stored model's user and movie factors as ratings arrive, including new ids."""
    model_store = ModelStore(
        spark, output_dir or new_output_path(spark, "online-model")
    )
    ratings = as_ratings(_stream(spark, data_dir, "ratings"))
    train_online(
        ratings, load_stored_model(spark, data_dir), model_store
    ).awaitTermination()
    return model_to_rows(model_store.load())


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), SCHEMAS[name])
