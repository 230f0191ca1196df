"""Read schemas and paths for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.filesystem import child

# Timestamps are stored and read as timestamp_ntz, so dates never depend on the session time zone.
SCHEMAS = {
    "ratings": (
        "user_id bigint, movie_id bigint, rating float, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rating_lines": "file_name string, line_no bigint, line string",
    "panel_scores": (
        "entry_id bigint, member_no double, title_no double, score decimal(5,2), remark string"
    ),
    "plays": "play_id bigint, user_id bigint, movie_id bigint, played_at timestamp_ntz",
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz"
    ),
    "user_factors": "id bigint, features array<float>",
    "movie_factors": "id bigint, features array<float>",
    "restart_factors": "id bigint, trial int, features array<float>",
    "term_counts": "story_key string, term string, freq int",
    "story_labels": "story_key string, topic string, labelled_at timestamp_ntz",
    "trial_logs": (
        "log_name string, line_no bigint, dataset string, algorithm string, model_rank int, "
        "line string"
    ),
    "documents": "doc_id bigint, text string",
    "events": "event_id bigint, user_id bigint, event_type string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def table_path(data_dir: str, table_name: str) -> str:
    return child(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
