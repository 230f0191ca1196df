"""Jobs that validate, profile and reshape a matrix before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.ids import truncated_id
from factorloom.operators import matrix, pruning
from factorloom.operators.indexing import index_ratings
from factorloom.operators.maintenance import merge_latest
from factorloom.operators.ratings import cast_and_validate_ids, to_ratings, validate
from factorloom.plans.lineage import new_output_path, write_table
from factorloom.queries.inputs import (
    HOLDOUT_START,
    read_all_ratings,
    read_distinct_plays,
    rename_to_movie_columns,
    story_terms,
    read_usable_ratings,
)
from factorloom.sources.catalog import read_table
from factorloom.sources.deliveries import sort_lines
from factorloom.sources.filesystem import child
from factorloom.sources.keyed import KeyedTable


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV lines with their file name, line number and rejection reason."""
    rejected = sort_lines(
        read_table(spark, data_dir, "rating_lines"), header=True
    ).rejected
    return write_table(
        rejected, child(output_dir or new_output_path(spark, "csv"), "quarantine")
    )


def panel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the panel table's custom column names and decimal scores to the ratings schema."""
    return to_ratings(
        read_table(spark, data_dir, "panel_scores"), "member_no", "title_no", "score"
    )


def unit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each play a rating of 1 so that the matrix cells hold play counts."""
    plays = to_ratings(
        read_distinct_plays(spark, data_dir), "user_id", "movie_id", rating_col=""
    )
    return rename_to_movie_columns(matrix.cells(plays))


def checked_id_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast panel ids losslessly to 32-bit integers and report a reason for each invalid id."""
    panel = read_table(spark, data_dir, "panel_scores")
    validated = cast_and_validate_ids(panel, {"member_no": "user", "title_no": "movie"})
    return validated.select(
        "entry_id", "user_id", "movie_id", "user_problem", "movie_problem"
    )


def truncate_id_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast panel ids to 64-bit integers, truncating toward zero as the file readers do."""
    return read_table(spark, data_dir, "panel_scores").select(
        "entry_id",
        truncated_id(F.col("member_no")).alias("user_id"),
        truncated_id(F.col("title_no")).alias("movie_id"),
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids, duplicate cells and null, non-finite or non-positive ratings."""
    return validate(read_all_ratings(spark, data_dir)).withColumnRenamed(
        "null_item", "null_movie"
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact size, density and skew of the rating matrix, to plan a training run."""
    return matrix.shape(read_usable_ratings(spark, data_dir)).selectExpr(
        "entries",
        "users",
        "items AS movies",
        "cells",
        "density",
        "max_user_entries",
        "max_item_entries AS max_movie_entries",
    )


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of users, movies and cells by month received."""
    month = F.trunc(F.to_date("received_at"), "month")
    growth = matrix.estimate_growth(read_usable_ratings(spark, data_dir), month)
    return growth.withColumnsRenamed({"period": "month_start", "items": "movies"})


def frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Frobenius norms of the entries and cells, the denominators of relative errors."""
    return matrix.compute_norms(read_usable_ratings(spark, data_dir))


def ratings_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse matrix columns: each movie's users and ratings, in chunks of up to 1000."""
    return _build_sparse_lists(
        read_usable_ratings(spark, data_dir), "item", "movie_id", "user_id bigint"
    )


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse matrix rows: each user's movies and ratings, in chunks of up to 1000."""
    return _build_sparse_lists(
        read_usable_ratings(spark, data_dir), "user", "user_id", "movie_id bigint"
    )


def ratings_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse matrix columns with string ids: each term's stories and counts."""
    return _build_sparse_lists(
        story_terms(spark, data_dir), "item", "term", "story_key string"
    )


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop users and movies with fewer than ten cells, too few to fit rank 10."""
    return rename_to_movie_columns(
        pruning.filter_k_core(read_usable_ratings(spark, data_dir), min_cells=10)
    )


def index_string_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the story-term matrix with dense integer ids and return the id-to-name mapping."""
    counts = story_terms(spark, data_dir).selectExpr(
        "user", "item", "int(rating) AS freq"
    )
    indexed = index_ratings(counts, output_dir or new_output_path(spark, "indexed"))
    stories, terms = (
        indexed.dictionaries[side].selectExpr(
            f"'{label}' AS side", "name", "code AS id", "entries"
        )
        for side, label in zip(matrix.SIDES, ("story", "term"))
    )
    return stories.union(terms)


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each cell's latest rating through May, upsert later arrivals and label the changes."""
    ratings = read_usable_ratings(spark, data_dir)
    key_cols = list(matrix.SIDES)
    table = KeyedTable(spark, output_dir or new_output_path(spark, "latest"), key_cols)
    before_cutoff = F.col("received_at") < HOLDOUT_START
    order_cols = ["rated_at", "received_at"]
    merge_latest(table, "until-may", ratings.filter(before_cutoff), order_cols)
    merge_latest(table, "since-june", ratings.filter(~before_cutoff), order_cols)
    may_snapshot = table.read(as_of="until-may").selectExpr(
        *key_cols, "rating AS stored"
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("rating") != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    merged = table.read().join(may_snapshot, key_cols, "left")
    return rename_to_movie_columns(
        merged.select(*key_cols, "rating", action.alias("action"))
    )


def _build_sparse_lists(
    ratings: DataFrame, side: str, name: str, index_field_ddl: str
) -> DataFrame:
    return matrix.build_adjacency_lists(ratings, side).selectExpr(
        f"{side} AS {name}",
        "chunk",
        f"CAST(entries AS array<struct<{index_field_ddl}, rating double>>) AS entries",
    )
