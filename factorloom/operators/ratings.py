"""Conversion of input DataFrames to the ratings schema, and data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from factorloom.functions.columns import (
    column,
    is_finite,
    require_numeric,
    total,
    get_column_type,
)
from factorloom.functions.ids import checked_id, id_problem, try_checked_id

log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Counts of usable rows (non-null ids and a finite rating) and unusable rows."""

    usable: int
    unusable: int


def to_ratings(
    df: DataFrame,
    user_col: str = "user",
    item_col: str = "item",
    rating_col: str = "rating",
) -> DataFrame:
    """Project a DataFrame to ``(user, item, rating)``, preserving all rows and the id types.

    An empty ``rating_col`` sets every rating to 1, so an event log is treated as event counts.
    """
    for name in (user_col, item_col):
        dtype = get_column_type(df, name)
        if not isinstance(dtype, NumericType | StringType):
            raise TypeError(
                f"ids must be numbers or strings; {name!r} is {dtype.simpleString()}"
            )
    if rating_col:
        require_numeric(df, rating_col)
    rating = column(rating_col).cast("double") if rating_col else F.lit(1.0)
    return df.select(
        column(user_col).alias("user"),
        column(item_col).alias("item"),
        rating.alias("rating"),
    )


def is_usable() -> Column:
    """Return a null-safe predicate for rows with non-null ids and a finite rating of any sign."""
    return F.expr(
        "user IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL "
        "AND abs(rating) < double('inf')"
    )


def usable(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null ids and a finite rating."""
    return ratings.filter(is_usable())


def count_usable(ratings: DataFrame, strict: bool = False) -> RowCounts:
    """Count the usable and unusable training rows, raising ``ValueError`` if none are usable.

    With ``strict``, also raise if any row is unusable.
    """
    n_rows, n_usable = ratings.agg(F.count("*"), F.count_if(is_usable())).first()
    if not n_usable:
        raise ValueError(
            f"no usable ratings: none of {n_rows} rows has both ids and a finite rating"
        )
    if n_usable < n_rows:
        message = f"{n_rows - n_usable} of {n_rows} rows lack an id or a finite rating"
        if strict:
            raise ValueError(message)
        log.warning("%s and are left out", message)
    return RowCounts(n_usable, n_rows - n_usable)


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row of summary statistics, with the unusable row count in ``skipped``."""
    return ratings.withColumn("usable", is_usable()).selectExpr(
        "count_if(usable) AS entries",
        "count_if(NOT usable) AS skipped",
        "count(DISTINCT if(usable, user, NULL)) AS users",
        "count(DISTINCT if(usable, item, NULL)) AS items",
        "coalesce(sum(if(usable, rating, NULL)), 0D) AS rating_sum",
    )


def validate(ratings: DataFrame, strict: bool = False) -> DataFrame:
    """Return a one-row data quality report counting invalid and unusual ratings.

    The table is valid if it is non-empty and all rows are usable. With ``strict``, raise if not.
    """
    ratings = to_ratings(ratings)
    if strict:
        count_usable(ratings, strict=True)
    rating = F.col("rating")
    conditions = {
        "total_rows": F.lit(True),
        "null_user": F.isnull("user"),
        "null_item": F.isnull("item"),
        "null_rating": F.isnull(rating),
        "non_finite": ~is_finite(rating),
        "negative": is_finite(rating) & (rating < 0),
        "zero": rating == 0,
        "usable": is_usable(),
    }
    return (
        ratings.groupBy("user", "item")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .agg(
            *[total(name).alias(name) for name in conditions],
            F.count_if(F.col("usable") > 1).alias("repeated_cells"),
        )
        .withColumn("is_valid", F.expr("total_rows > 0 AND usable = total_rows"))
    )


def cast_and_validate_ids(
    df: DataFrame, prefixes: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast numeric columns to 32-bit ids without silent data loss.

    ``prefixes`` maps each column name to an output prefix. Adds ``<prefix>_id`` and
    ``<prefix>_problem``, exactly one of which is null. With ``strict``, invalid ids fail the job.
    """
    new_columns = {}
    for name, prefix in prefixes.items():
        require_numeric(df, name)
        raw_id = column(name)
        new_columns[f"{prefix}_id"] = (
            checked_id(raw_id, name) if strict else try_checked_id(raw_id)
        )
        new_columns[f"{prefix}_problem"] = id_problem(raw_id)
    return df.withColumns(new_columns)
