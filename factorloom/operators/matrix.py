"""Size, norms and layouts of the sparse matrix represented by a table of usable ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.columns import total
from factorloom.plans.skew import add_group_position

SIDES = ("user", "item")


def other_side(side: str) -> str:
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    return "item" if side == "user" else "user"


def cells(ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per user-item pair, summing duplicates as training does."""
    return ratings.groupBy("user", "item").agg(F.sum("rating").alias("rating"))


def distinct_ids(ratings: DataFrame, side: str) -> DataFrame:
    """Return the distinct ids of ``side`` in the ratings as an ``id`` column."""
    return ratings.select(F.col(side).alias("id")).distinct()


def shape(ratings: DataFrame) -> DataFrame:
    """Return one row with the matrix's exact size, density and skew, computed in a single scan."""
    counts_by_id = (
        ratings.groupBy("user", "item")
        .count()
        .groupingSets([["user"], ["item"]], "user", "item")
        .agg(F.sum("count").alias("entries"), F.count("*").alias("cells"))
    )
    return counts_by_id.selectExpr(
        "coalesce(sum(entries) FILTER (WHERE item IS NULL), 0) AS entries",
        "count(user) AS users",
        "count(item) AS items",
        "coalesce(sum(cells) FILTER (WHERE item IS NULL), 0) AS cells",
        "coalesce(max(entries) FILTER (WHERE item IS NULL), 0) AS max_user_entries",
        "coalesce(max(entries) FILTER (WHERE user IS NULL), 0) AS max_item_entries",
    ).withColumn("density", F.expr("try_divide(cells, double(users) * items)"))


def estimate_growth(
    ratings: DataFrame, period: Column, precision: int = 14
) -> DataFrame:
    """Return cumulative entry counts and approximate distinct users, items and cells by period.

    A single scan builds theta sketches per period, and only the sketches are shuffled. They are
    exact up to ``2**precision`` values, with a standard error of ``2**(-precision / 2)`` above it.
    """
    sketch_inputs = {"users": "user", "items": "item", "cells": "user, item"}
    sketches = ratings.groupBy(period.alias("period")).agg(
        F.count("*").alias("entries"),
        *[
            F.expr(f"theta_sketch_agg(xxhash64({id_cols}), {precision})").alias(name)
            for name, id_cols in sketch_inputs.items()
        ],
    )
    # An unpartitioned window is safe here because there is only one row per period.
    window = Window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "period",
        F.sum("entries").over(window).alias("entries"),
        *[
            F.theta_sketch_estimate(
                F.theta_union_agg(name, precision).over(window)
            ).alias(name)
            for name in sketch_inputs
        ],
    )


def compute_norms(ratings: DataFrame) -> DataFrame:
    """Return one row with the Frobenius norm before and after summing duplicate entries."""
    return (
        ratings.groupBy("user", "item")
        .agg(
            F.sum("rating").alias("cell"),
            F.expr("sum(rating * rating)").alias("squares"),
        )
        .agg(
            F.sqrt(total("squares")).alias("rating_norm"),
            F.sqrt(total(F.expr("cell * cell"))).alias("cell_norm"),
        )
    )


def build_adjacency_lists(
    ratings: DataFrame, side: str, chunk_size: int = 1000
) -> DataFrame:
    """Collect sorted (neighbour id, rating) ``entries`` per id of ``side``, keeping duplicates.

    Lists are split into consecutive chunks, numbered from 0, so each row fits in task memory.
    """
    require_at_least(1, chunk_size=chunk_size)
    entry_cols = [other_side(side), "rating"]
    return (
        add_group_position(
            ratings.select(side, *entry_cols), [side], entry_cols, "position"
        )
        .groupBy(side, F.expr(f"int(position div {chunk_size})").alias("chunk"))
        .agg(F.sort_array(F.collect_list(F.struct(*entry_cols))).alias("entries"))
    )
