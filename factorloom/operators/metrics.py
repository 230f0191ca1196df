"""Model evaluation metrics on a table of usable ratings: overall, per id and over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import vectors
from factorloom.functions.columns import safe_divide, total
from factorloom.operators.factors import (
    Factorization,
    gram,
    build_least_squares_problem,
    filter_to_rated_ids,
)
from factorloom.operators.matrix import SIDES, cells, other_side
from factorloom.operators.scoring import prediction, residuals, join_factors
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join


def error_aggregates() -> list[Column]:
    """Return the residual aggregates used by the error metrics, all additive across batches."""
    return [
        F.expr("count(residual) AS scored_rows"),
        F.expr("coalesce(sum(residual * residual), 0D) AS squared_error"),
        F.expr(
            "coalesce(sum(if(isnull(residual), 0D, rating * rating)), 0D) AS squared_ratings"
        ),
    ]


def relative_error() -> Column:
    """Return residual norm / rating norm from :func:`error_aggregates`; null if the latter is 0."""
    return F.sqrt(safe_divide("squared_error", "squared_ratings")).alias(
        "relative_error"
    )


def reconstruction_error(
    ratings: DataFrame, model: Factorization, strict: bool = False
) -> DataFrame:
    """Return one row with the error over the observed ratings, scoring duplicates separately.

    Rows missing a user or item vector are counted as unscored or, with ``strict``, fail the job.
    """
    residuals_df = residuals(ratings, model, "left")
    if strict:
        raise_expr = (
            "raise_error(concat('no vector for user ', user, ' or for item ', item))"
        )
        residuals_df = residuals_df.withColumn(
            "residual", F.expr(f"coalesce(residual, {raise_expr})")
        )
    return residuals_df.agg(F.count("*").alias("entries"), *error_aggregates()).select(
        "scored_rows",
        F.expr("entries - scored_rows AS unscored_rows"),
        F.sqrt("squared_error").alias("residual_norm"),
        F.sqrt("squared_ratings").alias("rating_norm"),
        relative_error(),
    )


def sampled_error(
    ratings: DataFrame, model: Factorization, fraction: float, seed: int
) -> DataFrame:
    """Return one row with the relative error of a random sample taken before any join."""
    totals = residuals(ratings.sample(fraction, seed), model).agg(*error_aggregates())
    return totals.select(F.col("scored_rows").alias("sample_rows"), relative_error())


def prediction_totals(model: Factorization) -> DataFrame:
    """Return one row with ``squared_predictions``, summed over all user-item pairs, and
    ``live_components``, the number of components with nonzero weights on both sides.

    The sum is computed as the inner product of the two Gram matrices, which avoids a cross join.
    """
    user_gram, item_gram = (
        gram(model.side(side), model.rank).withColumnRenamed("total", side)
        for side in SIDES
    )
    return (
        user_gram.unionByName(item_gram, allowMissingColumns=True)
        .groupBy("row_no", "col_no")
        .agg(F.sum("user").alias("user"), F.sum("item").alias("item"))
        .selectExpr(
            "sum(user * item) AS squared_predictions",
            "int(count_if(row_no = col_no AND user > 0 AND item > 0)) AS live_components",
        )
    )


def all_cells_error(ratings: DataFrame, model: Factorization) -> DataFrame:
    """Return one row with the error that HALS minimises, split into observed and missing cells.

    The matrix covers the users and items in ``ratings``. Predictions for unknown ids are 0.
    """
    rated_model = Factorization(
        *(filter_to_rated_ids(model.side(s), ratings, s) for s in SIDES), model.rank
    )
    all_squares = prediction_totals(rated_model).select("squared_predictions").scalar()
    return (
        join_factors(cells(ratings), model, keys_from=ratings)
        .withColumn("predicted", F.coalesce(prediction(model), F.lit(0.0)))
        .agg(
            total(F.expr("(rating - predicted) * (rating - predicted)")).alias(
                "stored_loss"
            ),
            total(F.expr("predicted * predicted")).alias("stored_squares"),
            total(F.expr("rating * rating")).alias("cell_squares"),
        )
        .withColumn(
            "missing_loss",
            F.greatest(all_squares - F.col("stored_squares"), F.lit(0.0)),
        )
        .selectExpr(
            "stored_loss",
            "missing_loss",
            "sqrt(try_divide(stored_loss + missing_loss, cell_squares)) AS cell_error",
        )
    )


def gradient_norm(ratings: DataFrame, model: Factorization, side: str) -> DataFrame:
    """Return one row with the number of ``ids`` of ``side`` and their projected gradient norm, an
    optimality measure over the weights that are positive or have a negative gradient.
    """
    problem, fixed_gram = build_least_squares_problem(ratings, model, side)
    gradient = vectors.dot("features", "gram_row", model.rank) - F.col("product")
    return (
        problem.selectExpr("features", "posexplode(products) AS (component, product)")
        .withColumn("gram_row", vectors.constant_matrix(fixed_gram)[F.col("component")])
        .withColumn("gradient", gradient)
        .selectExpr(
            "count_if(component = 0) AS ids",
            "sqrt(coalesce(sum(gradient * gradient) "
            "FILTER (WHERE gradient < 0 OR features[component] > 0), 0)) AS gradient_norm",
        )
    )


def error_by(ratings: DataFrame, model: Factorization, group_col: str) -> DataFrame:
    """Return error metrics for scored rows by ``group_col``, with each group's share of the error."""
    group_errors = materialize(
        residuals(ratings, model)
        .groupBy(group_col)
        .agg(F.avg("residual").alias("mean_residual"), *error_aggregates())
    )
    total_squared_error = group_errors.agg(F.sum("squared_error")).scalar()
    return group_errors.select(
        group_col,
        "scored_rows",
        "mean_residual",
        F.expr("sqrt(squared_error / scored_rows) AS rmse"),
        relative_error(),
        safe_divide("squared_error", total_squared_error).alias("error_share"),
    )


def get_worst_fit_ids(
    ratings: DataFrame, model: Factorization, side: str, count: int
) -> DataFrame:
    """Return the top ``count`` ids of ``side`` by squared error, each with its worst residual."""
    other = other_side(side)
    worst_residual = F.expr(f"min(struct(-abs(residual), {other}, residual)) AS worst")
    sort_order = [F.desc("squared_error"), F.asc(side)]
    return (
        residuals(ratings, model)
        .groupBy(side)
        .agg(worst_residual, *error_aggregates())
        .orderBy(sort_order)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(sort_order)).alias("place"),
            side,
            "scored_rows",
            "squared_error",
            F.col(f"worst.{other}").alias(f"worst_{other}"),
            F.col("worst.residual").alias("worst_residual"),
        )
    )


def residual_quantiles(
    ratings: DataFrame,
    model: Factorization,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate absolute residual percentiles with a rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        F.abs("residual"), [p / 100 for p in percents], accuracy
    )
    return (
        residuals(ratings, model)
        .agg(F.count("*").alias("scored_rows"), estimates.alias("estimates"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("position", "pct"))
        .selectExpr("pct", "scored_rows", "get(estimates, position) AS abs_error")
    )


def coverage(ratings: DataFrame, model: Factorization, period: Column) -> DataFrame:
    """Count ratings per period by whether their user and item exist in the model.

    Returns one row per observed combination of ``period``, ``user_known`` and ``item_known``.
    """
    flagged = ratings.select("user", "item", period.alias("period"))
    for side in SIDES:
        known_ids = model.side(side).selectExpr(
            f"id AS {side}", f"true AS {side}_known"
        )
        flagged = lookup_join(flagged, known_ids, side, "left", keys_from=ratings)
    return (
        flagged.fillna(False, ["user_known", "item_known"])
        .groupBy("period", "user_known", "item_known")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("user").alias("users"),
            F.count_distinct("item").alias("items"),
        )
        .withColumn(
            "share", F.expr("entries / sum(entries) OVER (PARTITION BY period)")
        )
    )
