"""Predictions and explanations for user-item pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import vectors
from factorloom.functions.columns import column, require_columns
from factorloom.operators.factors import Factorization
from factorloom.operators.matrix import SIDES
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join


def join_factors(
    pairs: DataFrame,
    model: Factorization,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``user_features`` and ``item_features`` onto ``pairs`` by ``user`` and ``item``."""
    keys_from = pairs if keys_from is None else keys_from
    for side in SIDES:
        pairs = lookup_join(pairs, model.keyed(side), side, how, keys_from)
    return pairs


def prediction(model: Factorization) -> Column:
    """Return the dot product of the feature columns added by :func:`join_factors`."""
    return vectors.dot("user_features", "item_features", model.rank)


def predict(
    pairs: DataFrame,
    model: Factorization,
    user_col: str = "user",
    item_col: str = "item",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Add a prediction column, which is null where an id is null or has no factor vector."""
    require_columns(pairs, user_col, item_col)
    if prediction_col in pairs.columns:
        raise ValueError(f"column {prediction_col!r} already exists")
    # Nest the input columns in a struct to avoid name collisions with internal columns.
    wrapped = pairs.select(
        column(user_col).alias("user"),
        column(item_col).alias("item"),
        F.struct("*").alias("row"),
    )
    return join_factors(wrapped, model).select(
        "row.*", prediction(model).alias(prediction_col)
    )


def score_requests(requests: DataFrame, model: Factorization) -> DataFrame:
    """Add a ``prediction`` and a ``status``: ``scored``, or the reason the prediction is null."""
    status = (
        F.when(F.isnull("user") | F.isnull("item"), "invalid")
        .when(F.isnull("user_features"), "unknown_user")
        .when(F.isnull("item_features"), "unknown_item")
        .otherwise("scored")
    )
    return join_factors(requests, model).select(
        *map(column, requests.columns),
        status.alias("status"),
        prediction(model).alias("prediction"),
    )


def residuals(
    ratings: DataFrame, model: Factorization, how: str = "inner"
) -> DataFrame:
    """Add ``residual`` (rating minus prediction). A ``left`` join keeps unscored rows."""
    return (
        join_factors(ratings, model, how)
        .withColumn("residual", F.col("rating") - prediction(model))
        .drop("user_features", "item_features")
    )


def explain(requests: DataFrame, ratings: DataFrame, model: Factorization) -> DataFrame:
    """Explain each positive ``prediction`` for the requested pairs.

    ``component`` is the largest contributor and ``share`` is its fraction of the prediction.
    ``because_item`` is the item, other than the requested one, that maximises the user's rating
    times the item's weight in that component.
    """
    top_components = materialize(
        join_factors(requests, model, "inner")
        .withColumn("prediction", prediction(model))
        .filter("prediction > 0")
        .withColumn(
            "parts", vectors.product("user_features", "item_features", model.rank)
        )
        .select(
            *map(column, requests.columns),
            "prediction",
            vectors.leading_component("parts").alias("component"),
            F.expr("array_max(parts) / prediction").alias("share"),
        )
    )
    supporting_items = _top_two_supporting_items(top_components, ratings, model)
    return (
        lookup_join(top_components, supporting_items, ["user", "component"], "left")
        .withColumn("because_item", F.expr("if(_best = item, _second, _best)"))
        .drop("_best", "_second")
    )


def _top_two_supporting_items(
    requests: DataFrame, ratings: DataFrame, model: Factorization
) -> DataFrame:
    """Return the two items with the highest support for each requested user and component.

    A request excludes only its own item, so two are enough. This avoids joining individual
    requests to ratings.
    """
    components = requests.groupBy("user").agg(
        F.collect_set("component").alias("components")
    )
    positive_ratings = ratings.filter("rating > 0")
    max_ratings = (
        lookup_join(positive_ratings, components, "user")
        .select("user", "item", "rating", F.explode("components").alias("component"))
        .groupBy("user", "component", "item")
        .agg(F.max("rating").alias("rating"))
    )
    support_window = Window.partitionBy("user", "component").orderBy(
        F.desc("support"), "item"
    )
    return (
        lookup_join(
            max_ratings, model.keyed("item"), "item", keys_from=positive_ratings
        )
        .withColumn("support", F.expr("rating * item_features[component]"))
        .filter("support > 0")
        .withColumn("place", F.row_number().over(support_window))
        .filter("place <= 2")
        .groupBy("user", "component")
        .agg(
            F.expr("max(item) FILTER (WHERE place = 1) AS _best"),
            F.expr("max(item) FILTER (WHERE place = 2) AS _second"),
        )
    )
