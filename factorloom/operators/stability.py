"""Stability metrics across restarts, whose components have arbitrary order and scale.

The input has one ``(id, trial, features)`` row per id and restart. Both reports compare pairs of
restarts, never pairs of ids, so the cost is linear in the number of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import vectors
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join

_TRIALS = ["trial", "other_trial"]


def match_components(restarts: DataFrame, rank: int) -> DataFrame:
    """Match each component of each restart to the most similar one in every other restart.

    Components are compared by cosine similarity over the ids common to both restarts. ``mutual``
    flags reciprocal best matches. A component that is zero on all common ids has no match.
    """
    other_restarts = restarts.selectExpr(
        "id", "trial AS other_trial", "features AS other"
    )
    square_sums = vectors.vector(
        f"sum(double(other[{j}]) * other[{j}])" for j in range(rank)
    )
    similarities = (
        restarts.join(other_restarts, "id")
        .filter("trial != other_trial")
        .selectExpr(*_TRIALS, "other", "posexplode(features) AS (component, weight)")
        .groupBy(*_TRIALS, "component")
        .agg(
            vectors.sum_of_vectors("other", rank, times="double(weight)").alias("dots"),
            F.expr("sum(double(weight) * weight) AS squares"),
            square_sums.alias("other_squares"),
        )
        .selectExpr("*", "posexplode(dots) AS (other_component, dot)")
        .withColumn(
            "lengths", F.expr("sqrt(squares) * sqrt(other_squares[other_component])")
        )
        .filter("lengths > 0")
        .selectExpr(
            *_TRIALS,
            "component",
            "other_component",
            "round(dot / lengths, 9) AS cosine",
        )
    )

    def is_best_match(source_col: str, match_col: str) -> Column:
        window = Window.partitionBy(*_TRIALS, source_col).orderBy(
            F.desc("cosine"), match_col
        )
        return F.row_number().over(window) == 1

    best_matches = (
        similarities.withColumn("chosen", is_best_match("component", "other_component"))
        .withColumn("mutual", is_best_match("other_component", "component"))
        .filter("chosen")
        .drop("chosen")
    )
    report_rows = (
        restarts.agg(F.collect_set("trial").alias("trials"))
        .selectExpr("trials", "explode(trials) AS trial")
        .selectExpr("trial", "explode(array_remove(trials, trial)) AS other_trial")
        .selectExpr("*", f"explode(sequence(0, {rank - 1})) AS component")
    )
    return report_rows.join(best_matches, [*_TRIALS, "component"], "left").fillna(
        False, "mutual"
    )


def cluster_stability(restarts: DataFrame) -> DataFrame:
    """Compute each id's cluster stability across restarts, clustering by largest weight.

    ``stability`` is the mean Jaccard index of the id's clusters over all pairs of restarts that
    assign it one. The indices come from each pair's contingency table (at most rank squared cells).
    """
    cluster = vectors.leading_component("features").alias("cluster")
    assignments = restarts.select("id", "trial", cluster)
    members = assignments.filter("cluster IS NOT NULL")
    other_members = members.toDF("id", "other_trial", "other_cluster")
    pairs = members.join(other_members, "id").filter("trial < other_trial")

    keys = ["trial", "cluster", "other_trial", "other_cluster"]
    cluster_sizes = members.groupBy("trial", "cluster").agg(F.count("*").alias("size"))
    jaccard = materialize(
        pairs.groupBy(keys)
        .agg(F.count("*").alias("shared"))
        .join(cluster_sizes, keys[:2])
        .join(cluster_sizes.toDF(*keys[2:], "other_size"), keys[2:])
        .selectExpr(*keys, "shared / (size + other_size - shared) AS jaccard")
    )
    stability = (
        lookup_join(pairs, jaccard, keys)
        .groupBy("id")
        .agg(F.avg("jaccard").alias("stability"))
    )
    trial_counts = assignments.groupBy("id").agg(
        F.count("cluster").alias("assigned_trials")
    )
    return trial_counts.join(stability, "id", "left")
