"""Hierarchical topic modelling and topic coherence metrics."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions import vectors
from factorloom.operators.factors import Factorization, collect_sums
from factorloom.operators.hals import train
from factorloom.operators.matrix import distinct_ids
from factorloom.plans.concurrency import map_concurrently
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join


def build_topic_tree(
    term_weights: DataFrame,
    levels: int,
    max_iter: int = 10,
    sweeps: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Recursively bisect documents using rank-2 factorizations (Kuang and Park, 2013).

    The root, node 1, holds all documents (the ``user`` ids in ``term_weights``). A document in node
    ``n`` is assigned to ``child`` ``2n + 1`` if its second weight is greater, and otherwise to
    ``2n``. Returns ``(node, side, id, features, child)`` rows for every non-empty node in the first
    ``levels`` levels. Each topic either sums to 1 over the node's terms or is zero on both sides.
    """
    require_at_least(1, levels=levels)

    def split_node(
        node: int, entries: DataFrame
    ) -> tuple[DataFrame, list[tuple[int, DataFrame]]]:
        model = _normalize_topics(
            train(entries, 2, max_iter, sweeps, seed=seed + node).model
        )
        child = F.expr(f"{2 * node} + int(features[1] > features[0])")
        node_df = model.stacked().select(
            F.lit(node).alias("node"),
            "*",
            F.when(F.col("side") == "user", child).alias("child"),
        )
        if node.bit_length() == levels:
            return node_df, []
        assignments = model.users.select(
            F.col("id").alias("user"), child.alias("child")
        )
        joined = materialize(lookup_join(entries, assignments, "user"))
        children = sorted(
            row.child for row in assignments.select("child").distinct().collect()
        )
        return node_df, [
            (n, joined.filter(F.col("child") == n).drop("child")) for n in children
        ]

    node_dfs = []
    level = [(1, materialize(term_weights.select("user", "item", "rating")))]
    while level:
        results = map_concurrently(
            term_weights.sparkSession, lambda args: split_node(*args), level
        )
        node_dfs += [node_df for node_df, _ in results]
        level = [args for _, children in results for args in children]
    return reduce(DataFrame.union, node_dfs)


def _normalize_topics(model: Factorization) -> Factorization:
    sums = collect_sums(model.items, model.rank)
    normalized = vectors.divide_vector("features", np.where(sums > 0, sums, 1))
    users = model.users.withColumn("features", vectors.scale_vector("features", sums))
    return Factorization(
        users, model.items.withColumn("features", normalized), model.rank
    )


def coherence(counts: DataFrame, terms: DataFrame, top_n: int = 10) -> DataFrame:
    """Score each topic by the co-occurrence of its ``top_n`` terms with positive weight.

    Term pairs are scored by normalised pointwise mutual information (NPMI) over documents (Bouma,
    2009), from -1 if they never co-occur to 1 if they always do. ``term_coherence`` is a term's
    mean NPMI with the other terms and ``topic_coherence`` is the mean of those values. Both are
    null for a single-term topic.

    Args:
        counts: document-term pairs, as ``user`` and ``item``; duplicates count once.
        terms: the term factor table.
    """
    weight_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "item")
    top_terms = materialize(
        terms.selectExpr("id AS item", "posexplode(features) AS (topic, weight)")
        .filter("weight > 0")
        .withColumn("place", F.row_number().over(weight_window))
        .filter(F.col("place") <= top_n)
    )
    # The broadcast has at most ``top_n`` rows per topic. Documents with the same set of top terms
    # are aggregated into one row before exploding into term pairs.
    cooccurrences = materialize(
        counts.join(F.broadcast(top_terms), "item")
        .groupBy("user", "topic")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .groupBy("topic", "places")
        .count()
        .withColumn("place", F.explode("places"))
        .withColumn("other", F.explode("places"))
        .groupBy("topic", "place", "other")
        .agg(F.sum("count").alias("both"))
    )
    doc_freqs = cooccurrences.filter("place = other").selectExpr(
        "topic", "place", "both AS df"
    )
    num_docs = distinct_ids(counts, "user").count()
    npmi_sql = f"""CASE WHEN place = other THEN NULL
                     WHEN both IS NULL THEN -1
                     WHEN both = {num_docs} THEN 1
                     ELSE ln(both / df * {num_docs} / other_df) / ln({num_docs} / both) END"""
    return (
        top_terms.join(doc_freqs, ["topic", "place"])
        .join(doc_freqs.toDF("topic", "other", "other_df"), "topic")
        .join(cooccurrences, ["topic", "place", "other"], "left")
        .groupBy("topic", "place", "item", "weight", "df")
        .agg(F.avg(F.expr(npmi_sql)).alias("term_coherence"))
        .withColumn(
            "topic_coherence", F.avg("term_coherence").over(Window.partitionBy("topic"))
        )
    )
