"""Near-duplicate document detection using a multi-index Hamming join of MinHash signatures.

1. Compute all signatures in one pass. Texts with equal shingle sets reduce to one representative.
2. Index each signature by its keys (:class:`~factorloom.llm.minhash.SignatureLayout`). One node per
   key is the *pivot*, and all nodes sharing a key with it form its *candidate group*. Any two
   signatures within the distance threshold thus share a group, and appear together in a few groups
   rather than in one bucket per common key.
3. Split candidate groups into tiles of bounded size and verify links on the full shingle sets.
4. In groups with several tiles, compare the remaining pairs, unless both texts already belong to
   the group's largest component or one has too many unshared shingles to be linked. This avoids
   pairwise comparisons for large clusters of near-duplicates and for widespread boilerplate.

Nothing is capped, and neither candidate pairs nor a whole duplicate cluster are ever collected.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import from_matrix
from factorloom.functions.columns import column
from factorloom.llm.batches import (
    get_id_column,
    make_temp_column_name,
    get_text_column,
    with_text_fields,
)
from factorloom.llm.components import connected_components
from factorloom.llm.lone_shingles import count_unshared_shingles
from factorloom.llm.minhash import SignatureLayout, fingerprint, build_shingle_sets
from factorloom.llm.tile_links import LinkRule, link_tiles
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join, repartition_if_small
from factorloom.settings import HOT_KEY_ROWS

# Minimum weight of a text, which bounds the number of texts per tile.
_LEAST_TEXT_BYTES = 2**11
# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLED_HOLDERS = 32


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    signatures: SignatureLayout = SignatureLayout(),
    tile_bytes: int = 2**21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs``, with only its integer ``id_col`` and these columns:

    ``n_shingles``
        the number of distinct shingles of ``shingle_words`` words in the whole text;
    ``component_id``
        the smallest id in the document's connected component, including its own;
    ``kept``
        whether ``component_id`` is the document's own id.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``similarity``
    (inclusive). A pair is missed only if its signatures are too far apart. With the default layout
    this affects one in 280,000 pairs at exactly 0.8 (``SignatureLayout.miss_probability``).

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are never
    linked either, and are kept. Duplicate rows get identical results.

    Args:
        tile_bytes: the text size of each of the two blocks a task compares. Does not affect results.
    """
    require_at_least(1, shingle_words=shingle_words, tile_bytes=tile_bytes)
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    rule = LinkRule(
        shingle_words, Fraction(similarity).limit_denominator(10**6), signatures
    )
    texts = docs.select(
        get_id_column(docs, id_col).alias("node"),
        get_text_column(docs, text_col).alias("text"),
    )

    signatures_df = materialize(_compute_signatures(texts, rule))
    comparable = signatures_df.filter("node IS NOT NULL AND n_shingles > 0")
    duplicate_fingerprints = materialize(
        comparable.groupBy("fingerprint")
        .agg(F.min("node").alias("original"), F.max("node").alias("latest"))
        .filter("original < latest")
        .drop("latest")
    )

    def with_representative(df: DataFrame) -> DataFrame:
        representative = F.expr(
            "CASE WHEN node IS NOT NULL THEN coalesce(original, node) END"
        )
        return lookup_join(
            df, duplicate_fingerprints, "fingerprint", "left", signatures_df
        ).withColumn("original", representative)

    representatives = with_representative(comparable).filter("node = original")
    representatives = materialize(
        representatives.drop("fingerprint", "original").distinct()
    )
    components = _find_components(representatives, texts, rule, tile_bytes).toDF(
        "original", "component"
    )
    all_nodes = materialize(
        with_representative(signatures_df).select("node", "n_shingles", "original")
    )
    component = F.coalesce("component", "original")
    return lookup_join(all_nodes, components, "original", "left").select(
        F.col("node").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicates`, with all their columns.

    Rows with the same id are deduplicated. All rows with a null id are retained.
    """
    key_col = make_temp_column_name()
    rank_col = make_temp_column_name()
    flagged_ids = materialize(
        groups.filter(column(id_col).isNotNull())
        .groupBy(column(id_col).alias(key_col))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    keyed_docs = docs.withColumn(key_col, get_id_column(docs, id_col))
    remaining = lookup_join(
        keyed_docs, flagged_ids.select(key_col), key_col, "left_anti"
    )
    if not (duplicate_ids := flagged_ids.filter("kept").select(key_col)).isEmpty():
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        ranked = lookup_join(
            keyed_docs, duplicate_ids, key_col, "left_semi"
        ).withColumn(rank_col, row_number)
        remaining = remaining.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))
    return remaining.drop(key_col)


def _compute_signatures(texts: DataFrame, rule: LinkRule) -> DataFrame:
    def compute_fields(batch: pa.StringArray) -> dict[str, object]:
        shingle_sets = build_shingle_sets(batch, rule.shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [fingerprint(shingles) for shingles in shingle_sets],
            "signature": from_matrix(rule.signatures.sign(shingle_sets)),
        }

    weight = F.greatest(F.octet_length("text"), F.lit(_LEAST_TEXT_BYTES))
    fields = "n_shingles long, fingerprint binary, signature array<long>"
    return with_text_fields(
        texts.withColumn("weight", weight), "text", fields, compute_fields
    ).drop("text")


def find_candidate_groups(
    signatures_df: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return ``(pivot, node)`` for every node that shares a key with a pivot other than itself.

    A key's pivot is the smallest node with that key. Hot keys use the smallest node in a sample
    instead, to avoid shuffling all their rows to one task. Any node with the key is a valid pivot.
    """
    masks = ", ".join(f"{mask}L" for mask in layout.masks)

    def explode_keys(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("node", "posexplode(signature) AS (place, chunk)")
            .selectExpr("*", f"explode(array({masks})) AS mask")
            .selectExpr("node", "xxhash64(place, mask, chunk & mask) AS key")
        )

    hot_key_threshold = HOT_KEY_ROWS.of(signatures_df.sparkSession)
    fraction = min(1.0, _SAMPLED_HOLDERS / hot_key_threshold)
    hot_keys = materialize(
        explode_keys(signatures_df.sample(fraction, seed=0))
        .groupBy("key")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("holders"))
        .filter(F.col("holders") >= hot_key_threshold * fraction)
        .drop("holders")
    )
    key_window = Window.partitionBy("key")
    return (
        lookup_join(
            explode_keys(repartition_if_small(signatures_df, "node")),
            hot_keys,
            "key",
            "left",
        )
        .withColumn("key", F.expr("if(pivot IS NULL, key, xxhash64(key, node))"))
        .select(
            F.coalesce("pivot", F.min("node").over(key_window)).alias("pivot"), "node"
        )
        .filter("pivot != node")
        .distinct()
    )


def _find_components(
    signatures_df: DataFrame, texts: DataFrame, rule: LinkRule, tile_bytes: int
) -> DataFrame:
    """Return ``(node, component)`` for nodes linked directly or transitively to a smaller node."""
    members = materialize(find_candidate_groups(signatures_df, rule.signatures))
    pivots = members.selectExpr("pivot", "pivot AS node").distinct()
    memberships = materialize(
        members.union(pivots).join(signatures_df.select("node", "weight"), "node")
    )
    large_groups = materialize(
        memberships.groupBy("pivot")
        .agg(_count_blocks(F.sum("weight"), F.count("*"), tile_bytes).alias("blocks"))
        .filter("blocks > 1")
    )
    # Keep only texts in a candidate group. "seats" lists a node's memberships, at most one per key.
    node_memberships = (
        lookup_join(memberships, large_groups, "pivot", "left")
        .groupBy("node")
        .agg(
            F.expr("collect_set(struct(pivot, coalesce(blocks, 1) AS blocks)) AS seats")
        )
    )
    node_memberships = materialize(node_memberships.join(signatures_df, "node"))
    candidates = materialize(lookup_join(texts, node_memberships, "node").distinct())

    # Replicate the pivot to every tile of its group so that it connects links across tiles.
    blocks_expr = "if(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(pivot, node), blocks)))"
    tiles = candidates.selectExpr("*", "inline(seats)")
    tiles = tiles.selectExpr("*", f"explode({blocks_expr}) AS block")
    tiles = tiles.selectExpr("*", "xxhash64(pivot, block) AS tile", "0 AS side")
    components = connected_components(materialize(link_tiles(tiles, rule)))
    if large_groups.isEmpty():
        return components

    linkable = _filter_linkable(
        candidates.filter("exists(seats, seat -> seat.blocks > 1)"), rule
    )
    linkable = lookup_join(linkable, components, "node", "left")
    linkable = materialize(
        linkable.withColumn("component", F.coalesce("component", "node"))
    )
    extra_links = link_tiles(_assign_remaining_tiles(linkable, tile_bytes), rule)
    return connected_components(materialize(extra_links.union(components)))


def _filter_linkable(candidates: DataFrame, rule: LinkRule) -> DataFrame:
    """Keep texts that share enough shingles with all other texts combined to allow a link."""
    candidates = candidates.withColumn("id", F.xxhash64("node", "signature", "text"))
    unshared_counts = materialize(
        count_unshared_shingles(candidates, rule.shingle_words)
    )
    shared = F.expr("n_shingles - coalesce(lone, 0)") * rule.similarity.denominator
    required = F.col("n_shingles") * rule.similarity.numerator
    return lookup_join(candidates, unshared_counts, "id", "left").filter(
        shared >= required
    )


def _assign_remaining_tiles(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign tiles that compare each text outside its group's largest component with all others.

    Those texts go in the group's first ``outer_blocks`` blocks, and the largest component (``core``)
    goes in the rest. A tile is a pair of blocks, at least one of which is an outer block.
    """
    memberships = candidates.selectExpr("*", "inline(seats)").filter("blocks > 1")
    component_sizes = memberships.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("texts")
    )
    largest = F.max(F.struct("weight", "texts", "component"))
    outer_blocks = _count_blocks(
        F.sum("weight") - largest["weight"],
        F.sum("texts") - largest["texts"],
        tile_bytes,
    )
    block_counts = materialize(
        component_sizes.groupBy("pivot")
        .agg(
            largest["component"].alias("core"),
            outer_blocks.alias("outer_blocks"),
            _count_blocks(largest["weight"], largest["texts"], tile_bytes).alias(
                "core_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    assignments = lookup_join(memberships, block_counts, "pivot").selectExpr(
        "*",
        "if(component = core, outer_blocks + pmod(xxhash64(node), core_blocks), "
        "pmod(xxhash64(node), outer_blocks)) AS block",
        "outer_blocks + if(component = core, 0, core_blocks) AS partners",
    )
    return assignments.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    ).selectExpr(
        "xxhash64(pivot, least(block, partner), greatest(block, partner)) AS tile",
        "int(block > partner) AS side",
        "component AS node",
        "signature",
        "text",
    )


def _count_blocks(total_weight: Column, num_texts: Column, tile_bytes: int) -> Column:
    """Return the number of blocks needed for the total weight, at most one per text."""
    return F.least(F.ceil(total_weight / tile_bytes), num_texts)
