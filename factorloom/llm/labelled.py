"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.columns import column, require_columns
from factorloom.llm.batches import TextFields, get_text_column, with_text_fields

_HASH_RANGE = 2**32


def collect_labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    schema: str,
    featurize: TextFields,
    *,
    max_examples: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> pa.Table:
    """Collect ``label`` and the text features in ``schema`` for up to ``max_examples`` documents.

    Documents are sampled and ordered by a hash of their id, so the result does not depend on
    partitioning. Labels other than 0 and 1, null ids and ids with conflicting labels are dropped.
    The result is deduplicated by id, even if either input has duplicates.
    """
    require_at_least(1, max_examples=max_examples)
    require_columns(labels, id_col, label_col)
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("double").alias("label")
    ).filter("id IS NOT NULL AND label IN (0, 1)")
    # Downsample first so the number of rows sent to the final limit stays close to that limit.
    sample_fraction = min(1.0, (2 * max_examples + 100) / max(1, valid_labels.count()))
    sampled = (
        valid_labels.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(_HASH_RANGE)))
        .filter(F.col("draw") < sample_fraction * _HASH_RANGE)
        .groupBy("draw", "id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .orderBy("draw", "id")
        .limit(max_examples)
    )
    texts = docs.select(
        column(id_col).alias("id"), get_text_column(docs, text_col).alias("text")
    )
    features = with_text_fields(
        texts.join(F.broadcast(sampled), "id"), "text", schema, featurize
    )
    example_struct = F.struct(*features.drop("draw", "id", "text").columns)
    deduplicated = features.groupBy("draw", "id").agg(
        F.min(example_struct).alias("example")
    )
    collected = deduplicated.select("draw", "id", "example.*").toArrow()
    return collected.sort_by([("draw", "ascending"), ("id", "ascending")])
