"""An exact similarity upper bound that prunes most pairs of texts sharing only a passage.

A text's similarity to any other is at most the fraction of its shingles that occur in other texts.
That fraction is computed in one linear pass: shingles are bucketed by hash, and each slice of the
input emits a given shingle at most twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrow import from_blobs, to_blobs
from factorloom.llm.arrays import assign_shards, count_by_shard
from factorloom.llm.batches import (
    count_groups,
    repartition_round_robin,
    iter_text_slices,
)
from factorloom.llm.minhash import build_shingle_sets

# Bytes of text per slice (the unit of map-side shingle pruning) and per bucket.
_SLICE_BYTES = 2**22
_BUCKET_BYTES = 2**23


def count_unshared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles of each ``(id, text)`` row that occur in no other row.

    Returns ``(id, lone)``, where ``lone`` is the count. Rows with no such shingles are omitted.
    """
    n_buckets = count_groups(texts, _BUCKET_BYTES)

    def bucket_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining_ids = batch["id"].to_numpy()
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                sets = build_shingle_sets(text_slice, shingle_words)
                ids, remaining_ids = np.split(remaining_ids, [len(text_slice)])
                yield _batch_by_bucket(
                    np.concatenate(sets), ids.repeat(list(map(len, sets))), n_buckets
                )

    bucketed_df = texts.select("id", "text").mapInArrow(
        bucket_shingles, "bucket int, shingles binary, holders binary"
    )
    return (
        repartition_round_robin(bucketed_df, "bucket", n_buckets)
        .groupBy("bucket")
        .applyInArrow(_count_unshared_in_bucket, "id long, lone long")
        .groupBy("id")
        .agg(F.sum("lone").alias("lone"))
    )


def _batch_by_bucket(
    shingles: np.ndarray, doc_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack shingles and their document ids into one row per bucket.

    Two occurrences are enough to prove that a shingle is shared, so the rest are dropped.
    """
    sort_idx = np.argsort(shingles)
    is_redundant = shingles[sort_idx[2:]] == shingles[sort_idx[:-2]]
    keep = np.delete(sort_idx, np.flatnonzero(is_redundant) + 2)
    bucket_ids, sizes = count_by_shard(assign_shards(shingles[keep], n_buckets))
    blobs = {
        "shingles": to_blobs(shingles[keep], sizes),
        "holders": to_blobs(doc_ids[keep], sizes),
    }
    return pa.record_batch({"bucket": bucket_ids, **blobs})


def _count_unshared_in_bucket(received: pa.Table) -> pa.Table:
    shingles = from_blobs(received["shingles"], np.uint64)
    _, first_idx, counts = np.unique(shingles, return_index=True, return_counts=True)
    doc_ids = from_blobs(received["holders"], np.int64)[first_idx[counts == 1]]
    return pa.table(list(np.unique(doc_ids, return_counts=True)), ["id", "lone"])
