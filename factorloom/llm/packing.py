"""Packing of tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Documents are hash-partitioned into fixed-size pools, which also mixes sources and duplicates. This
is the only shuffle, and it moves text, which is smaller than its token ids. Each pool is tokenized
once and packed using the histogram of its piece lengths. The result depends only on the input rows,
not on their order or partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import to_blobs
from factorloom.functions.columns import column, get_column_type
from factorloom.llm.arrays import offsets, run_indices, concat_ranges
from factorloom.llm.batches import (
    count_groups,
    repartition_round_robin,
    assign_groups,
    get_text_column,
)
from factorloom.llm.tokenization import TextEncoder, broadcast_encoder

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# A sequence id stores its pool index shifted left by this many bits.
_POOL_SHIFT = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 16,
    pool_bytes: int = 2**23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, split it into pieces and pack them into sequences.

    The result has one row per piece and only these columns:

    ``id_col``, ``doc_tokens``
        the document's id and token count;
    ``start``, ``length``, ``ids``
        the piece's token range, and its token ids as little-endian unsigned 32-bit integers;
    ``sequence_id``, ``offset``
        the piece's sequence and position in it. Offsets are contiguous; sequence ids are not.

    Every token is in exactly one piece. A null or empty text produces only ``end_id``. Duplicate
    rows and rows with a null id are packed like any other, and empty input produces no pieces.

    Args:
        tokenizer_path: the path of a ``tokenizers`` JSON file.
        capacity: the maximum tokens per sequence. Longer documents are split at its multiples.
        max_slack: sequences with more unused capacity than this are concatenated and split again
            if that saves a sequence. Pass ``capacity`` to never split a document that fits.
        pool_bytes: the amount of text packed together. A pool leaves at most one sequence of padding
            beyond ``max_slack`` per sequence.
    """
    require_at_least(1, capacity=capacity, pool_bytes=pool_bytes)
    require_at_least(0, max_slack=max_slack)
    schema = f"id {get_column_type(docs, id_col).simpleString()}, {_PIECE_SCHEMA}"
    texts = docs.select(
        column(id_col).alias("id"), get_text_column(docs, text_col).alias("text")
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    num_pools = count_groups(texts, pool_bytes)
    return (
        repartition_round_robin(assign_groups(texts, num_pools), "group", num_pools)
        .groupBy("group")
        .applyInArrow(
            lambda pool: _pack_pool(pool, encoder.value, capacity, max_slack), schema
        )
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ordered piece ``lengths`` and token ``ids``.

    The ids are padded to ``capacity``, unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("filled"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("filled") == 1, F.col("filled"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(
        concatenated, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), padded.alias("ids")
    )


def least_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield bin patterns (multisets of lengths) and repeat counts until the histogram is exhausted.

    Each combines the longest remaining length with those that bring it closest to ``capacity``.
    """
    remaining = dict(histogram)
    lengths = sorted(length for length, count in remaining.items() if count)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]
        yield pattern, repeats


def _solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], max_sum: int
) -> Counter[int]:
    """Return the multiset of remaining lengths with the largest sum not exceeding ``max_sum``.

    Bit ``s`` of ``reachable`` is set if some multiset sums to ``s``. Longer lengths are tried first,
    saving the short ones for later gaps. Copies are added in batches of 1, 2, 4 and so on.
    """
    reachable, sum_mask = 1, (2 << max_sum) - 1
    steps: list[tuple[int, int, int]] = []
    for index in range(bisect_right(lengths, max_sum) - 1, -1, -1):
        length = lengths[index]
        copies = min(remaining[length], max_sum // length)
        batch_size = 1
        while copies:
            batch_size = min(batch_size, copies)
            steps.append((reachable, length, batch_size))
            reachable |= (reachable << length * batch_size) & sum_mask
            copies = copies - batch_size
            batch_size = 2 * batch_size
        if reachable >> max_sum:
            break
    selected: Counter[int] = Counter()
    target = reachable.bit_length() - 1
    for prev_reachable, length, batch_size in reversed(steps):
        if not target:
            break
        if not prev_reachable >> target & 1:
            selected[length] += batch_size
            target -= length * batch_size
    return selected


def assign_positions(lengths: np.ndarray, capacity: int, max_slack: int) -> np.ndarray:
    """Pack pieces into bins of ``capacity`` and return their positions in the concatenated bins."""
    full_bins: list[list[int]] = []
    underfilled_bins: list[list[int]] = []
    for pattern, repeats in least_slack_patterns(Counter(lengths.tolist()), capacity):
        bin_ = sorted(pattern.elements(), reverse=True)
        (full_bins if capacity - sum(bin_) <= max_slack else underfilled_bins).extend(
            [bin_] * repeats
        )
    if sum(map(sum, underfilled_bins)) <= (len(underfilled_bins) - 1) * capacity:
        underfilled_bins = [[length for bin_ in underfilled_bins for length in bin_]]
    bins = full_bins + underfilled_bins
    slot_lengths = np.array([length for bin_ in bins for length in bin_], np.int64)
    slots_per_bin = np.array([len(bin_) for bin_ in bins], np.int64)
    bin_, slot_offsets = run_indices(slots_per_bin), offsets(slot_lengths)
    slot_positions = (
        bin_ * capacity + slot_offsets[:-1] - slot_offsets[offsets(slots_per_bin)[bin_]]
    )
    positions = np.empty(len(lengths), np.int64)
    positions[np.argsort(lengths, stable=True)] = slot_positions[
        np.argsort(slot_lengths, stable=True)
    ]
    return positions


def _cut_at_multiples(
    positions: np.ndarray, lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges at multiples of ``capacity``; return each part's range, offset in it and length."""
    first_bin = positions // capacity
    ends = positions + lengths
    part_counts = (ends - 1) // capacity - first_bin + 1
    range_idx = run_indices(part_counts)
    bin_starts = concat_ranges(first_bin, part_counts) * capacity
    starts = np.maximum(bin_starts, positions[range_idx])
    return (
        range_idx,
        starts - positions[range_idx],
        np.minimum(bin_starts + capacity, ends[range_idx]) - starts,
    )


def _pack_pool(
    pool: pa.Table, encoder: TextEncoder, capacity: int, max_slack: int
) -> pa.Table:
    pool = pool.sort_by([("id", "ascending"), ("text", "ascending")])
    token_ids, doc_tokens = encoder.encode(pool["text"].combine_chunks())
    doc_idx, starts, lengths = _cut_at_multiples(
        np.zeros_like(doc_tokens), doc_tokens, capacity
    )
    positions = assign_positions(lengths, capacity, max_slack)
    piece_idx, split_offsets, lengths = _cut_at_multiples(positions, lengths, capacity)
    bin_idx, offset = np.divmod(positions[piece_idx] + split_offsets, capacity)
    return pa.table(
        {
            "id": pool["id"].take(doc_idx[piece_idx]),
            "start": starts[piece_idx] + split_offsets,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx[piece_idx]],
            "sequence_id": (pool["group"][0].as_py() << _POOL_SHIFT) + bin_idx,
            "offset": offset,
            "ids": to_blobs(token_ids.astype("<u4", copy=False), lengths),
        }
    )
