"""Exact n-gram counting, with the results stored in sharded log-frequency Bloom filters.

Each n-gram is keyed by a 64-bit hash, whose leading bits also determine its shard. Counts are
pre-aggregated map-side, so even the most frequent n-gram reaches its shard as one entry per sender.
A second, much smaller shuffle aggregates the number of distinct words that follow each context.

A shard's filters use only the lower 32 bits of a key, so a probe needs to carry only those bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.functions.arrow import (
    from_blobs,
    to_single_blob,
    prepare_worker,
    to_blobs,
)
from factorloom.llm.arrays import (
    differs_from_previous,
    find,
    concat_ranges,
    assign_shards,
    count_by_shard,
)
from factorloom.llm.batches import repartition_round_robin, iter_text_slices
from factorloom.llm.count_filter import CountFilter
from factorloom.llm.words import Words, extend_hashes, dictionary_encode_hashes

# The lowest bits of a key hold the n-gram's length.
MAX_ORDER = 7
# Key of the end-of-text token. It also serves as the context of the first word.
END = np.uint64(1)

_CLEAR_ORDER_MASK = ~np.uint64(MAX_ORDER)
# Bytes of text that a task pre-aggregates before emitting partial counts.
_PARTIAL_COUNT_BYTES = 2**22
_PARTIAL_COUNT_SCHEMA = "shard int, words binary, word_counts binary, contexts binary, endings binary, counts binary"


class Tokens(NamedTuple):
    """Token keys for a batch of texts, with the offsets that delimit each text."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Tokens:
        """Lowercase ASCII letters, split on whitespace and append an end token to each text."""
        keys, lengths = [], [[0]]
        for text_slice in iter_text_slices(texts):
            words = Words.of(pc.ascii_lower(text_slice))
            keys.append(
                np.insert(words.hashes() & _CLEAR_ORDER_MASK | 1, words.bounds[1:], END)
            )
            lengths.append(words.counts + 1)
        return cls(np.concatenate(keys), np.concatenate(lengths).cumsum())

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For lengths 2 to ``order``, yield each token's context key, the key of the n-gram ending
        at it, and the indices of tokens too close to the start of their text to end one.
        """
        keys = self.keys
        endings = ending_hashes(self.keys)
        lengths = np.diff(self.bounds)
        for length in range(2, order + 1):
            contexts = np.roll(keys, 1)
            keys = ngram_keys(contexts, endings)
            yield contexts, keys, concat_ranges(
                self.bounds[:-1], np.minimum(lengths, length - 2)
            )


def ending_hashes(word_keys: np.ndarray) -> np.ndarray:
    """Return 32-bit hashes that distinguish words following the same context."""
    return (word_keys >> 32).astype(np.uint32)


def ngram_keys(contexts: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by extending each context by one word."""
    return (
        extend_hashes(contexts, endings) & _CLEAR_ORDER_MASK
        | (contexts & MAX_ORDER) + 1
    )


def ngram_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the number of tokens in each n-gram. The lower 32 bits of a key are sufficient."""
    return keys & MAX_ORDER


def _lower_half(keys: np.ndarray) -> np.ndarray:
    return keys & 2**32 - 1


class LookupResult(NamedTuple):
    """Shard lookup results, in the order of the requested keys.

    Attributes:
        count_levels: the quantised count of every key.
        successor_levels: the quantised successor count of each key that can be a context.
        word_counts: the exact count of each unigram key.
    """

    count_levels: np.ndarray
    successor_levels: np.ndarray
    word_counts: np.ndarray


class Shard(NamedTuple):
    """Bloom filters of n-gram counts and successor counts, plus exact unigram counts."""

    words: np.ndarray
    word_counts: np.ndarray
    count_filter: np.ndarray
    successor_filter: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> Shard:
        """Deserialize a shard from its row in the shard table. An empty shard has no row."""
        return cls(*(from_blobs(row[name], np.uint64) for name in cls._fields))

    def answer(self, keys: np.ndarray, codec: CountFilter, order: int) -> LookupResult:
        """Look up ``keys``. Only unigram keys need their upper 32 bits."""
        contexts = keys[ngram_lengths(keys) < order]
        words = keys[ngram_lengths(keys) == 1]
        word_counts = np.zeros(len(words), np.uint64)
        if not len(self.count_filter):
            zero_levels = np.zeros(len(keys), codec.level_type)
            return LookupResult(zero_levels, zero_levels[: len(contexts)], word_counts)
        indices = find(words, self.words)
        word_counts[indices >= 0] = self.word_counts[indices[indices >= 0]]
        return LookupResult(
            codec.levels(self.count_filter, _lower_half(keys)),
            codec.levels(self.successor_filter, _lower_half(contexts)),
            word_counts,
        )


def count_ngrams(
    texts: DataFrame, order: int, num_shards: int, codec: CountFilter
) -> DataFrame:
    """Count n-grams in ``text`` into one row per :class:`Shard`, with ``n_tokens`` and ``n_words``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _PARTIAL_COUNT_BYTES):
                yield from _compute_partial_counts(
                    Tokens.of(text_slice), order, num_shards
                )

    blob_fields = ", ".join(f"{name} binary" for name in Shard._fields)
    partial_counts = repartition_round_robin(
        texts.select("text").mapInArrow(count_partition, _PARTIAL_COUNT_SCHEMA),
        "shard",
        num_shards,
    )
    merged_counts = partial_counts.groupBy("shard").applyInArrow(
        lambda table: _merge_partial_counts(table, num_shards, codec),
        f"{_PARTIAL_COUNT_SCHEMA}, count_filter binary",
    )
    return (
        repartition_round_robin(merged_counts, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(
            lambda table: _finalize_shard(table, codec),
            f"shard int, {blob_fields}, n_tokens long, n_words long",
        )
    )


def _compute_partial_counts(
    tokens: Tokens, order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    words, word_counts = _sum_by_key(*_count_keys(tokens.keys)[:2])
    yield _batch_by_shard(
        assign_shards(words, num_shards), words=words, word_counts=word_counts
    )
    for contexts, keys, incomplete in tokens.ngrams(order):
        valid = np.delete(np.arange(len(keys)), incomplete)
        keys, counts, positions = _count_keys(keys[valid])
        contexts = contexts[valid[positions]]
        endings = ending_hashes(tokens.keys[valid[positions]])
        shard_ids = assign_shards(keys, num_shards)
        # Sort equal contexts together so that they compress well in the shuffle.
        sort_order = np.argsort(shard_ids.astype(np.uint64) << 32 | contexts >> 32)
        yield _batch_by_shard(
            shard_ids[sort_order],
            contexts=contexts[sort_order],
            endings=endings[sort_order],
            counts=counts[sort_order].astype(np.uint32),
        )


def _merge_partial_counts(
    partial_counts: pa.Table, num_shards: int, codec: CountFilter
) -> pa.Table:
    """Return this shard's row with its count filter, plus successor counts sharded by context."""
    prepare_worker()
    words, word_counts = _sum_by_key(
        from_blobs(partial_counts["words"], np.uint64),
        from_blobs(partial_counts["word_counts"], np.uint64),
    )
    contexts = from_blobs(partial_counts["contexts"], np.uint64)
    keys = ngram_keys(contexts, from_blobs(partial_counts["endings"], np.uint32))
    sort_order, starts = _group(keys)
    sorted_counts = from_blobs(partial_counts["counts"], np.uint32)[sort_order]
    counts = np.add.reduceat(sorted_counts, starts, dtype=np.uint64)
    keys = keys[sort_order[starts]]
    contexts = contexts[sort_order[starts]]
    all_keys = np.concatenate([words, keys])
    filter_bits = codec.build(
        _lower_half(all_keys), np.concatenate([word_counts, counts])
    )

    contexts, successor_counts = np.unique(contexts, return_counts=True)
    successor_batch = _batch_by_shard(
        assign_shards(contexts, num_shards),
        contexts=contexts,
        counts=successor_counts.astype(np.uint32),
    )
    arrays = {"words": words, "word_counts": word_counts, "count_filter": filter_bits}
    shard_blobs = {
        name: to_single_blob(values, np.uint64) for name, values in arrays.items()
    }
    tables = [
        pa.table(successor_batch),
        pa.table({"shard": partial_counts["shard"][:1], **shard_blobs}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _finalize_shard(shard_rows: pa.Table, codec: CountFilter) -> pa.Table:
    prepare_worker()
    contexts, successor_counts = _sum_by_key(
        from_blobs(shard_rows["contexts"], np.uint64),
        from_blobs(shard_rows["counts"], np.uint32),
    )
    arrays = {
        name: from_blobs(shard_rows[name], np.uint64) for name in Shard._fields[:-1]
    }
    arrays["successor_filter"] = codec.build(_lower_half(contexts), successor_counts)
    return pa.table(
        {
            "shard": shard_rows["shard"][:1],
            **{
                name: to_single_blob(values, np.uint64)
                for name, values in arrays.items()
            },
            "n_tokens": [int(arrays["word_counts"].sum())],
            "n_words": [len(arrays["words"])],
        }
    )


def _batch_by_shard(
    sorted_shard_ids: np.ndarray, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Build one partial-count row per shard with its slice of each array; other fields are null."""
    shard_ids, sizes = count_by_shard(sorted_shard_ids)
    names = [field.split()[0] for field in _PARTIAL_COUNT_SCHEMA.split(", ")[1:]]
    fields = dict.fromkeys(names, pa.nulls(len(shard_ids), pa.binary()))
    fields.update({name: to_blobs(values, sizes) for name, values in arrays.items()})
    return pa.record_batch({"shard": shard_ids, **fields})


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their counts and the position of one occurrence of each."""
    distinct, codes = dictionary_encode_hashes(keys)
    positions = np.empty(len(distinct), np.intp)
    positions[codes] = np.arange(len(keys))
    return distinct, np.bincount(codes), positions


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each distinct key's start offset in that order."""
    sort_order = np.argsort(keys)
    return sort_order, np.flatnonzero(differs_from_previous(keys[sort_order]))


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_order, starts = _group(keys)
    return keys[sort_order[starts]], np.add.reduceat(
        values[sort_order], starts, dtype=np.uint64
    )
