"""Benchmark decontamination using n-gram seeds and local alignment.

Every word n-gram in the test items is a seed. The first pass computes each seed's document
frequency. The second pass joins every passage containing a seed, however frequent, to that seed's
items and scores it by local alignment, which tolerates substitutions, insertions and deletions.
Document frequencies are only used to distinguish a copy of a small part of an item from
boilerplate. Matching ignores case and punctuation.

Items are indexed in size-bounded blocks that are broadcast, so no document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import to_lists
from factorloom.functions.columns import column, get_column_type
from factorloom.llm.alignment import MATCH, WordSpans, align
from factorloom.llm.arrays import (
    bounded_slices,
    differs_from_previous,
    distinct,
    find,
    offsets,
    run_indices,
    concat_ranges,
    run_sums,
)
from factorloom.llm.batches import (
    count_groups,
    assign_groups,
    make_temp_column_name,
    share,
    get_text_column,
    iter_text_slices,
    with_text_fields,
)
from factorloom.llm.words import Words, letter_or_digit
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join

# Longer items are matched in sections of this many words, with 50% overlap.
_SECTION_WORDS = 256
# Number of (seed occurrence, item) pairs processed per batch.
_HITS_AT_A_TIME = 2**20
# Seed kinds: in few documents, in many documents but few items, or in many of both (boilerplate).
_RARE, _FREQUENT, _STOCK = range(3)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for selecting candidate passages and flagging them as copies of an item.

    Alignment scores are expressed as the equivalent number of exactly matching words.

    Attributes:
        seed_words: n-gram length. A copy must preserve this many consecutive words to be detected.
        rare_share: an n-gram in at most this fraction of the documents is rare.
        rare_docs: an n-gram in at most this many documents is also rare. So that a widely copied
            item keeps its rare seeds, those with up to twice its estimated copy count are rare too.
        stock_items: n-grams shared by more than this many items are boilerplate unless rare.
        min_share: an alignment scoring at least this fraction of the item's length is a copy,
            subject to ``min_words``.
        min_words: lower bound on the ``min_share`` threshold, capped at the item's length.
        enough_words: an alignment scoring this many words is a copy regardless of item length, if
            its passage contains at least half as many seeds. Boilerplate seeds are excluded, and
            other frequent seeds count once unless they are repeated in the item.
    """

    seed_words: int = 3
    rare_share: float = 1e-5
    rare_docs: int = 8
    stock_items: int = 8
    min_share: float = 0.5
    min_words: int = 7
    enough_words: int = 13

    def __post_init__(self) -> None:
        require_at_least(
            1,
            seed_words=self.seed_words,
            min_words=self.min_words,
            enough_words=self.enough_words,
        )

    def least_score(self, item_words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the minimum score for a copy, given item lengths and passage seed counts."""
        threshold = np.maximum(
            self.min_share * item_words, np.minimum(self.min_words, item_words)
        )
        has_enough_seeds = 2 * seeds >= self.enough_words
        return MATCH * np.where(
            has_enough_seeds, np.minimum(threshold, self.enough_words), threshold
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    block_bytes: int = 2**23,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``leaks`` array with ``(item_id, score, start, end)`` for each item found in a text.

    ``score`` is 1 for a complete, exact copy. ``start`` and ``end`` are the character offsets of
    the best match in the whole text; ties go to the last match. Items over 256 words are matched by
    section, and the best section is reported. Leaks are sorted by item id.

    All input rows are returned, including duplicates. Null and empty texts have no leaks, null and
    empty items match nothing, and items are deduplicated. Other columns pass through, except that
    an existing ``leaks`` column is replaced.

    Args:
        block_bytes: bytes of item text per broadcast index. Each block scans ``docs`` twice.
    """
    require_at_least(1, block_bytes=block_bytes)
    id_type = get_column_type(items, item_id_col).simpleString()
    leaks_ddl = f"leaks array<struct<item_id: {id_type}, score: double, start: long, end: long>>"
    texts = docs.select(get_text_column(docs, text_col).alias("text"))
    items = items.select(
        column(item_id_col).alias("id"),
        get_text_column(items, item_text_col).alias("text"),
    ).distinct()
    num_blocks = count_groups(items, block_bytes)

    def with_leaks(df: DataFrame, input_col: str, block: int) -> DataFrame:
        block_items = (
            assign_groups(items, num_blocks).filter(F.col("group") == block).toArrow()
        )
        index = _SeedIndex.of(block_items, rule.seed_words)
        classified_index = index.with_rare_seeds(*_count_documents(texts, index), rule)
        broadcast_index = share(docs.sparkSession, classified_index)
        return with_text_fields(
            df,
            input_col,
            leaks_ddl,
            lambda batch: {"leaks": broadcast_index.value.leaks(batch, rule)},
        )

    result = with_leaks(docs, text_col, 0)
    if num_blocks > 1:
        # Search the remaining blocks sequentially and join back only their matches.
        hash_col = make_temp_column_name()
        extra_leaks_col = make_temp_column_name()
        matches = (
            with_leaks(texts, "text", block).filter("size(leaks) > 0")
            for block in range(1, num_blocks)
        )
        match_dfs = [
            materialize(df.select(F.sha1("text").alias(hash_col), "leaks"))
            for df in matches
        ]
        merged = reduce(DataFrame.union, match_dfs).groupBy(hash_col)
        merged = materialize(
            merged.agg(F.flatten(F.collect_set("leaks")).alias(extra_leaks_col))
        )
        result = result.withColumn(hash_col, F.sha1(get_text_column(docs, text_col)))
        result = lookup_join(
            result,
            merged,
            hash_col,
            "left",
            texts.select(F.sha1("text").alias(hash_col)),
        )
        all_leaks = F.concat("leaks", F.coalesce(extra_leaks_col, F.array()))
        result = result.withColumn("leaks", all_leaks).drop(hash_col, extra_leaks_col)
    return result.withColumn("leaks", F.sort_array("leaks"))


def _normalize_words(texts: pa.StringArray) -> Words:
    return Words.of(pc.utf8_lower(texts), letter_or_digit)


@dataclass(frozen=True)
class _SeedIndex:
    """A block of items and an inverted index of their n-grams.

    Attributes:
        items: the words of each item, or of each section of a long item.
        origins: the index into ``ids`` for each entry of ``items``.
        seeds: the n-gram hashes, sorted ascending.
        postings: ``(seed, item, first, last)`` rows sorted by seed, with the word offsets of the
            seed's first and last occurrence in the item. ``with_rare_seeds`` adds the seed's kind.
    """

    width: int
    ids: pa.Array
    items: WordSpans
    origins: np.ndarray
    seeds: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> _SeedIndex:
        words = _normalize_words(items["text"].cast(pa.string()).combine_chunks())
        hashes = words.hashes()
        stride = _SECTION_WORDS // 2
        section_counts = np.maximum((words.counts - 1) // stride, 1)
        origins = run_indices(section_counts)
        starts = words.bounds[origins] + stride * concat_ranges(0, section_counts)
        lengths = np.minimum(words.bounds[origins + 1] - starts, _SECTION_WORDS)
        first_word, ngrams = words.windows(hashes, width)
        sizes = np.maximum(lengths - width + 1, 0)
        ngrams = ngrams[concat_ranges(np.searchsorted(first_word, starts), sizes)]
        seeds, seed = np.unique(ngrams, return_inverse=True)
        order = np.argsort(seed, stable=True)
        seed = seed[order]
        item = run_indices(sizes)[order]
        position = concat_ranges(0, sizes)[order]
        run_starts = np.flatnonzero(
            differs_from_previous(seed) | differs_from_previous(item)
        )
        last_pos = np.maximum.reduceat(position, run_starts)
        postings = np.column_stack(
            [seed[run_starts], item[run_starts], position[run_starts], last_pos]
        ).astype(np.int32)
        spans = WordSpans(hashes, starts, lengths)
        return cls(width, items["id"].combine_chunks(), spans, origins, seeds, postings)

    def with_rare_seeds(
        self, holders: np.ndarray, docs: int, rule: LeakRule
    ) -> _SeedIndex:
        """Classify seeds as rare, frequent or boilerplate, dropping only those in no document.

        Args:
            holders: the document frequency of each seed.
            docs: the total number of documents.
        """
        seed, item, position, _ = self.postings.T
        is_first_in_item = differs_from_previous(seed) | differs_from_previous(
            self.origins[item]
        )
        counts = holders[seed]
        is_boilerplate = np.bincount(seed[is_first_in_item])[seed] > rule.stock_items
        sizes = np.bincount(item)
        # Copying most of an item raises its median count; copying a passage raises a run of counts.
        median_counts = counts[np.lexsort((counts, item))][
            (offsets(sizes)[:-1] + sizes // 2)[item]
        ]
        counts_by_position = np.where(is_boilerplate, 0, counts)[
            np.lexsort((position, item))
        ]
        passage_counts = _max_window_min(
            counts_by_position, sizes, max(1, rule.enough_words - self.width + 1)
        )[item]
        base_threshold = max(rule.rare_docs, rule.rare_share * docs)
        rare_threshold = np.maximum(
            2 * np.maximum(median_counts, passage_counts), base_threshold
        )
        kinds = np.select(
            [counts <= rare_threshold, is_boilerplate], [_RARE, _STOCK], _FREQUENT
        ).astype(np.int32)
        postings = np.column_stack([self.postings, kinds])[counts > 0]
        matched_seeds, postings[:, 0] = np.unique(postings[:, 0], return_inverse=True)
        return replace(self, seeds=self.seeds[matched_seeds], postings=postings)

    def occurrences(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, first word index and seed index of each seed occurrence."""
        first_word, ngrams = words.windows(hashes, self.width)
        candidates = np.flatnonzero(
            self._sieve[(ngrams & len(self._sieve) - 1).view(np.int64)]
        )
        seed = find(ngrams[candidates], self.seeds)
        first_word = first_word[candidates[seed >= 0]]
        return (
            np.searchsorted(words.bounds, first_word, "right") - 1,
            first_word,
            seed[seed >= 0],
        )

    def leaks(self, texts: pa.StringArray, rule: LeakRule) -> pa.ListArray:
        """Return the best match for each item in each text, if it meets the score threshold."""
        words = _normalize_words(texts)
        hashes = words.hashes()
        text, first_word, seed = self.occurrences(words, hashes)
        matches = [np.empty((0, 6), np.int64)]
        for hits, postings in self._hits(seed):
            passages = self._passages(words, text[hits], first_word[hits], postings)
            text_idx, item, start, stop, seed_counts = passages
            aligned = align(
                self.items.select(item), WordSpans(hashes, start, stop - start)
            )
            is_match = aligned[:, 0] >= rule.least_score(
                self.items.lengths[item], seed_counts
            )
            matches.append(
                np.column_stack([text_idx, self.origins[item], aligned, item])[is_match]
            )

        sorted_matches = np.unique(np.concatenate(matches), axis=0)
        is_best = np.roll(
            differs_from_previous(sorted_matches[:, 0] << 32 | sorted_matches[:, 1]), -1
        )
        text, origin, score, start, stop, item = sorted_matches[is_best].T
        fields = {
            "item_id": self.ids.take(origin),
            "score": score / (MATCH * self.items.lengths[item]),
            "start": words.code_points(text, words.starts[start]),
            "end": words.code_points(text, words.ends[stop - 1]),
        }
        leaks = pa.record_batch(fields).to_struct_array()
        return to_lists(leaks, np.bincount(text, minlength=len(texts)))

    def _hits(self, seed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches that pair each index into ``seed`` with that seed's postings. All pairs for
        an item are in the same batch, so no passage is scored on only a subset of its seeds.
        """
        by_seed = np.argsort(seed, stable=True)
        unique_seeds, run_starts, counts = np.unique(
            seed[by_seed], return_index=True, return_counts=True
        )
        starts = self._posting_bounds[unique_seeds]
        stops = self._posting_bounds[unique_seeds + 1]
        postings = self.postings[concat_ranges(starts, stops - starts)]
        by_item = np.argsort(postings[:, 1], stable=True)
        postings = postings[by_item]
        seed_idx = run_indices(stops - starts)[by_item]
        run_starts = run_starts[seed_idx]
        counts = counts[seed_idx]
        bounds = offsets(np.unique(postings[:, 1], return_counts=True)[1])
        for item_slice in bounded_slices(run_sums(counts, bounds), _HITS_AT_A_TIME):
            batch = slice(bounds[item_slice.start], bounds[item_slice.stop])
            hits = by_seed[concat_ranges(run_starts[batch], counts[batch])]
            yield hits, np.repeat(postings[batch], counts[batch], axis=0)

    def _passages(
        self,
        words: Words,
        text: np.ndarray,
        first_word: np.ndarray,
        postings: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Expand each hit to a window that fits its item at twice the length, and merge overlaps.
        Return each passage's text, item, start word, exclusive stop word and qualifying hit count.
        """
        seed, item, first_pos, last_pos, kind = postings.T.astype(np.int64)
        start = np.maximum(first_word - 2 * last_pos, words.bounds[text])
        stop = np.minimum(
            first_word + 2 * (self.items.lengths[item] - first_pos),
            words.bounds[text + 1],
        )
        order = np.lexsort((start, item))
        text = text[order]
        item = item[order]
        start = start[order]
        stop = stop[order]
        max_stop = np.maximum.accumulate(item << 32 | stop)
        run_starts = np.flatnonzero(
            np.append(True, (item << 32 | start)[1:] >= max_stop[:-1])
        )
        passage = run_indices(np.diff(run_starts, append=len(item)))
        kind = kind[order]
        should_count = (last_pos > first_pos)[order]
        should_count[np.unique(passage << 32 | seed[order], return_index=True)[1]] = (
            True
        )
        hit_counts = np.add.reduceat(
            (kind == _RARE) | (kind == _FREQUENT) & should_count, run_starts
        )
        return (
            text[run_starts],
            item[run_starts],
            start[run_starts],
            np.maximum.reduceat(stop, run_starts),
            hit_counts,
        )

    @cached_property
    def _posting_bounds(self) -> np.ndarray:
        return offsets(np.bincount(self.postings[:, 0], minlength=len(self.seeds)))

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on the seeds' low hash bits; rejects most n-grams with one memory access."""
        prefilter = np.zeros(2 ** max(18, (8 * len(self.seeds)).bit_length()), bool)
        prefilter[self.seeds & len(prefilter) - 1] = True
        return prefilter


def _max_window_min(values: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Return each group's largest rolling minimum over ``length`` values, or 0 if it has fewer."""
    window_counts = np.maximum(sizes - length + 1, 0)
    starts = concat_ranges(offsets(sizes)[:-1], window_counts)
    group_max = np.zeros(len(sizes), values.dtype)
    window_min = reduce(np.minimum, (values[starts + shift] for shift in range(length)))
    np.maximum.at(group_max, run_indices(window_counts), window_min)
    return group_max


def _count_documents(texts: DataFrame, index: _SeedIndex) -> tuple[np.ndarray, int]:
    """Return the document frequency of each seed and the total number of documents."""
    broadcast_index = share(texts.sparkSession, index)
    num_seeds = len(index.seeds)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra counter at the end holds the total document count.
        doc_counts = np.zeros(num_seeds + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for words in map(_normalize_words, iter_text_slices(batch["text"])):
                text, _, seed = broadcast_index.value.occurrences(words, words.hashes())
                np.add.at(doc_counts, distinct(seed << 32 | text) >> 32, 1)
        nonzero_idx = np.flatnonzero(doc_counts)
        yield pa.record_batch({"seed": nonzero_idx, "docs": doc_counts[nonzero_idx]})

    partial_counts = texts.mapInArrow(count_partition, "seed long, docs long")
    totals = partial_counts.groupBy("seed").agg(F.sum("docs").alias("docs")).toArrow()
    broadcast_index.destroy()
    doc_counts = np.zeros(num_seeds + 1, np.int64)
    doc_counts[totals["seed"].to_numpy()] = totals["docs"].to_numpy()
    return doc_counts[:-1], int(doc_counts[-1])
