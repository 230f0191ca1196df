"""Vectorized local alignment (Smith and Waterman, 1981) of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from factorloom.llm.arrays import bounded_slices, offsets, concat_ranges

# Per-word match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# Each cell packs its score in the high 32 bits and its alignment's start position in the low 32.
_SCORE_UNIT = 1 << 32
_CELLS_PER_BATCH = 2**15


class WordSpans(NamedTuple):
    """Non-empty contiguous spans of ``words``."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def select(self, indices: np.ndarray) -> WordSpans:
        return WordSpans(self.words, self.starts[indices], self.lengths[indices])


def align(queries: WordSpans, targets: WordSpans) -> np.ndarray:
    """Return ``(score, start, stop)`` of the best local alignment for each query-target pair.

    ``start`` and ``stop`` delimit the aligned span in ``targets.words``. Ties are broken by the
    latest start position.
    """
    longest_first = np.argsort(-queries.lengths, stable=True)
    results = np.zeros((len(longest_first), 3), np.int64)
    for batch in bounded_slices(targets.lengths[longest_first] + 1, _CELLS_PER_BATCH):
        indices = longest_first[batch]
        results[indices] = _align_batch(
            queries.select(indices), targets.select(indices)
        )
    return results


def _align_batch(queries: WordSpans, targets: WordSpans) -> np.ndarray:
    """Align a batch of pairs by filling their horizontally stacked score matrices row by row.

    Gaps within a row are computed as a running maximum after offsetting each cell by its
    cumulative gap penalty. The first cell of each pair keeps a score of zero and has an offset
    that exceeds every preceding score, so scores cannot propagate between pairs.
    """
    widths = targets.lengths + 1
    bounds = offsets(widths)
    pair_starts = bounds[:-1]
    stops = concat_ranges(targets.starts, widths)
    target_words = targets.words[stops - 1]
    gap_costs = np.full(bounds[-1], GAP)
    gap_costs[pair_starts] = MATCH * min(queries.lengths[0], widths.max()) + 1
    gap_offsets = np.cumsum(gap_costs) * _SCORE_UNIT

    row, column_max = stops.copy(), stops.copy()
    for query_pos in range(queries.lengths[0]):
        num_pairs = np.count_nonzero(queries.lengths > query_pos)
        num_cells = bounds[num_pairs]
        query_words = np.repeat(
            queries.words[queries.starts[:num_pairs] + query_pos], widths[:num_pairs]
        )
        is_match = query_words[1:] == target_words[1:num_cells]
        diagonal = row[: num_cells - 1] + np.where(
            is_match, MATCH * _SCORE_UNIT, -MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(row[:num_cells] - GAP * _SCORE_UNIT, stops[:num_cells])
        np.maximum(row[1:], diagonal, out=row[1:])
        row[pair_starts[:num_pairs]] = stops[pair_starts[:num_pairs]]
        row = (
            np.maximum.accumulate(row + gap_offsets[:num_cells])
            - gap_offsets[:num_cells]
        )
        np.maximum(column_max[:num_cells], row, out=column_max[:num_cells])

    pair_max = np.maximum.reduceat(column_max, pair_starts)
    ends = np.minimum.reduceat(
        np.where(column_max == np.repeat(pair_max, widths), stops, _SCORE_UNIT),
        pair_starts,
    )
    return np.column_stack([*np.divmod(pair_max, _SCORE_UNIT), ends])
