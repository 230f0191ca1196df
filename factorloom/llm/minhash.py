"""Shingle sets and their chunked b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.arguments import require_at_least
from factorloom.llm.arrays import GOLDEN_RATIO_64, distinct, mix64, offsets
from factorloom.llm.words import Words, extend_hashes

# Sized so that all hash values for a batch of shingles fit in the CPU cache.
_SHINGLES_PER_BATCH = 1024


def build_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, word_counts = words.hashes(), words.counts
    shingles = words.windows(hashes, width)[1]
    bounds = offsets(np.maximum(word_counts - width + 1, 0)).tolist()
    shingle_sets = [
        distinct(shingles[start:stop]) for start, stop in zip(bounds, bounds[1:])
    ]
    for text_idx in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        shingle_sets[text_idx] = np.zeros(1, np.uint64)
        for word_hash in hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]:
            shingle_sets[text_idx] = extend_hashes(shingle_sets[text_idx], word_hash)
    return shingle_sets


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted shingle set. Equal sets have equal digests."""
    return hashlib.sha256(shingles).digest()[:16]


@dataclass(frozen=True)
class SignatureLayout:
    """Signature layout for multi-index Hamming search (Norouzi et al., 2012).

    A signature has ``chunks * chunk_symbols`` symbols, each the lowest ``bits`` of one MinHash. If
    two signatures differ in at most ``max_distance`` symbols then, by the pigeonhole principle, one
    of their chunks differs in at most ``chunk_errors``. Masking out every combination of that many
    symbols in each chunk therefore guarantees that they share at least one key.
    """

    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 12

    def __post_init__(self) -> None:
        require_at_least(1, chunks=self.chunks, bits=self.bits)
        if (
            not 0 <= self.chunk_errors < self.chunk_symbols
            or self.chunk_symbols * self.bits > 63
        ):
            raise ValueError(
                "a chunk needs more symbols than errors and must fit 63 bits"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """Bitmasks that each clear one combination of ``chunk_errors`` symbols in a chunk."""
        symbol_masks = [
            (1 << self.bits) - 1 << shift for shift in self._shifts.tolist()
        ]
        return list(
            map(sum, combinations(symbol_masks, self.chunk_symbols - self.chunk_errors))
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability of exceeding ``max_distance`` at the given Jaccard similarity."""
        p_diff = (1 - similarity) * (1 - 2.0**-self.bits)
        length = self.length
        return sum(
            math.comb(length, distance)
            * p_diff**distance
            * (1 - p_diff) ** (length - distance)
            for distance in range(self.max_distance + 1, length + 1)
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set, with each chunk packed into an integer."""
        min_hashes = np.full((len(sets), self.length), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = (
                    self._multipliers * values[start : start + _SHINGLES_PER_BATCH]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        symbols = (mix64(min_hashes.astype(np.uint64)) & (1 << self.bits) - 1).view(
            np.int64
        )
        return (
            symbols.reshape(len(sets), self.chunks, self.chunk_symbols) << self._shifts
        ).sum(2)

    def symbols(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack each signature's chunks into a row of individual symbols."""
        symbol_mask = (1 << self.bits) - 1
        symbols = signatures[:, :, None] >> self._shifts & symbol_mask
        return symbols.reshape(-1, self.length).astype(np.min_scalar_type(symbol_mask))

    @cached_property
    def _shifts(self) -> np.ndarray:
        return self.bits * np.arange(self.chunk_symbols)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a different permutation of the 32-bit hashes."""
        seeds = np.arange(1, self.length + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        return mix64(seeds).astype(np.uint32)[:, None] | 1
