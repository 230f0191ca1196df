"""Log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count is quantised to a level on a logarithmic scale, and the pairs ``(key, 1)`` up to ``(key,
level)`` are inserted into a Bloom filter. A lookup probes successive levels until the first miss.
Levels are never underestimated, and the chance of an overestimate decays exponentially with its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from factorloom.llm.arrays import GOLDEN_RATIO_64, mix64

# All five bits of a probe are in the same 64-bit word, so each probe needs one memory access.
# The lookup table maps a pair of bit positions to their combined mask.
_ONE_BIT_MASKS = 1 << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()


@dataclass(frozen=True)
class CountFilter:
    """Encoding scheme for counts. The filters themselves are arrays of 64-bit words.

    Attributes:
        base: the ratio between the counts of adjacent levels.
        bits_per_entry: bits per inserted pair. 12 gives a false positive rate of about 1 in 90.
    """

    base: float = 1.5
    bits_per_entry: int = 12

    def __post_init__(self) -> None:
        if not (self.base >= 1.05 and self.bits_per_entry >= 4):
            raise ValueError("base must be at least 1.05 and bits_per_entry at least 4")

    @cached_property
    def _least_counts(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**63, self.base) + 1))
        )

    @property
    def level_type(self) -> np.dtype:
        """The smallest dtype that can represent every level."""
        return np.min_scalar_type(len(self._least_counts))

    def quantised(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantised counts, as a lookup without false positives would."""
        return self.count_of(self._level_of(counts))

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given distinct keys and their counts."""
        levels = self._level_of(counts)
        words = np.zeros(int(levels.sum()) * self.bits_per_entry // 64 + 1, np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *_probe(keys, level, len(words)))
        return words

    def look_up(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the approximate count of each key, or 0 if its first probe misses."""
        return self.count_of(self.levels(words, keys))

    def levels(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive successful probes for each key."""
        levels = np.zeros(len(keys), np.intp)
        active = np.arange(len(keys))
        last_level = 0
        max_level = len(self._least_counts) - 1
        # Few keys reach high levels, so probe more levels at once on each iteration.
        while len(active) and last_level < max_level:
            probe_levels = np.arange(
                last_level + 1, min(2 * last_level + 2, max_level) + 1
            )
            word_idx, masks = _probe(keys[active], probe_levels[:, None], len(words))
            all_hit = np.logical_and.accumulate(words[word_idx] & masks == masks)
            levels[active] += all_hit.sum(axis=0)
            active = active[all_hit[-1]]
            last_level = probe_levels[-1]
        return levels.astype(self.level_type)

    def count_of(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of the integer count range for each level."""
        min_counts = self._least_counts
        return np.concatenate([[0], (min_counts[:-1] + min_counts[1:] - 1) / 2])[levels]

    def _level_of(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._least_counts, counts, "right")


def _probe(
    keys: np.ndarray, level: np.ndarray | int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask at ``level``, for a filter of ``size`` words."""
    hashes = mix64(
        keys + np.multiply(level, GOLDEN_RATIO_64, dtype=np.uint64, casting="unsafe")
    )
    fields = hashes.view(np.int64)
    masks = (
        _TWO_BIT_MASKS[fields & 4095]
        | _TWO_BIT_MASKS[fields >> 12 & 4095]
        | 1 << (hashes >> 24 & 63)
    )
    return ((hashes >> 32) * size >> 32).view(np.int64), masks
