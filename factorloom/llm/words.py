"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts.

Words and n-grams are compared by 64-bit hashes that are deterministic across machines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import (
    GOLDEN_RATIO_64,
    differs_from_previous,
    mix64,
    offsets,
    run_indices,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & (data - 0x09 > 4)


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII alphanumerics and non-ASCII text except common punctuation."""
    word_mask = (
        (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    )
    symbol_starts = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    candidate_starts = np.flatnonzero(data | 1 == 0xE3)
    punct_starts = candidate_starts[
        data[candidate_starts + 1] == 0x80
    ]  # U+2000 to U+203F and U+3000 to U+303F
    word_mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return word_mask


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets delimiting each text. Texts must be non-null."""
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, (bounds - bounds[0]).astype(np.int64)


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word sequence by combining the hashes of its prefix and its last word."""
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + word_hashes)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges.

    Attributes:
        data: the bytes of all texts, each followed by a line feed.
        text_bounds: each text's start offset in ``data``, followed by the length of ``data``.
        starts: each word's start offset in ``data``.
        ends: each word's end offset in ``data``, exclusive.
        bounds: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.StringArray,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
    ) -> Words:
        """Split non-null texts into maximal runs of bytes that satisfy ``is_word_byte``."""
        data, text_bounds = text_bytes(pc.binary_join_element_wise(texts, "", "\n"))
        return cls.from_mask(data, text_bounds, is_word_byte(data))

    @classmethod
    def from_mask(
        cls, data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Build words from the runs in ``word_mask``, which must be false at each text's last byte."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def word(self, index: int) -> str:
        """Return the word at ``index`` as a string."""
        return self.data[self.starts[index] : self.ends[index]].tobytes().decode()

    def hashes(self) -> np.ndarray:
        """Hash each word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = uint64_view[self.starts[word_indices] + chunk_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[word_indices] - chunk_offsets, 8)
        ]
        tail_chunks = extend_hashes(chunk_offsets.view(np.uint64), mix64(tail_chunks))
        hashes[long_words] += np.add.reduceat(tail_chunks, offsets(n_tail_chunks)[:-1])
        return mix64(hashes)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``width``-word n-gram within a text."""
        count = max(0, len(hashes) - width + 1)
        ngram_hashes = hashes[:count]
        for shift in range(1, width):
            ngram_hashes = extend_hashes(ngram_hashes, hashes[shift : shift + count])
        ngram_starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return ngram_starts, ngram_hashes[ngram_starts]

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of words covered by a ``width``-word n-gram that repeats within its text."""
        ngram_starts, ngram_hashes = self.windows(hashes, width)
        text_indices = run_indices(np.maximum(self.counts - width + 1, 0)).view(
            np.uint64
        )
        _, ngram_ids = dictionary_encode_hashes(
            extend_hashes(text_indices, ngram_hashes)
        )
        duplicate_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        covered = np.zeros(len(self), bool)
        for shift in range(width):
            covered[duplicate_starts + shift] = True
        return covered

    def shapes(self) -> Words:
        """Return each whitespace-delimited word's shape: ``A`` per uppercase run, ``a`` per run
        of other letters and ``9`` per digit, so ``McFly-85,`` becomes ``AaAa-99,``."""
        classes = _CHARACTER_CLASSES[self.data]
        accented_starts = np.flatnonzero(self.data == 0xC3)
        uppercase_starts = accented_starts[self.data[accented_starts + 1] < 0x9F]
        classes[uppercase_starts] = classes[uppercase_starts + 1] = ord("A")
        keep_mask = differs_from_previous(classes) | (classes | 0x20 != ord("a"))
        data = classes[np.flatnonzero(keep_mask)]
        text_bounds = offsets(
            np.add.reduceat(keep_mask, self.text_bounds[:-1], dtype=np.int32)
        )
        return Words.from_mask(data, text_bounds, not_blank(data))

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within each text."""
        if not len(byte_offsets):
            return byte_offsets
        continuations = np.flatnonzero(is_continuation(self.data))
        text_starts = self.text_bounds[text_indices]
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - n_continuations


def dictionary_encode_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in first-seen order and each input's dictionary index."""
    encoded = pa.array(hashes).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _character_class(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "9" if character.isdigit() else character
    )


_CHARACTER_CLASSES = np.array([_character_class(byte) for byte in range(256)], np.uint8)
