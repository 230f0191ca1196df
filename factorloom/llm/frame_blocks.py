"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block stores ``BLOCK_VALUES`` values as little-endian 32-bit words:

1. the block's minimum, which is subtracted from every value;
2. the bit ``width`` in the low byte, and the number of exceptions in the upper bytes;
3. the low ``width`` bits of each difference, packed least significant bit first;
4. one word per exception (a difference that needs more bits): its position in the low byte, and
   its remaining high bits in the upper bytes.
"""

from __future__ import annotations

import math

import numpy as np

from factorloom.llm.arrays import offsets, run_indices, concat_ranges

BLOCK_VALUES = 256
WORD = np.dtype("<u4")

_WORD_BITS = 32
_HEADER_WORDS = 2
# 32 values of any bit width pack into a whole number of words.
_LANES = BLOCK_VALUES // _WORD_BITS
# Bits available in an exception word after the position byte.
_MAX_HIGH_BITS = 24


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and the block start offsets, which end with the total word count.

    Each block uses the smallest bit width that fits ``percentile`` percent of its differences. A
    trailing partial block is padded with its own minimum.
    """
    if pad_length := -len(values) % BLOCK_VALUES:
        pad_value = values[pad_length - BLOCK_VALUES :].min()
        values = np.concatenate([values, np.full(pad_length, pad_value)])
    blocks = values.astype(WORD, copy=False).reshape(-1, BLOCK_VALUES)
    minima = blocks.min(axis=1)
    differences = blocks - minima[:, None]
    rank = max(0, math.ceil(BLOCK_VALUES * percentile / 100) - 1)
    widths = np.maximum(
        _bit_lengths(np.partition(differences, rank, axis=1)[:, rank]),
        _bit_lengths(differences.max(axis=1)) - _MAX_HIGH_BITS,
    )
    masks = ((1 << widths) - 1).astype(WORD)[:, None]
    block, position = np.divmod(np.flatnonzero(differences > masks), BLOCK_VALUES)
    exception_counts = np.bincount(block, minlength=len(blocks))

    starts = offsets(_HEADER_WORDS + _LANES * widths + exception_counts)
    data_starts = starts[:-1] + _HEADER_WORDS
    words = np.empty(starts[-1], WORD)
    words[starts[:-1]] = minima
    words[starts[:-1] + 1] = widths | exception_counts << 8
    high_bits = differences[block, position] >> widths[block]
    words[concat_ranges(data_starts + _LANES * widths, exception_counts)] = (
        position | high_bits << 8
    )
    differences &= masks
    for width in np.unique(widths[widths > 0]).tolist():
        block_idx = np.flatnonzero(widths == width)
        words[data_starts[block_idx, None] + np.arange(_LANES * width)] = _pack(
            differences[block_idx], width
        )
    return words, starts


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at offsets ``starts`` and return their values, including any padding."""
    minima = words[starts]
    headers = words[starts + 1].astype(np.int64)
    widths = headers & 0xFF
    exception_counts = headers >> 8
    data_starts = starts + _HEADER_WORDS
    differences = np.zeros((len(starts), BLOCK_VALUES), WORD)
    for width in np.unique(widths[widths > 0]).tolist():
        block_idx = np.flatnonzero(widths == width)
        differences[block_idx] = _unpack(
            words[data_starts[block_idx, None] + np.arange(_LANES * width)], width
        )
    block = run_indices(exception_counts)
    patches = words[concat_ranges(data_starts + _LANES * widths, exception_counts)]
    differences[block, patches & 0xFF] |= patches >> 8 << widths[block].astype(WORD)
    return (differences + minima[:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    lanes = blocks.reshape(-1, _WORD_BITS).T.copy()
    packed = np.zeros((width, lanes.shape[1]), WORD)
    for position, values in enumerate(lanes):
        word, shift = divmod(position * width, _WORD_BITS)
        packed[word] |= values << shift
        if shift + width > _WORD_BITS:
            packed[word + 1] |= values >> (_WORD_BITS - shift)
    return packed.T.reshape(len(blocks), -1)


def _unpack(blocks: np.ndarray, width: int) -> np.ndarray:
    packed = blocks.reshape(-1, width).T.copy()
    lanes = np.empty((_WORD_BITS, packed.shape[1]), WORD)
    for position, values in enumerate(lanes):
        word, shift = divmod(position * width, _WORD_BITS)
        np.right_shift(packed[word], shift, out=values)
        if shift + width > _WORD_BITS:
            values |= packed[word + 1] << (_WORD_BITS - shift)
    lanes &= (1 << width) - 1
    return lanes.T.reshape(len(blocks), -1)
