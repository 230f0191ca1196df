"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word.

Tokenizers that split before whitespace encode a word the same way regardless of context. Texts are
therefore split into pieces, each worker caches the token ids per piece, and Arrow reassembles
the results. The output is identical to tokenizing the whole text.
"""

from __future__ import annotations

import os
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from factorloom.functions.arrow import to_lists
from factorloom.llm.arrays import bounded_slices, offsets
from factorloom.llm.batches import release_memory, share, iter_text_slices
from factorloom.llm.words import not_blank, text_bytes

# Environment variable that points to the directory of tokenizer files.
TOKENIZER_DIR = "TOKENIZER_DIR"

# Larger slices deduplicate better, but need about 15 times their size in memory.
_SLICE_BYTES = 2**21
# Per-worker cache size limit; the cache is cleared when it is exceeded.
_MEMORY_BYTES = 2**26
# The tokenizer is fastest at about 100 pieces per call.
_CALL_CHARACTERS = 2**10
# Non-ASCII characters that regular expressions may treat as whitespace.
_WIDE_BLANKS = [chr(0x180E), *filter(str.isspace, map(chr, range(0x80, 0x3001)))]
_WIDE_BLANK_ENDINGS = [int.from_bytes(char.encode()[-2:]) for char in _WIDE_BLANKS]
# Sample texts used to detect tokenizers whose tokens span piece boundaries.
_PROBES = [
    "It's a test, isn't it?\nYes.\n\n  New  lines;\tand tabs. \r\n Of the 12,345.60 in U.S.A. ",
    'a! b" c# d$ e% f& g(h) i* j+ well-known and/or example.com',
    " Größe, déjà vu.\xa0 \u3000 ΟΔΟΣ. e\u0301. 漢字 , end...\n",
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR} to the folder that holds {name}")
    return str(Path(directory) / name)


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Args:
        tokenizer_json: contents of a ``tokenizers`` JSON file.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        if not 0 <= end_id < 2**32:
            raise ValueError(f"end_id must be an unsigned 32-bit integer, not {end_id}")
        self._definition = tokenizer_json
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._can_cut = (
            self._tokenizer.pre_tokenizer is not None and self._passes_probes()
        )

    def __reduce__(self) -> tuple[type[TextEncoder], tuple[str, int]]:
        return type(self), (self._definition, self._end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        token_ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            slice_ids, slice_lengths = self._encode_slice(text_slice)
            token_ids.append(slice_ids)
            lengths.append(slice_lengths)
            release_memory()
        return np.concatenate(token_ids), np.concatenate(lengths)

    def _encode_slice(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if self._can_cut:
            pieces, piece_offsets = _cut(texts)
            pieces = pieces.dictionary_encode()
            encoded = self._recall(pieces.dictionary).take(pieces.indices)
        else:
            encoded = self._whole(texts)
            piece_offsets = np.arange(len(texts) + 1)
        bounds = encoded.offsets.to_numpy()[piece_offsets]
        return (
            np.insert(encoded.values.to_numpy(), bounds[1:], self._end_id),
            np.diff(bounds) + 1,
        )

    def _recall(self, pieces: pa.StringArray) -> pa.ListArray:
        """Look up the token ids of distinct pieces, tokenizing and caching any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_word = _has_stable_boundaries(pieces.take(misses))
        insert_order = np.concatenate([misses[is_word], misses[~is_word]])
        cache_indices[insert_order] = len(self._pieces) + np.arange(len(insert_order))
        words = pieces.take(misses[is_word])
        other_pieces = pieces.take(misses[~is_word])
        self._ids = pa.concat_arrays(
            [self._ids, self._joined(words), self._whole(other_pieces)]
        )
        self._pieces = pa.concat_arrays([self._pieces, words, other_pieces])
        return self._ids.take(cache_indices)

    def _whole(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text with a separate tokenizer call."""
        encode = self._tokenizer.encode
        token_ids = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.uint32()))

    def _joined(self, words: pa.StringArray) -> pa.ListArray:
        """Encode context-independent pieces, concatenating many per tokenizer call for speed."""
        strings = words.to_numpy(zero_copy_only=False).tolist()
        bounds = offsets(pc.utf8_length(words).to_numpy())
        token_ids: list[int] = []
        positions = [np.empty(0, np.int64)]
        for word_slice in bounded_slices(np.diff(bounds), _CALL_CHARACTERS):
            encoding = self._tokenizer.encode(
                "".join(strings[word_slice]), add_special_tokens=False
            )
            token_ids += encoding.ids
            starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            positions.append(bounds[word_slice.start] + starts)
        lengths = np.diff(np.searchsorted(np.concatenate(positions), bounds))
        return to_lists(np.array(token_ids, np.uint32), lengths)

    def _passes_probes(self) -> bool:
        probes = pa.array(_PROBES)
        pieces = _cut(probes)[0].dictionary_encode()
        encoded_pieces = self._recall(pieces.dictionary).take(pieces.indices)
        return encoded_pieces.flatten().equals(self._whole(probes).flatten())

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def broadcast_encoder(
    spark: SparkSession, tokenizer: str, end_id: int
) -> Broadcast[TextEncoder]:
    """Broadcast an encoder built from a local tokenizer file, so executors don't need the file.

    Workers reuse broadcast values across tasks, so the encoder's cache is reused as well.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    return share(spark, TextEncoder(tokenizer_json, end_id))


def _cut(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each whitespace run, and between an ASCII letter and a punctuation
    character from ``!`` to ``/`` other than the apostrophe.

    Returns the pieces and their offsets: each text's first piece index, then the total piece count.
    """
    data, bounds = text_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_positions = np.flatnonzero(~not_blank(next_bytes)) + 1
    is_boundary[whitespace_positions] = _is_word_end(data, whitespace_positions)
    is_punctuation = (next_bytes - ord("!") <= ord("/") - ord("!")) & (
        next_bytes != ord("'")
    )
    is_boundary[1:-1] |= ((prev_bytes | 0x20) - ord("a") < 26) & is_punctuation
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, buffers)
    return pieces, np.searchsorted(starts, bounds)


def _has_stable_boundaries(pieces: pa.StringArray) -> np.ndarray:
    """Return a mask of pieces whose boundaries :func:`_cut` preserves in any concatenation order."""
    data, bounds = text_bytes(pieces)
    return ~not_blank(data[bounds[:-1]]) & _is_word_end(data, bounds[1:])


def _is_word_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of positions that are not preceded by ASCII or Unicode whitespace."""
    last_bytes = data[ends - 1]
    is_word = last_bytes > 0x20
    multibyte_indices = np.flatnonzero(last_bytes >= 0x80)
    suffixes = (
        data[ends[multibyte_indices] - 2].astype(np.int64) << 8
        | last_bytes[multibyte_indices]
    )
    is_word[multibyte_indices] = ~np.isin(suffixes, _WIDE_BLANK_ENDINGS)
    return is_word
