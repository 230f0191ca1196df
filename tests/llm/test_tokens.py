"""Tests for tokenization, packing and token files against the tokenizer library run on full texts."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from factorloom.llm import tokenization
from factorloom.llm.frame_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from factorloom.llm.packing import (
    assemble_sequences,
    assign_positions,
    least_slack_patterns,
    pack_documents,
)
from factorloom.llm.token_files import TokenFile, read_token_files, write_token_files
from factorloom.llm.tokenization import TextEncoder, resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import (
    sort_by_id,
    documents,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tokenizers")
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aZ9.,' \t\n\r\x0b\x1c\x85\xa0 \u3000\u200b\u0301éΣ漢😀",
    "'s",
    "the",
    "<|endoftext|>",
]
thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def encoder(request, tokenizers):
    return request.param, TextEncoder(
        Path(resolve_tokenizer_path(request.param)).read_text(), 7
    )


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoder, texts):
    name, encoder = encoder
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = plain.token_ids(texts, name, 7)
    assert ids.tobytes() == b"".join(expected) and (4 * lengths).tolist() == list(
        map(len, expected)
    )


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    name, encoder = encoder
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 1000)
    for text in map(prose, range(5)):
        assert [encoder.encode(pa.array([text]))[0].tobytes()] == plain.token_ids(
            [text], name, 7
        )


def test_encodes_full_text_when_tokens_span_whitespace():
    tokenizer = Tokenizer(models.BPE({"x": 0, " ": 1, "x ": 2}, [("x", " ")]))
    ids, _ = TextEncoder(tokenizer.to_str(), 9).encode(pa.array(["x x", ""]))
    assert ids.tolist() == [2, 0, 9, 9]


@thorough_settings
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_pattern_includes_longest_remaining_chunk_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in least_slack_patterns(remaining, 30):
        *others, longest = sorted(remaining.elements())
        subsets = (
            s for size in range(len(others) + 1) for s in combinations(others, size)
        )
        max_subset_sum = max(
            sum(subset) for subset in subsets if sum(subset) + longest <= 30
        )
        assert (
            longest in pattern and sum(pattern.elements()) == max_subset_sum + longest
        )
        remaining.subtract(
            {length: repeats * count for length, count in pattern.items()}
        )
    assert not any(remaining.values())


def test_chunks_are_split_only_when_slack_exceeds_limit():
    lengths = np.array([60] * 50 + [40] * 10)
    unsplit_positions, split_positions = (
        assign_positions(lengths, 100, max_slack) for max_slack in (100, 5)
    )
    assert (
        unsplit_positions % 100 + lengths <= 100
    ).all() and unsplit_positions.max() // 100 + 1 == 50
    assert (split_positions + lengths).max() == lengths.sum()


@pytest.mark.parametrize("capacity", [100, 2048])
def test_packs_each_token_exactly_once_on_edge_case_rows(spark, capacity):
    rows = edge_case_rows()
    docs = add_conflicting_columns(
        documents(spark, rows), "start", "length", "ids", "offset"
    )
    options = {"end_id": 1, "capacity": capacity, "pool_bytes": 300_000}
    chunks = pack_documents(docs, resolve_tokenizer_path(BYTES), **options).collect()
    expected = dict(
        zip(
            (doc_id for doc_id, _ in rows),
            plain.token_ids((t for _, t in rows), BYTES, 1),
        )
    )
    coverage = {doc_id: np.zeros(len(ids) // 4) for doc_id, ids in expected.items()}
    sequences = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk.ids
            == expected[chunk.doc_id][
                4 * chunk.start : 4 * (chunk.start + chunk.length)
            ]
        )
        assert chunk.doc_tokens == len(coverage[chunk.doc_id]) and chunk.length > 0
        coverage[chunk.doc_id][chunk.start : chunk.start + chunk.length] += 1
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    row_counts = Counter(doc_id for doc_id, _ in rows)
    assert all(
        (counts == row_counts[doc_id]).all() for doc_id, counts in coverage.items()
    )
    for spans in sequences.values():
        starts, lengths = zip(*sorted(spans))
        assert (
            list(starts) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert sum(chunk.length for chunk in chunks) > 0.98 * capacity * len(sequences)


def test_packing_is_independent_of_partitioning_and_spreads_duplicates_across_pools(
    spark,
):
    rows = [(n, prose(n if n % 3 else 0, 20 + n % 3 * n)) for n in range(150)]
    first, second = (
        pack_documents(docs, resolve_tokenizer_path(BYTES), end_id=1, pool_bytes=40_000)
        for docs in (documents(spark, rows, 1), documents(spark, rows[::-1], 7))
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)
    assert (
        first.filter("doc_id % 3 = 0")
        .selectExpr("sequence_id >> 32")
        .distinct()
        .count()
        > 3
    )


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b c d", 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    docs, [ids] = documents(spark, [(1, text)]), plain.token_ids([text], BYTES, 1)
    chunks = pack_documents(docs, resolve_tokenizer_path(BYTES), end_id=1, capacity=16)
    [sequence] = assemble_sequences(chunks, capacity=16, pad_id=5).collect()
    assert sequence.ids == ids + bytes([5, 0, 0, 0]) * padding
    assert sequence.lengths == [len(ids) // 4]


@thorough_settings
@given(
    st.integers(0, 32),
    st.integers(1, 900),
    st.sampled_from([1, 50, 90, 100]),
    st.booleans(),
)
def test_blocks_round_trip_at_every_bit_width(width, count, percentile, with_outliers):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 2**width, count) + rng.integers(0, 2**32 - 2**width + 1)
    ).astype("u4")
    if with_outliers:
        values[rng.random(count) < 0.05] = 2**32 - 1
    words, starts = encode_blocks(values, percentile)
    assert np.array_equal(decode_blocks(words, starts[:-1])[:count], values)


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK_VALUES, dtype=np.uint32) % 8
    values[[5, 200]] = 50_000
    words, _ = encode_blocks(values, 90)
    assert (
        words[:2].tolist() == [1000, 3 | 2 << 8]
        and len(words) == 2 + 3 * BLOCK_VALUES // 32 + 2
    )


def test_token_files_round_trip_edge_case_rows_in_id_order(spark, tmp_path):
    rows = sort_by_id(edge_case_rows())
    path = str(tmp_path / "tokens")
    docs = add_conflicting_columns(
        documents(spark, edge_case_rows()), "start", "ids", "file"
    )
    manifest = write_token_files(
        docs, path, resolve_tokenizer_path(WORDS), end_id=2, file_tokens=1000
    )
    ids = plain.token_ids([text for _, text in rows], WORDS, 2)
    starts = accumulate((len(encoded) // 4 for encoded in ids), initial=0)
    expected = [
        (doc_id, start, len(encoded) // 4, encoded)
        for (doc_id, _), start, encoded in zip(rows, starts, ids)
    ]
    assert collect_sorted_rows(read_token_files(spark, path)) == expected

    manifest_rows = manifest.orderBy("n_tokens").collect()
    assert (
        len(manifest_rows) > 3
        and manifest_rows[-1].n_bytes < 2.2 * manifest_rows[-1].n_tokens
    )
    expected_tokens = np.frombuffer(b"".join(ids), "<u4")[manifest_rows[-1].start :]
    with pa.OSFile(f"{path}/files/{manifest_rows[-1].file}") as source:
        token_file = TokenFile(source)
        for start, stop in [
            (0, 0),
            (255, 257),
            (512, 768),
            (70_001, manifest_rows[-1].n_tokens),
        ]:
            assert np.array_equal(
                token_file.tokens(start, stop), expected_tokens[start:stop]
            )
        with pytest.raises(ValueError, match="cut off"):
            TokenFile(pa.BufferReader(source.read_at(5000, 0)))


def test_empty_tables(spark, tmp_path):
    docs = documents(spark, [])
    path = str(tmp_path / "tokens")
    assert pack_documents(docs, resolve_tokenizer_path(BYTES), end_id=1).isEmpty()
    assert write_token_files(
        docs, path, resolve_tokenizer_path(WORDS), end_id=2
    ).isEmpty()
    assert read_token_files(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, resolve_tokenizer_path(WORDS), end_id=2)
