"""Tests for near-duplicate grouping of synthetic documents against an all-pairs reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from factorloom.llm import near_duplicates
from factorloom.llm.components import EDGE_SCHEMA, connected_components
from factorloom.llm.minhash import SignatureLayout
from factorloom.llm.near_duplicates import (
    find_candidate_groups,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import plain
from tests.llm.corpora import (
    sort_by_id,
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support.dense import table


def expected_groups(rows, width):
    roots = plain.duplicate_groups(
        {doc_id: text for doc_id, text in rows if doc_id is not None}, width
    )
    shingle_counts = (len(plain.shingles(text, width)) for _, text in rows)
    doc_ids = (doc_id for doc_id, _ in rows)
    return sort_by_id(
        (doc_id, n, roots.get(doc_id), doc_id == roots.get(doc_id))
        for doc_id, n in zip(doc_ids, shingle_counts)
    )


def test_signatures_estimate_similarity_with_independent_symbols():
    rng = np.random.default_rng(0)
    layout = SignatureLayout()
    hashes = rng.integers(0, 2**64, (2000, 100), np.uint64)
    first, second = (
        layout.symbols(layout.sign(list(s))) for s in (hashes[:, :90], hashes[:, 10:])
    )
    distances = (first != second).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx((20, 4), rel=0.06)
    assert (
        distances.max() <= layout.max_distance
        and layout.miss_probability(0.8) < 1 / 250_000
    )


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_finds_candidates_within_max_distance_with_evenly_spread_errors(spark, errors):
    rng = np.random.default_rng(errors)
    layout = SignatureLayout(4, 5, errors)
    rows = []
    for pair in range(200):
        symbols = rng.integers(0, 2**layout.bits, (2, 4, 5))
        mismatch_mask = rng.permuted(np.tile(np.arange(5) <= errors, (4, 1)), axis=1)
        if pair % 2:
            mismatch_mask.ravel()[rng.choice(np.flatnonzero(mismatch_mask))] = False
        assert mismatch_mask.sum() == layout.max_distance + 1 - pair % 2
        symbols[1] = symbols[0] ^ mismatch_mask
        chunks = (symbols << layout.bits * np.arange(5)).sum(axis=2).tolist()
        rows += [(2 * pair, chunks[0]), (2 * pair + 1, chunks[1])]
    candidates = find_candidate_groups(
        table(spark, rows, "node long, signature array<long>"), layout
    )
    assert sort_by_id(candidates.collect()) == [
        (2 * pair, 2 * pair + 1) for pair in range(1, 200, 2)
    ]


def test_connected_components_on_path_and_star_graphs(spark, large_scale):
    rng = random.Random(0)
    path_nodes = rng.sample(range(-300, 300), 600)
    edges = [*zip(path_nodes, path_nodes[1:]), *((n, 5000) for n in range(1000, 1300))]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)] + edges[:9]
    actual = connected_components(table(spark, edges, EDGE_SCHEMA).repartition(8))
    expected = plain.components({node for edge in edges for node in edge}, edges)
    assert sort_by_id(actual.collect()) == sort_by_id(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_deduplication_handles_edge_cases_ties_and_transitive_matches(spark):
    unique_words = [f"w{n}" for n in range(200)]
    rows = edge_case_rows() + [
        (100, "ONE"),
        (101, " two\tWORDS\n"),
        (102, "words two"),
        (103, ""),
        (104, "a a a a"),
        (105, replace_random_words(prose("very long", 120_000), 2000, seed=1)),
        (110, " ".join(unique_words[:103])),
        (111, " ".join(unique_words[:83])),
        (112, " ".join(unique_words[21:103])),
        *(
            (130 - n, " ".join(prose("chain", 400).split()[8 * n : 8 * n + 100]))
            for n in range(12)
        ),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "signature", "pivot"
    )
    groups = find_near_duplicates(docs, shingle_words=4)
    actual = sort_by_id(groups.collect())
    assert actual == expected_groups(rows, 4)
    roots = {row[0]: row[2] for row in actual}
    assert (roots[111], roots[112], roots[130], roots[103]) == (110, 112, 119, 103)

    deduplicated = drop_near_duplicates(docs, groups)
    assert deduplicated.columns == docs.columns
    expected_rows = {row for row in rows if roots[row[0]] == row[0]}
    assert sort_by_id(row[:2] for row in deduplicated.collect()) == sort_by_id(
        expected_rows
    )


def test_large_candidate_groups_are_tiled_without_losing_edges(
    spark, large_scale, monkeypatch
):
    base_text = prose("base", 150)
    passage = prose("passage", 80)
    texts = [base_text] * 100 + [
        replace_random_words(base_text, 1 + n % 5, n) for n in range(150)
    ]
    texts += [
        replace_random_words(text, 1, 1000 + n) for n, text in enumerate(texts[100:160])
    ]
    texts += [f"{passage} {prose(n, 30)}" for n in range(60)]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    max_tile_sizes = []
    original_link_tiles = near_duplicates.link_tiles

    def link_tiles_spy(tiled_df, rule):
        max_tile_sizes.append(
            max(row["count"] for row in tiled_df.groupBy("tile").count().collect())
        )
        return original_link_tiles(tiled_df, rule)

    monkeypatch.setattr(near_duplicates, "link_tiles", link_tiles_spy)
    actual = find_near_duplicates(documents(spark, rows), tile_bytes=16 * 2**11)
    assert sort_by_id(actual.collect()) == expected_groups(rows, 5)
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 64


def test_near_identical_texts_and_shared_passages_skip_pairwise_tiles(
    spark, monkeypatch
):
    rows = [(n, replace_random_words(prose("base", 400), 1, n)) for n in range(200)]
    rows += [(n, f"{prose('passage', 150)} {prose(n, 50)}") for n in range(200, 400)]
    row_counts = defaultdict(int)
    original_link_tiles = near_duplicates.link_tiles

    def link_tiles_spy(tiled_df, rule):
        row_counts[len(row_counts)] = tiled_df.count()
        return original_link_tiles(tiled_df, rule)

    monkeypatch.setattr(near_duplicates, "link_tiles", link_tiles_spy)
    actual = find_near_duplicates(documents(spark, rows), tile_bytes=2**15)
    assert {row.component_id for row in actual.collect()} == {0, *range(200, 400)}
    assert row_counts[0] < 15 * len(rows) and row_counts[1] == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (None, None)]])
def test_handles_empty_tables_and_null_text(spark, rows):
    docs = documents(spark, rows)
    groups = find_near_duplicates(docs)
    assert sort_by_id(groups.collect()) == expected_groups(rows, 5)
    assert sort_by_id(drop_near_duplicates(docs, groups).collect()) == sort_by_id(rows)
