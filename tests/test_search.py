"""Tests comparing top-k search with brute-force scoring."""

import numpy as np
import pytest

from factorloom import Factorization, most_similar, recommend
from factorloom.plans.search import _ShardedIndex
from factorloom.plans.search_tasks import ShardSearch, Similarity
from factorloom.settings import SHARD_VECTORS, overridden
from tests.support.compare import collect_sorted_rows
from tests.support.dense import create_factors_df, create_model, table
from tests.support.traffic import measure_shuffle_write_bytes


def generate_edge_case_vectors(rng, count):
    """Generate sparse vectors with widely varying norms, about a third of them identical."""
    vectors = np.maximum(0, rng.normal(size=(count, 5))) * rng.lognormal(
        size=(count, 1)
    )
    vectors[rng.random(count) < 1 / 3] = [3, 0, 6, 0, 3]
    return vectors


def directions(vectors):
    vectors = vectors[vectors.any(axis=1)]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_pairwise_scores(queries, candidates):
    return sum(
        np.outer(queries[:, j], candidates[:, j]) for j in range(queries.shape[1])
    )


def brute_force_top_k(scores, count):
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    return [
        (query, position + 1, match, scores[query, match])
        for (query, position), match in np.ndenumerate(top_indices)
        if scores[query, match] > -np.inf
    ]


def search(queries, candidates, excluded, count, similarity):
    min_scores = np.full(len(queries), -np.inf)
    return ShardSearch(
        queries, candidates, np.nonzero(excluded), min_scores, count, similarity
    )


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        Similarity(with_zeros=True),
        Similarity(cosine=True, with_zeros=True),
    ],
    ids=["positive", "with zeros", "cosine"],
)
@pytest.mark.parametrize(("size", "count"), [(1, 3), (7, 10), (3000, 10), (700, 300)])
def test_single_shard_search_matches_brute_force(similarity, size, count):
    rng = np.random.default_rng(size)
    queries = generate_edge_case_vectors(rng, 1500)
    candidates = generate_edge_case_vectors(rng, size)
    if similarity.cosine:
        queries = directions(queries)
        candidates = directions(candidates)
    excluded = (
        rng.random((len(queries), len(candidates))) < rng.random((len(queries), 1)) ** 4
    )
    scores = similarity.score(compute_pairwise_scores(queries, candidates))
    scores[excluded | (scores < similarity.lowest)] = -np.inf

    result = search(queries, candidates, excluded, count, similarity)
    actual = [
        (query, position + 1, result.matches[query, position], score)
        for (query, position), score in np.ndenumerate(result.scores)
        if score > -np.inf
    ]
    assert actual == brute_force_top_k(scores, count)


def test_search_prunes_most_pairs_despite_duplicate_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_scan = ShardSearch._scan

    def scan_spy(self, leaf, query_indices):
        pair_counts.append(len(query_indices) * len(self._members[leaf]))
        original_scan(self, leaf, query_indices)

    monkeypatch.setattr(ShardSearch, "_scan", scan_spy)
    vectors = directions(generate_edge_case_vectors(rng, 30_000))
    search(
        vectors, vectors, np.zeros((0, 0)), 10, Similarity(cosine=True, with_zeros=True)
    )
    assert sum(pair_counts) < 0.05 * len(vectors) ** 2


def test_tolerance_bounds_approximation_error():
    rng = np.random.default_rng(0)
    search_args = (
        generate_edge_case_vectors(rng, 500),
        generate_edge_case_vectors(rng, 5000),
        np.zeros((0, 0)),
        10,
    )
    exact, approximate = (
        search(*search_args, Similarity(tolerance=t)).scores for t in (0, 1.0)
    )
    assert (approximate <= exact).all() and (2 * approximate >= exact).all()


@pytest.mark.parametrize("with_zero_scores", [False, True])
def test_multi_shard_search_with_string_ids_matches_brute_force(
    spark, with_zero_scores
):
    rng = np.random.default_rng(2)
    users = generate_edge_case_vectors(rng, 150)
    items = generate_edge_case_vectors(rng, 400)
    item_ids = [f"item {index:03}" for index in range(400)]
    excluded = rng.random((150, 400)) < 0.05
    excluded[0], excluded[1, :-3] = True, True
    pairs = [(int(user), item_ids[item]) for user, item in np.argwhere(excluded)]
    unmatched_pairs = [(None, "item 001"), (2, None), (3, "?")]
    seen_df = table(spark, pairs * 2 + unmatched_pairs, "user int, item string")
    model = Factorization(
        create_factors_df(spark, range(150), users),
        create_factors_df(spark, item_ids, items, "string"),
        5,
    )
    scores = compute_pairwise_scores(users, items)
    scores[excluded if with_zero_scores else excluded | (scores == 0)] = -np.inf

    with overridden(spark, SHARD_VECTORS.key, "60"):
        actual = collect_sorted_rows(
            recommend(model, seen_df, count=7, with_zero_scores=with_zero_scores)
        )
    assert actual == [
        (u, position, item_ids[i], score)
        for u, position, i, score in brute_force_top_k(scores, 7)
    ]


def test_zero_vector_skips_shard_search(spark, large_scale, monkeypatch):
    query_ids = set()
    original_visit = _ShardedIndex.visit

    def visit_spy(self, visits):
        query_ids.update(row.id for row in visits.collect())
        return original_visit(self, visits)

    monkeypatch.setattr(_ShardedIndex, "visit", visit_spy)
    model = create_model(
        spark,
        [[0] * 5, [1] * 5],
        generate_edge_case_vectors(np.random.default_rng(0), 60),
    )
    seen_df = table(spark, [(0, 0), (0, 2), (0, 2), (0, 50)], "user long, item long")
    result_df = recommend(model, seen_df, count=3, with_zero_scores=True).filter(
        "user = 0"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 4, 0.0),
    ] and query_ids == {1}


def test_most_similar_handles_empty_and_small_inputs(spark):
    assert most_similar(create_factors_df(spark, [], []), rank=2).isEmpty()
    factors = create_factors_df(spark, [1, 2, 3], [[2, 0], [0, 0], [0, 5]])
    assert collect_sorted_rows(most_similar(factors, rank=2)) == [
        (1, 1, 3, 0.0),
        (3, 1, 1, 0.0),
    ]


@pytest.mark.parametrize(
    ("id_type", "with_zero_scores"), [("long", False), ("string", True)]
)
def test_stream_shards_matches_brute_force_with_bounded_shuffle(
    spark, id_type, with_zero_scores
):
    rng, actual = np.random.default_rng(3), []
    users = generate_edge_case_vectors(rng, 3000)
    items = generate_edge_case_vectors(rng, 400)
    item_ids = [
        f"item {index:03}" if id_type == "string" else index for index in range(400)
    ]
    excluded = rng.random((3000, 400)) < 0.003
    excluded[0], excluded[1, :-3] = True, True
    pairs = [(int(user), item_ids[item]) for user, item in np.argwhere(excluded)]
    unmatched_pairs = [(None, item_ids[1]), (2, None), (-1, item_ids[2])]
    seen_df = table(
        spark, pairs + pairs[:500] + unmatched_pairs, f"user long, item {id_type}"
    )
    model = Factorization(
        create_factors_df(spark, range(3000), users),
        create_factors_df(spark, item_ids, items, id_type),
        5,
    )
    scores = compute_pairwise_scores(users, items)
    scores[excluded if with_zero_scores else excluded | (scores == 0)] = -np.inf

    def collect_recommendations():
        options = {"with_zero_scores": with_zero_scores, "stream_shards": True}
        actual.extend(
            collect_sorted_rows(recommend(model, seen_df, count=30, **options))
        )

    with overridden(spark, SHARD_VECTORS.key, "190"):
        shuffle_bytes = measure_shuffle_write_bytes(spark, collect_recommendations)
    assert actual == [
        (u, position, item_ids[i], score)
        for u, position, i, score in brute_force_top_k(scores, 30)
    ]
    assert shuffle_bytes < 8 * len(actual)
