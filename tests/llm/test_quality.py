"""Tests for the quality rules and k-NN classifier, using corrupted prose as low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm.boosted_trees import fit_forest
from factorloom.llm.quality_neighbours import (
    classify_by_neighbours,
    train_neighbour_model,
)
from factorloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    train_quality_rules,
)
from tests.llm import plain
from tests.llm.corpora import (
    sort_by_id,
    documents,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support.dense import table

LABELS = "doc_id long, quality int"
CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "### ".join(words),
    lambda words: " ".join(words[:8] * 12),
]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return 400 documents, with every third one corrupted, and labels for the first 300."""
    texts = [prose(seed, 60 + seed) for seed in range(400)]
    rows = [
        (n, text if n % 3 else CORRUPTIONS[n % 4](text.split()))
        for n, text in enumerate(texts)
    ]
    return documents(spark, rows), table(
        spark, [(n, int(n % 3 > 0)) for n in range(300)], LABELS
    )


@pytest.fixture(scope="module")
def forest(labelled):
    return train_quality_rules(*labelled)


@pytest.fixture(scope="module")
def neighbours(labelled):
    return train_neighbour_model(*labelled, dimensions=16)


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1] > 0
    ).astype(float)
    forest = fit_forest(features, labels, [1, -1, 0])
    for feature, direction in enumerate([1, -1, 0]):
        sweeps = np.repeat(features[:40, None], 100, axis=1)
        sweeps[:, :, feature] = np.linspace(-0.5, 1.5, 100)
        deltas = np.diff(forest.probability(sweeps.reshape(-1, 3)).reshape(40, 100))
        assert ((deltas > 1e-12).any(), (deltas < -1e-12).any()) == (
            direction >= 0,
            direction <= 0,
        )


def test_vectorized_scoring_matches_recursive_tree_traversal():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 2))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)).astype(float)
    forest = fit_forest(features[:1500], labels[:1500], [0, 0], trees=20)

    def get_leaf_value(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        goes_left = row[forest.feature[node]] <= forest.threshold[node]
        return get_leaf_value((forest.left if goes_left else forest.right)[node], row)

    margins = [
        forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in features[1500:]
    ]
    scores = forest.probability(features[1500:])
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-np.array(margins))))
    assert np.mean((scores > 0.5) == labels[1500:]) > 0.98


def test_statistics_match_reference_on_edge_case_rows(spark, forest):
    docs = add_conflicting_columns(
        documents(spark, edge_case_rows()), "n_words", "kept", "quality_score"
    )
    scored = apply_quality_rules(docs, forest).collect()
    assert sort_by_id(row[:2] for row in scored) == sort_by_id(edge_case_rows())
    for row in scored:
        n_words, *_, n_repeated = expected = plain.statistics(row.text)
        assert (
            tuple(row[name] for name in COUNT_COLUMNS) == expected
            and row["a.b"] == "mine"
        )
        assert (
            row.base_failed
            == (n_words < 50 or 2 * n_repeated > n_words)
            == (not row.kept)
        )


def test_base_rule_thresholds_are_inclusive(spark, forest):
    def make_text(n_repeated, n_unique):
        return " ".join(["x"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    docs = documents(
        spark,
        list(
            enumerate(
                [
                    make_text(0, 49),
                    make_text(0, 50),
                    make_text(25, 25),
                    make_text(26, 25),
                ]
            )
        ),
    )
    scored = sorted(apply_quality_rules(docs, forest).collect())
    assert [row.base_failed for row in scored] == [True, False, False, True]


def test_both_models_classify_held_out_documents_correctly(
    labelled, forest, neighbours
):
    held_out = labelled[0].filter("doc_id >= 300")
    scored = classify_by_neighbours(
        apply_quality_rules(held_out, forest), neighbours
    ).collect()
    assert len(scored) == 100
    assert all(row.kept == row.predicted == (row.doc_id % 3 > 0) for row in scored)


def test_knn_scores_match_brute_force_on_edge_case_rows(spark, neighbours):
    docs = add_conflicting_columns(
        documents(spark, edge_case_rows()), "score", "predicted"
    )
    scored = classify_by_neighbours(
        docs, neighbours, neighbours=60, threshold=0.3
    ).collect()
    assert sort_by_id(row[:2] for row in scored) == sort_by_id(edge_case_rows())
    for row in scored:
        similarities = (
            neighbours.vectors @ neighbours.embed(pa.array([row.text or ""]))[0]
        )
        nearest = np.argsort(-similarities)[:60]
        weights = np.maximum(similarities[nearest], 0)
        expected = (
            weights @ neighbours.labels[nearest] / weights.sum()
            if weights.any()
            else 2 / 3
        )
        assert row.score == pytest.approx(expected, abs=1e-8) and row.predicted == (
            expected >= 0.3
        )


def test_knn_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    rows = [(n, prose("same")) for n in (*range(9), 0, 0, None)]
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (6, 1),
        (None, 1),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "quality", "terms")
    model = train_neighbour_model(
        docs, add_conflicting_columns(table(spark, labels, LABELS), "text")
    )
    scored = classify_by_neighbours(docs, model, neighbours=1)
    assert {row.score for row in scored.collect()} == {0.25}


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    first, second = (
        train_neighbour_model(
            *(df.repartition(n_partitions) for df in labelled), max_examples=50
        )
        for n_partitions in (1, 5)
    )
    assert len(first.labels) == 50 and np.array_equal(first.vectors, second.vectors)


def test_models_trained_without_labels_return_neutral_scores(spark):
    docs = documents(spark, [(1, prose(1))])
    labels = table(spark, [], LABELS)
    forest = train_quality_rules(docs, labels)
    neighbours = train_neighbour_model(docs, labels)
    [row] = classify_by_neighbours(
        apply_quality_rules(docs, forest), neighbours
    ).collect()
    assert (row.quality_score, row.score, row.kept) == (0.5, 0.5, True)
    assert classify_by_neighbours(
        apply_quality_rules(docs.limit(0), forest), neighbours
    ).isEmpty()
