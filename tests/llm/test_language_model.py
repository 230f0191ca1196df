import random

import numpy as np
import pytest

from factorloom.llm.count_filter import CountFilter
from factorloom.llm.language_model import score_documents, train_language_model
from tests.llm import plain
from tests.llm.corpora import (
    sort_by_id,
    documents,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)

# Large enough that no lookup in these tests returns a false positive.
OVERSIZED_FILTER = CountFilter(bits_per_entry=2048)


def generate_markov_text(seed):
    """Generate a word list from a 50-word Markov chain with three possible successors per word."""
    rng, words = random.Random(seed), [0]
    for _ in range(100):
        words.append((7 * words[-1] + rng.choice((1, 2, 3))) % 50)
    return [f"w{word}" for word in words]


def test_count_filter_never_underestimates_and_has_low_error_rate():
    rng = np.random.default_rng(0)
    count_filter = CountFilter()
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.8, len(keys))
    bits = count_filter.build(keys, counts)
    quantised = count_filter.quantised(counts)
    assert (np.abs(quantised / counts - 1) < 0.25).all()
    estimates = count_filter.look_up(bits, keys)
    assert (estimates >= quantised).all() and np.mean(estimates == quantised) > 0.98
    assert np.mean(count_filter.look_up(bits, absent_keys) > 0) < 0.02
    assert bits.nbytes < 4 * len(keys)


@pytest.mark.parametrize("base", [1.05, 1.5])
def test_quantisation_levels_do_not_overflow_for_large_counts(base):
    count_filter = CountFilter(base, bits_per_entry=2048)
    keys = np.arange(3, dtype=np.uint64)
    counts = np.array([1, 2**40, 2**60], np.uint64)
    assert (
        count_filter.look_up(count_filter.build(keys, counts), keys)
        == count_filter.quantised(counts)
    ).all()


@pytest.mark.parametrize(
    ("order", "broadcast_bytes"), [(1, 2**30), (1, 0), (2, 0), (3, 2**30), (3, 0)]
)
def test_scores_match_reference_on_edge_case_rows(spark, order, broadcast_bytes):
    rows = [(doc_id, text and text[:30_000]) for doc_id, text in edge_case_rows()]
    docs = add_conflicting_columns(documents(spark, rows), "score", "n_tokens", "shard")
    training_rows = [row for row in rows if row[0] is None or row[0] % 3]
    model = train_language_model(
        documents(spark, training_rows),
        order=order,
        coding=OVERSIZED_FILTER,
        shard_bytes=8000,
    )
    scored = score_documents(docs, model, broadcast_bytes=broadcast_bytes)
    texts = [text for _, text in training_rows]
    reference = plain.WittenBell(
        texts, order, lambda count: float(OVERSIZED_FILTER.quantised(count))
    )
    assert model.summary.n_tokens == reference.total and model.summary.n_shards > 1
    for actual, (doc_id, text) in zip(
        sort_by_id(scored.collect()), sort_by_id(rows), strict=True
    ):
        assert actual[0] == doc_id and actual[1:4] == pytest.approx(
            reference.base(text), rel=1e-9
        )
        assert actual[4] == pytest.approx(reference.score(text), rel=1e-4)


def test_broadcast_and_shuffle_plans_match_on_texts_much_longer_than_training_data(
    spark,
):
    model = train_language_model(documents(spark, [(1, prose(1, 5000))]))
    long_text = prose("long", 100_000)
    docs = documents(spark, [(n, long_text) for n in range(24)] + [(24, prose(1))])
    plans = (
        score_documents(docs, model, broadcast_bytes=limit) for limit in (2**20, 0)
    )
    broadcast_rows, shuffle_rows = (sort_by_id(scored.collect()) for scored in plans)
    assert broadcast_rows == shuffle_rows and broadcast_rows[0][1] == 100_001


def test_unseen_text_scores_higher_than_shuffled_text(spark):
    model = train_language_model(
        documents(spark, [(n, " ".join(generate_markov_text(n))) for n in range(100)])
    )
    words = generate_markov_text("unseen")
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    docs = documents(spark, list(enumerate(texts)))
    original, shuffled = sorted(score_documents(docs, model).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < 2 * original.score < 0


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_empty_tables(spark, broadcast_bytes):
    docs = documents(spark, [(1, "a b")])
    model = train_language_model(docs.limit(0))
    scored = score_documents(docs, model, broadcast_bytes=broadcast_bytes)
    assert sort_by_id(scored.collect()) == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(
        docs.limit(0), model, broadcast_bytes=broadcast_bytes
    ).isEmpty()
