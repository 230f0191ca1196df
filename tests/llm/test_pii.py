"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are fake."""

import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.chain_crf import decode_labels, compute_marginals
from factorloom.llm.pii import find_personal_data, redact_personal_data, train_tagger
from factorloom.llm.pii_examples import make_examples, create_synthetic_examples
from factorloom.llm.pii_patterns import find_pattern_spans
from tests.llm import plain
from tests.llm.corpora import (
    sort_by_id,
    documents,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support.dense import table

TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "-",
    "+",
    " ",
    "(",
    "1",
    "25",
    "256",
    "0.0",
    "4111 1111",
    "é",
    "_",
]
PATTERN_PII_TEXT = (
    "😀 é ann.b@mail.example.com, 10.0.0.255 not 10.0.0.256; 4111-1111-1111-1111 not "
    "4111111111111112; +1 (555) 010-9999 not +1 23; 1.2.3.4@example.org x@y.z_w@y.z"
)
SENTENCES = [
    ("Please ask Dr. «Ortwin Vexley» about it", "name"),
    ("héllo 😀 my name is «Quilla Marsh», and you?", "name"),
    ("we met «Maria Tolvane» there", "name"),
    ("she lives at «42 Fennel Street», near the park", "address"),
    ("or ring «(555) 010-4477» today", "phone"),
    ("use «555-010-4477».", "phone"),
    ("write to «quilla [at] example [dot] com» soon", "email"),
    ("the number «078-05-1120» was given", "id_number"),
    ("pay to «DE00 1234 5678 9012 3456 78» by then", "account"),
    ('set token = "«0123abcd4567ef890123abcd4567ef890123abcd»" first', "secret"),
    ("he was born on «1984-02-29» in spring", "birth_date"),
]
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "This is the GNU General Public License, version 3.",
    "The meeting on 2024-05-01 at 10:30 cost $12.50, see page 341.",
    "He was at home at noon. The key is on the table. Main Street is closed.",
    "Same " * 300,
    "LOUD!! TEXT!! AT!! ST!! | word*** Word.### ",
    *(prose(seed, 400) for seed in range(40)),
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(create_synthetic_examples(spark))


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert list(find_pattern_spans(text)) == plain.pattern_spans(text)


@pytest.mark.parametrize("part", ["a", "1", "1.", "a@", "+1 ", "0"])
def test_scans_repetitive_input_in_linear_time(part):
    start_time = time.process_time()
    list(find_pattern_spans(part * 200_000 + ".1.1.1"))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("lead", [0, 6])
def test_viterbi_and_marginals_match_brute_force(lead):
    rng = np.random.default_rng(lead)
    lengths = np.array([1, 6, 3, 5, 2, 6])
    emissions = 3 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    emissions[::2, 0] += lead
    best_labels = []
    token_marginals = []
    pair_marginals = np.zeros((3, 3))
    log_partition = 0
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(
            [(0, *path, 0) for path in product(range(3), repeat=len(seq_emissions))]
        )
        label_pairs = (paths[:, :-1], paths[:, 1:])
        labels = paths[:, 1:-1]
        scores = seq_emissions[np.arange(len(seq_emissions)), labels].sum(
            axis=1
        ) + transitions[label_pairs].sum(axis=1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        log_partition += np.log(np.exp(scores).sum())
        best_labels += labels[scores.argmax()].tolist()
        token_marginals += np.tensordot(path_probs, np.eye(3)[labels], 1).tolist()
        np.add.at(pair_marginals, label_pairs, path_probs[:, None])
    is_first = np.isin(np.arange(lengths.sum()), np.cumsum(lengths) - lengths)
    assert decode_labels(emissions, transitions, is_first).tolist() == best_labels
    computed = compute_marginals(emissions, transitions, lengths)
    for actual, expected in zip(
        computed, (token_marginals, pair_marginals, log_partition), strict=True
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


@pytest.mark.parametrize(("marked", "kind"), SENTENCES)
def test_tagger_detects_pii_not_covered_by_patterns(tagger, marked, kind):
    text = marked.replace("«", "").replace("»", "")
    expected = (1, kind, marked.index("«"), marked.index("»") - 1)
    assert tagger.spans(pa.array(["é", text])) == [expected]


def test_tagger_ignores_non_pii_text(tagger):
    assert tagger.spans(pa.array(NON_PII_TEXTS)) == []


def test_accuracy_on_unseen_examples(tagger):
    words, labels = make_examples(1000, seed=1)
    actual = {
        (text_idx, kind)
        for text_idx, kind, _, _ in tagger.spans(pa.array(map(" ".join, words)))
    }
    expected = {
        (text_idx, kind)
        for text_idx, text_labels in enumerate(labels)
        for kind in text_labels
        if kind != "O"
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_spans_match_reference_on_edge_case_rows(spark, tagger):
    rows = [
        *edge_case_rows(),
        (100, PATTERN_PII_TEXT),
        (101, prose("long", 100_000) + " " + PATTERN_PII_TEXT),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "spans")
    actual = find_personal_data(docs, tagger).collect()
    assert sort_by_id(row[:2] for row in actual) == sort_by_id(rows)
    for row in actual:
        assert [
            span[:3] for span in row.spans if not span.learned
        ] == plain.pattern_spans(row.text)
    assert find_personal_data(docs.limit(0), tagger).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, tagger):
    text = "é Mr. Vexley reads 1.2.3.4@example.org or +1 (555) 010-9999."
    docs = add_conflicting_columns(
        documents(spark, [*edge_case_rows(), (100, text)]), "spans"
    )
    redacted = redact_personal_data(docs, tagger)
    expected = [*edge_case_rows(), (100, "é Mr. [NAME] reads [EMAIL] or [PHONE].")]
    assert redacted.columns == docs.columns
    assert sort_by_id(row[:2] for row in redacted.collect()) == sort_by_id(expected)


def test_tagger_learns_new_entity_types_from_custom_training_data(spark):
    schema = "words array<string>, labels array<string>"
    rows = [
        (["see", f"AB-{n}", "and", f"{n}"], ["O", "badge", "O", "O"])
        for n in range(100, 140)
    ]
    rows += [(None, ["O"]), (["x"], [None]), ([], []), rows[0]]
    text = pa.array(["see XY-777 and 777"])
    assert train_tagger(table(spark, rows, schema)).spans(text) == [(0, "badge", 4, 10)]
    assert train_tagger(table(spark, [], schema)).spans(text) == []
    with pytest.raises(ValueError, match="one label per word"):
        train_tagger(table(spark, [(["a", "b"], ["O"])], schema))
