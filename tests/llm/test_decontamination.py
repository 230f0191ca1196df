"""Decontamination tests using synthetic benchmark items, inserted verbatim and with edits."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import decontamination
from factorloom.llm.alignment import GAP, MATCH, MISMATCH, WordSpans, align
from factorloom.llm.arrays import offsets
from factorloom.llm.decontamination import find_leaks
from tests.llm import plain
from tests.llm.corpora import (
    sort_by_id,
    documents,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support.dense import table

ITEMS = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def item(seed, num_words=40):
    return prose(f"item {seed}", num_words).rstrip(".,")


def planted(passage, seed=0):
    return f"{prose(f'before {seed}')} {passage} {prose(f'after {seed}')}"


def stretches(sequences):
    lengths = np.array(list(map(len, sequences)))
    return WordSpans(np.concatenate(sequences), offsets(lengths)[:-1], lengths)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_reference_smith_waterman(pairs):
    queries, targets = map(stretches, zip(*pairs))
    for (query, target), (score, start, stop) in zip(pairs, align(queries, targets)):
        for words in (target, targets.words[start:stop]):
            assert score == plain.alignment_score(query, words, MATCH, MISMATCH, GAP)


@pytest.mark.parametrize("block_bytes", [2**20, 2500])
def test_detects_edited_copies_without_flagging_clean_rows(spark, block_bytes):
    words = item(1).split()
    copies = [
        item(1),
        "“" + " — ".join(words).upper() + "”",
        " ".join("other" if n % 4 == 3 else word for n, word in enumerate(words)),
        " ".join(word for n, word in enumerate(words) if n % 5),
        " ".join(word + " added" * (n % 4 == 0) for n, word in enumerate(words)),
        " ".join(words[20:] + words[:20]),
        " ".join(words[10:23]),
    ]
    contaminated = [(100 + n, planted(copy, n)) for n, copy in enumerate(copies)]
    contaminated += [
        contaminated[0],
        (200, f"{item(2)} {prose('long', 100_000)} {item(1)} {item(2)}"),
    ]
    clean = [
        (300, planted(" ".join(words[5:12]))),
        (301, " ".join(sorted(words))),
        *edge_case_rows(),
    ]
    items = [(n, item(n)) for n in (*range(10), 1)] + [
        (None, item(20)),
        (11, None),
        (12, "one"),
    ]
    docs = add_conflicting_columns(
        documents(spark, contaminated + clean), "leaks", "item_id"
    )
    items = add_conflicting_columns(table(spark, items, ITEMS), "doc_id")

    result = find_leaks(docs, items, block_bytes=block_bytes).collect()
    assert sort_by_id(row[:2] for row in result) == sort_by_id(contaminated + clean)
    for row in result:
        expected = (
            [1, 2] if row.doc_id == 200 else [1] if row[:2] in contaminated else []
        )
        assert [leak.item_id for leak in row.leaks] == expected
        for leak in row.leaks:
            assert (leak.score == 1) == (row.doc_id in (100, 101, 200))
            if row.doc_id in (100, 200):
                assert row.text[leak.start : leak.end] == item(leak.item_id)


@pytest.mark.parametrize(
    "copy", [item(0), " ".join(item(0).split()[20:34])], ids=["all", "part"]
)
def test_retains_seeds_of_frequently_copied_item(spark, copy):
    boilerplate = (
        "read the text below with care and then choose which of the following is true"
    )
    items = table(spark, [(n, f"{boilerplate} {item(n)}") for n in range(20)], ITEMS)
    rows = [
        (n, planted(f"{boilerplate} {copy if n % 3 == 0 else ''}", n))
        for n in range(300)
    ]
    result = find_leaks(documents(spark, rows), items).selectExpr(
        "doc_id", "leaks.item_id"
    )
    assert sort_by_id(result.collect()) == [
        (n, [] if n % 3 else [0]) for n in range(300)
    ]


@pytest.mark.parametrize("holders", [1, 9, 1000])
def test_detects_edited_copies_regardless_of_document_frequency(spark, holders):
    def substitute_words(words):
        return " ".join("other" if n % 4 == 3 else word for n, word in enumerate(words))

    # Synthetic edits: substitutions, deletions, insertions, an excerpt, a text shared by ten items.
    copies = [
        (substitute_words(item(0).split()), [0]),
        (" ".join(word for n, word in enumerate(item(1).split()) if n % 5), [1]),
        (
            " ".join(
                word + " added" * (n % 3 == 0) for n, word in enumerate(item(2).split())
            ),
            [2],
        ),
        (substitute_words(item(3, 200).split()[80:120]), [3]),
        (substitute_words(item(4).split()), list(range(4, 14))),
    ]
    items = [(n, item(min(n, 4), 200 if n == 3 else 40)) for n in range(14)]
    cases = list(enumerate([*copies, (" ".join(item(0).split()[5:12]), [])] * holders))
    docs = documents(spark, [(n, planted(copy, n)) for n, (copy, _) in cases])
    result = find_leaks(docs, table(spark, items, ITEMS)).select(
        "doc_id", "leaks.item_id"
    )
    assert sort_by_id(result.collect()) == [(n, expected) for n, (_, expected) in cases]


def test_ignores_boilerplate_followed_by_repeated_common_phrase(spark):
    boilerplate = item("lead", 15)
    phrase = "one of the"
    items = table(
        spark,
        [(n, f"{boilerplate} {item(n)} {phrase * (n == 0)}") for n in range(20)],
        ITEMS,
    )
    rows = [
        (n, f"{boilerplate} {prose(n, 30)} {f'{phrase} others ' * 8}")
        for n in range(30)
    ]
    assert find_leaks(documents(spark, rows), items).filter("size(leaks) > 0").isEmpty()


def test_detects_passages_with_small_hit_batch_size(monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_A_TIME", 4)
    rule = decontamination.LeakRule()
    items = {"id": [0, 1], "text": [item(0), item(1)]}
    index = decontamination._SeedIndex.of(pa.table(items), rule.seed_words)
    index = index.with_rare_seeds(np.ones(len(index.seeds), np.int64), 1, rule)
    text = " ".join(
        planted(" ".join(item_text.split()[10:23])) for item_text in items["text"]
    )
    [leaks] = index.leaks(pa.array([text]), rule).to_pylist()
    assert [leak["item_id"] for leak in leaks] == [0, 1]


def test_detects_long_item_from_any_excerpt(spark):
    long_item = item("long", 30_000)
    words = long_item.split()
    passages = [
        long_item,
        *(" ".join(words[start : start + 20]) for start in (0, 246, 29_980)),
    ]
    rows = list(enumerate([*map(planted, passages), prose("clean", 3000)]))
    result = find_leaks(documents(spark, rows), table(spark, [(7, long_item)], ITEMS))
    leaked_ids = [
        row.item_id
        for row in sorted(result.select("doc_id", "leaks.item_id").collect())
    ]
    assert leaked_ids == [[7], [7], [7], [7], []]


def test_empty_tables(spark):
    docs = documents(spark, [(1, item(1))])
    items = table(spark, [(1, item(1))], ITEMS)
    assert find_leaks(docs, items.limit(0)).first().leaks == []
    assert find_leaks(docs.limit(0), items).isEmpty()
