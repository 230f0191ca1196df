"""Tests for the built-in corpus jobs on the input tables and the pipeline on synthetic cases."""

import hashlib
import html
import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from factorloom.llm import queries, queries_sql
from factorloom.plans.lineage import materialize
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    replace_random_words,
    prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_matches_sql
from tests.support.dense import table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def given(data_dir, table_name):
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def result(job, spark, data_dir):
    pdf = job(spark, data_dir).toArrow().to_pandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def test_page_texts_match_article_blocks(spark, small_dir):
    actual = result(queries.page_texts, spark, small_dir)
    for page_id, page in given(small_dir, "pages").html.items():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert actual.text[page_id] == "\n".join(filter(None, lines))


def test_quality_assessment_matches_sql_and_labels(spark, data_dir):
    assessed = materialize(queries.assess_quality(spark, data_dir))
    assert_matches_sql(
        assessed.drop("kept", "quality_score"),
        data_dir,
        queries_sql.TEXT_STATISTICS_SQL,
    )
    labels = given(data_dir, "labels")
    rows = assessed.where("NOT base_failed").toPandas().join(labels, "doc_id", "inner")
    assert (rows.kept == rows.quality).mean() > 0.98


def test_language_scores(spark, data_dir):
    scored = materialize(queries.compute_language_scores(spark, data_dir))
    assert_matches_sql(scored.drop("score"), data_dir, queries_sql.UNIGRAM_SCORES_SQL)
    base_score, model_score = (
        scored.where("held_out").groupBy().sum("base_score", "score").first()
    )
    assert base_score < model_score < 0


def test_archived_pages_match_sql(spark, small_dir):
    records = queries.archive_pages(spark, small_dir)
    assert_matches_sql(records, small_dir, queries_sql.PAGE_RECORDS_SQL)


def test_pii_spans_match_reference(spark, data_dir):
    actual = result(queries.personal_data, spark, data_dir)
    for doc_id, text in given(data_dir, "documents").text.items():
        spans = plain.pattern_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            actual.base_sha256[doc_id]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        for kind in plain.PATTERNS:
            assert actual[f"n_{kind}"][doc_id] == sum(span[0] == kind for span in spans)
        secret_spans = [
            "secret:%d:%d" % m.span(1)
            for m in re.finditer('token = "([0-9a-f]+)"', text)
        ]
        assert actual.spans[doc_id] == ",".join(formatted_spans + secret_spans)


def test_packed_chunks_and_exported_tokens_match_reference(
    spark, small_dir, tokenizers
):
    texts = given(small_dir, "documents").text
    token_ids = dict(
        zip(texts.index, plain.token_ids(texts, queries.PACKING_TOKENIZER, 1))
    )
    chunks = result(queries.packed_pieces, spark, small_dir)
    for doc_id, start, length, checksum in chunks[
        ["start", "length", "ids_crc32"]
    ].itertuples():
        assert checksum == zlib.crc32(
            token_ids[doc_id][4 * start : 4 * (start + length)]
        )
    assert 4 * chunks.length.sum() == sum(map(len, token_ids.values()))
    assert chunks.length.sum() > 0.98 * 2048 * chunks.sequence_id.nunique()

    exported = result(queries.exported_tokens, spark, small_dir)
    expected = plain.token_ids(texts, queries.EXPORT_TOKENIZER, 2)
    assert exported.ids_crc32.tolist() == list(map(zlib.crc32, expected))
    assert (exported.start == exported.n_tokens.cumsum() - exported.n_tokens).all()


def test_benchmark_leaks_flags_documents_containing_an_item(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = given(data_dir, "benchmark").text.map(normalize)
    texts = given(data_dir, "documents").text.map(normalize)
    contains_item = texts.map(lambda text: any(item in text for item in items))
    actual = result(queries.benchmark_leaks, spark, data_dir)
    assert contains_item.any() and (actual.contaminated == contains_item).all()


def test_benchmark_leaks_lists_all_matched_items_per_document(spark, tmp_path):
    # The benchmark items are synthetic, and one has a null ID.
    items = {
        item_id: prose(f"item {item_id}", 40).rstrip(".,") for item_id in (None, 2, 10)
    }
    excerpts = {**items, 10: items[10].rsplit(maxsplit=10)[0].rstrip(".,")}
    text = f" {prose('between')} ".join(reversed(excerpts.values()))
    docs = table(
        spark, [(1, text), (2, prose("clean")), (3, None)], "doc_id long, text string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = table(spark, list(items.items()), "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    actual = result(queries.benchmark_leaks, spark, str(tmp_path))
    starts = {item_id: text.index(excerpt) for item_id, excerpt in excerpts.items()}
    spans = [
        f"{item_id or ''}:{start}:{start + len(excerpts[item_id])}"
        for item_id, start in starts.items()
    ]
    assert actual.leaks.tolist() == [",".join(spans), "", ""]
    assert actual.n_items.tolist() == [3, 0, 0]


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    rows = result(queries.quality_scores, spark, data_dir)
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.index
    ]
    held_out = rows[rows.held_out].join(given(data_dir, "labels"), how="inner")
    assert (
        rows.score.between(0, 1).all()
        and (held_out.predicted == held_out.quality).mean() > 0.95
    )


def test_duplicate_groups_match_reference(spark, data_dir):
    expected = plain.duplicate_groups(given(data_dir, "documents").text.to_dict(), 4)
    assert (
        result(queries.duplicate_groups, spark, data_dir).component_id.to_dict()
        == expected
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, data_dir, tokenizers
):
    benchmark_item = given(data_dir, "benchmark").text.iloc[0]
    texts = {
        1: prose(1),
        2: " | ".join(prose(2).split()),
        3: replace_random_words(prose(1), 1, seed=0),
        4: f"{prose(4)} {benchmark_item}",
        5: f"{prose(5)} ann@example.org",
        6: EDGE_CASE_TEXTS[-1],
        None: prose(7),
        **dict(enumerate(EDGE_CASE_TEXTS[:-1], start=100)),
    }
    rows = [
        (doc_id, text, None, "src", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = add_conflicting_columns(
        table(spark, rows + rows[:1], DOCUMENTS), "kept", "leaks", "spans", "ids"
    )
    ids_by_stage = [
        [None, 1, 1, 3, 4, 5, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 5, 6],
        [None, 1, 5, 6],
    ]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(filters, ids_by_stage, strict=True):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_docs.dtypes
            and [row[0] for row in sort_by_id(docs.collect())] == expected_ids
        )
    texts[5] = f"{prose(5)} [EMAIL]"
    for row in docs.collect():
        assert (row.text, row.n_chars, row.kept) == (
            texts[row.doc_id],
            len(row.text),
            "mine",
        )
    chunks = pack(spark, docs, data_dir).where("doc_id = 5").orderBy("start").collect()
    [expected_ids] = plain.token_ids([texts[5]], queries.PACKING_TOKENIZER, 1)
    assert b"".join(chunk.ids for chunk in chunks) == expected_ids


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path, tokenizers):
    for table_name in ("documents", "labels", "benchmark"):
        df = queries.read_corpus_table(spark, small_dir, table_name)
        df.limit(0).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:-1]])
def test_downstream_stages_preserve_rows_with_null_or_empty_text(
    spark, small_dir, stage
):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "src", 0),
        (None, None, None, None, 7),
    ]
    assert sort_by_id(
        stage(spark, table(spark, rows, DOCUMENTS), small_dir).collect()
    ) == sort_by_id(rows)
