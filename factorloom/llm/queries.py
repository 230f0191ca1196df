"""Predefined jobs over the corpus tables in a data directory. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). When an operator's output is
large, the job returns checksums instead so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.decontamination import find_leaks
from factorloom.llm.html_text import extract_main_text
from factorloom.llm.language_model import score_documents, train_language_model
from factorloom.llm.near_duplicates import find_near_duplicates
from factorloom.llm.packing import pack_documents
from factorloom.llm.pii import find_personal_data, train_tagger
from factorloom.llm.pii_examples import create_synthetic_examples
from factorloom.llm.pii_patterns import PATTERN_KINDS
from factorloom.llm.quality_neighbours import (
    classify_by_neighbours,
    train_neighbour_model,
)
from factorloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    train_quality_rules,
)
from factorloom.llm.token_files import read_token_files, write_token_files
from factorloom.llm.tokenization import resolve_tokenizer_path
from factorloom.llm.warc import read_warc, write_warc
from factorloom.plans.lineage import new_scratch_path
from factorloom.sources.catalog import table_path

# Tokenizer files and their end-of-document token ids.
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
EXPORT_TOKENIZER = "word_bpe_49k.json"
EXPORT_END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int) -> Column:
    """Test membership in one of five folds, assigned by CRC-32 of ``doc_id``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics, then apply fixed rules and trees trained on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    forest = train_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    scored_df = apply_quality_rules(docs, forest)
    return scored_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def compute_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and score all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~in_fold(1)))
    return score_documents(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, and read the records back."""
    archive_path = new_scratch_path(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_path)
    return read_warc(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a hash of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    return find_personal_data(
        docs, train_tagger(create_synthetic_examples(spark))
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_for_training(docs).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return chunks with token ids and checksums."""
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report its best match.

    ``leaks`` lists every matched item as ``item_id:start:end``, comma-separated and sorted by id. A
    null id is written as an empty string.
    """

    def format_leak(leak: Column) -> Column:
        item_id = F.coalesce(leak.item_id.cast("string"), F.lit(""))
        return F.concat_ws(":", item_id, leak.start, leak.end)

    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    max_score = F.array_max("leaks.score")
    best_match = F.get(F.filter("leaks", lambda leak: leak.score == max_score), 0)
    return find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(max_score, F.lit(0.0)).alias("score"),
        *(best_match[name].alias(name) for name in ("item_id", "start", "end")),
        F.array_join(F.transform("leaks", format_leak), ",").alias("leaks"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with k-NN, holding out 20% from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_neighbour_model(docs, labels.filter(~in_fold(0)))
    scored_df = classify_by_neighbours(docs, model, threshold=0.3)
    return scored_df.select(
        "doc_id", in_fold(0).alias("held_out"), "score", "predicted"
    )


def exported_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and read the documents back."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(EXPORT_TOKENIZER), end_id=EXPORT_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )
