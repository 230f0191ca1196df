"""Pipeline from raw documents to packed training sequences, built on ``factorloom.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.decontamination import find_leaks
from factorloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from factorloom.llm.pii import redact_personal_data, train_tagger
from factorloom.llm.pii_examples import create_synthetic_examples
from factorloom.llm.quality_rules import apply_quality_rules, train_quality_rules
from factorloom.llm.queries import read_corpus_table, pack_for_training
from factorloom.plans.lineage import materialize
from factorloom.session import start_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null, empty and very short text.

    The rules are trained on the labelled documents in ``sf_dir``. Duplicate rows are either all
    kept or all dropped.
    """
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    classified = apply_quality_rules(
        _nest_row_with_text(docs), train_quality_rules(*training_tables)
    )
    return classified.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Rows with a null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a benchmark item."""
    with_leaks = find_leaks(
        _nest_row_with_text(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return with_leaks.filter("size(leaks) = 0").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating ``n_chars`` for changed text."""
    redacted = redact_personal_data(
        _nest_row_with_text(docs), train_tagger(create_synthetic_examples(spark))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("text") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return redacted.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of 2,048 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in ``row`` so that operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def main() -> None:
    """Run the pipeline on a data folder and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    options = parser.parse_args()
    run(start_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
