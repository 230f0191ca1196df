"""Quality filtering with two fixed rules and gradient-boosted trees over text statistics.

The trees are trained on a bounded sample of labelled documents. Monotonic constraints help them
generalise beyond that sample: more symbols or repetition can never raise a document's score.
Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import from_matrix, to_matrix
from factorloom.llm.arrays import run_indices, run_sums
from factorloom.llm.batches import with_text_fields
from factorloom.llm.boosted_trees import Forest, fit_forest
from factorloom.llm.labelled import collect_labelled_features
from factorloom.llm.words import Words, extend_hashes, is_continuation

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Model features and their monotonic constraints: 1 non-decreasing, -1 non-increasing, 0 none.
FEATURE_DIRECTIONS = {
    "words": 1,
    "mean_word_length": 0,
    "words_per_line": 0,
    "symbols_per_word": -1,
    "exclamation_marks_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "digit_share": -1,
}
_REPEAT_WIDTH = 3


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 60,
    depth: int = 4,
    directions: Mapping[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """Train a gradient-boosted tree classifier on documents labelled 0 or 1.

    Null, conflicting and non-binary labels are ignored, and duplicate rows count once. With no
    labelled documents, the trees score everything 0.5, which :func:`apply_quality_rules` accepts.

    Args:
        max_examples: maximum number of labelled documents to collect training features for.
        directions: overrides for the monotonic constraints in ``FEATURE_DIRECTIONS``.
    """
    require_at_least(1, trees=trees, depth=depth)
    constraints = {**FEATURE_DIRECTIONS, **(directions or {})}
    if len(constraints) > len(FEATURE_DIRECTIONS) or not set(constraints.values()) <= {
        -1,
        0,
        1,
    }:
        raise ValueError(
            f"directions must map some of {list(FEATURE_DIRECTIONS)} to -1, 0 or 1"
        )
    examples = collect_labelled_features(
        docs,
        labels,
        "features array<double>",
        lambda texts: {"features": from_matrix(_features(_compute_statistics(texts)))},
        max_examples=max_examples,
        id_col=id_col,
        text_col=text_col,
        label_col=label_col,
    )
    features = to_matrix(examples["features"], len(constraints))
    targets = examples["label"].to_numpy()
    return fit_forest(
        features, targets, list(constraints.values()), trees=trees, depth=depth
    )


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add full-text statistics and quality filter results. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``
        number of words and total number of characters in them;
    ``n_symbols``
        number of characters that are in ``SYMBOLS``;
    ``n_dup_lines``
        number of non-blank lines that duplicate an earlier line;
    ``n_repeat_words``
        number of words in repeated trigrams, including the first occurrence;
    ``base_failed``
        whether there are fewer than ``min_words`` words, or over ``max_repeat_percent`` repeat;
    ``quality_score``, ``kept``
        the predicted probability of high quality, and whether the document scores at least
        ``min_score`` and passes both fixed rules.

    All rows are preserved, including duplicates. A null or empty text has zero counts and so fails
    the word minimum. Existing columns with the names above are overwritten; others pass through.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "quality_score double"]
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_text_fields(
        docs, text_col, schema, partial(_score_quality, forest=forest)
    ).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("quality_score") >= min_score)}
    )


def _score_quality(texts: pa.StringArray, forest: Forest) -> dict[str, np.ndarray]:
    statistics = _compute_statistics(texts)
    return {**statistics, "quality_score": forest.probability(_features(statistics))}


def _compute_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    n_lines, n_distinct_lines = _count_lines(words)
    word_bytes = run_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_per_text(is_continuation(data)),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": run_sums(
            words.repeated(words.hashes(), _REPEAT_WIDTH), words.bounds
        ),
        "n_capitals": count_per_text(data - ord("A") < 26),
        "n_digits": count_per_text(data - ord("0") < 10),
        "n_exclamation_marks": count_per_text(data == ord("!")),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = Words.from_mask(words.data, words.text_bounds, words.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_idx = run_indices(lines.counts)[has_words]
    keys = extend_hashes(text_idx.view(np.uint64), lines.hashes()[has_words])
    first_seen = np.unique(keys, return_index=True)[1]
    n_texts = len(words.counts)
    return np.bincount(text_idx, minlength=n_texts), np.bincount(
        text_idx[first_seen], minlength=n_texts
    )


def _features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return statistics[numerator] / np.maximum(statistics[denominator], 1)

    features = {
        "words": statistics["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamation_marks_per_word": ratio("n_exclamation_marks", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }
    return np.column_stack([features[name] for name in FEATURE_DIRECTIONS])
