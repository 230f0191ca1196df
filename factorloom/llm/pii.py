"""Detection and redaction of personal data (PII), in one pass without a shuffle.

Regex patterns with validation detect fixed-format values. A conditional random field adds values
identifiable only by shape and context, such as names, addresses, local phone numbers and credentials.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.columns import column, require_columns
from factorloom.llm.batches import make_temp_column_name, with_text_fields
from factorloom.llm.pii_patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    find_pattern_spans,
)
from factorloom.llm.pii_tagger import Tagger, fit_tagger


class Span(NamedTuple):
    """The character range ``[start, end)``. ``learned`` is false for pattern matches."""

    kind: str
    start: int
    end: int
    learned: bool


def train_tagger(examples: DataFrame, *, max_examples: int = 20_000) -> Tagger:
    """Train a tagger on the array columns ``words`` and ``labels``; ``O`` marks a non-PII word.

    The other labels become the span kinds. Rows containing a null are ignored and duplicate rows
    count once. A tagger trained on no rows detects nothing.

    Args:
        max_examples: the maximum number of rows collected for training, sampled by hash.
    """
    require_at_least(1, max_examples=max_examples)
    require_columns(examples, "words", "labels")
    sample = (
        examples.select("words", "labels")
        .filter("forall(concat(words, labels), value -> value IS NOT NULL)")
        .distinct()
        .orderBy(F.xxhash64("words", "labels"))
        .limit(max_examples)
        .toArrow()
    )
    return fit_tagger(sample["words"].to_pylist(), sample["labels"].to_pylist())


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, learned)`` for the PII in each full text.

    Positions are character offsets, and ``end`` is exclusive. Spans are sorted by kind (email, ip,
    card, phone, then the rest by name) and then by start. Pattern matches of different kinds may
    overlap; a learned span that overlaps a pattern match is dropped.

    All rows are returned, including duplicates. A null or empty text has no spans. Other columns
    pass through, except that an existing ``spans`` column is replaced.
    """
    fields = (
        "spans array<struct<kind: string, start: long, end: long, learned: boolean>>"
    )
    return with_text_fields(
        docs, text_col, fields, lambda texts: {"spans": _find_spans(texts, tagger)}
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, *, text_col: str = "text"
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the one that starts first. Texts without
    spans, including nulls, and all other columns are unchanged.
    """
    redacted_col = make_temp_column_name()

    def redact(texts: pa.StringArray) -> dict[str, list[str | None]]:
        texts_with_spans = zip(texts, _find_spans(texts, tagger))
        return {
            redacted_col: [
                _redact_text(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    redacted = with_text_fields(docs, text_col, f"{redacted_col} string", redact)
    return redacted.withColumn(
        text_col, F.coalesce(redacted_col, column(text_col))
    ).drop(redacted_col)


def _find_spans(texts: pa.StringArray, tagger: Tagger) -> list[list[Span]]:
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for text_idx, kind, start, end in tagger.spans(texts):
        spans_by_text[text_idx].append(Span(kind, start, end, True))
    for text_idx in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        pattern_spans = [
            Span(*span, False) for span in find_pattern_spans(texts[text_idx].as_py())
        ]
        spans_by_text[text_idx] = pattern_spans + _drop_overlapping_spans(
            pattern_spans, spans_by_text[text_idx]
        )
    kind_rank = {
        kind: index
        for index, kind in enumerate(dict.fromkeys(PATTERN_KINDS + tagger.labels))
    }
    return [
        sorted(spans, key=lambda span: (kind_rank[span.kind], span.start))
        for spans in spans_by_text
    ]


def _drop_overlapping_spans(
    pattern_spans: list[Span], learned_spans: list[Span]
) -> list[Span]:
    """Return the learned spans that do not overlap any pattern span."""
    sorted_spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = [0, *accumulate((span.end for span in sorted_spans), max)]
    return [
        span
        for span in learned_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
