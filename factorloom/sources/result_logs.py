"""Plain-text trial logs, with one ``trial,max_iter,train_ms,relative_error`` line per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.fields import DECIMAL, to_finite
from factorloom.sources.committed import AppendTable

_COUNTS = ("trial", "max_iter", "train_ms")
_RESULT_LINE = rf"\A(?:[0-9]{{1,18}},){{3}}(?:{DECIMAL}|NaN|Infinity)\z"


def is_valid_result_line() -> Column:
    """Check that ``line`` is exactly three unsigned integers and an error value, without spaces."""
    return F.col("line").rlike(_RESULT_LINE)


def parse_results(lines: DataFrame) -> DataFrame:
    """Parse each valid ``line`` into typed columns and drop malformed lines.

    ``relative_error`` is null for failed runs, meaning those with a non-finite error.
    """
    fields = F.split("line", ",")
    integer_cols = {
        name: F.get(fields, i).try_cast("long") for i, name in enumerate(_COUNTS)
    }
    return (
        lines.filter(is_valid_result_line())
        .withColumns({**integer_cols, "relative_error": F.get(fields, len(_COUNTS))})
        .withColumn("relative_error", to_finite("relative_error"))
        .drop("line")
    )


def format_results(results: DataFrame) -> DataFrame:
    """Format each result row as a ``line`` that :func:`parse_results` can read back."""
    error = F.coalesce(F.col("relative_error").cast("string"), F.lit("NaN"))
    return results.select(F.concat_ws(",", *_COUNTS, error).alias("line"))


def append_result_lines(
    lines: DataFrame, commit_name: str, results: AppendTable, quarantine: AppendTable
) -> None:
    """Append parsed lines to ``results`` and quarantine the rest, once per ``commit_name``."""
    quarantine.append(commit_name, lines.filter(~is_valid_result_line()))
    results.append(commit_name, parse_results(lines))
