"""Helpers for referencing user-specified columns and validating their types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, returning null for null input.

    NaN fails the comparison because Spark orders it above infinity.
    """
    return F.abs(value.cast("double")) < float("inf")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is 0."""
    return F.try_divide(numerator, denominator)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def require_columns(df: DataFrame, *names: str) -> None:
    for name in names:
        if name not in df.columns:
            raise ValueError(f"column {name!r} is missing; the table has {df.columns}")


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type, raising ValueError if the column is missing."""
    require_columns(df, name)
    return df.schema[name].dataType


def require_numeric(df: DataFrame, name: str) -> None:
    data_type = get_column_type(df, name)
    if not isinstance(data_type, NumericType):
        raise TypeError(
            f"column {name!r} must be numeric, not {data_type.simpleString()}"
        )
