"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, data_dir, statement):
    """Assert that columns and rows match DuckDB's, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(t.to_pylist(), key=_sort_key) for t in (actual, expected))
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: _sort_key(list(row), digits=17)
    )


def _sort_key(value, digits=6):
    """Build a sort key. The default precision ignores rounding differences between engines."""
    if isinstance(value, dict):
        return _sort_key(list(value.values()), digits)
    if isinstance(value, list):
        return 2, [_sort_key(element, digits) for element in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.{digits}g}"))
    return (0, 0) if value is None else (2, value)


def _values_match(found, wanted):
    if type(found) is not type(wanted):
        return False
    if isinstance(found, dict):
        return list(found) == list(wanted) and all(
            _values_match(found[k], wanted[k]) for k in found
        )
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-12)
    return found == wanted
