"""Helpers for loading matrices with DuckDB and validating models stored in long format."""

from functools import cache

import numpy as np

from factorloom.queries.shared_sql import USABLE_RATINGS_CTE
from tests.support.compare import run_sql
from tests.support.dense import max_explained_fraction, to_dense_matrix, explained

RATINGS_SQL = f"WITH {USABLE_RATINGS_CTE} SELECT user_id, movie_id, rating FROM usable"
TERMS_SQL = """SELECT story_key, term, freq FROM term_counts
           WHERE story_key IS NOT NULL AND term IS NOT NULL AND freq > 0"""
PLAYS_SQL = """SELECT user_id, movie_id, count(DISTINCT play_id) FROM plays
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL"""
PURCHASES_SQL = """SELECT o_custkey, l_partkey, l_quantity FROM orders
               JOIN lineitem ON o_orderkey = l_orderkey
               WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)"""


@cache
def matrix_of(data_dir, statement):
    return to_dense_matrix(run_sql(data_dir, statement))


def read_factor_vectors(data_dir, table_name, ids=None):
    """Read a factor table's ids and vectors, or only the vectors for ``ids`` (zeros if missing)."""
    columns = run_sql(
        data_dir, f"SELECT id, features FROM {table_name} ORDER BY id"
    ).to_pydict()
    if ids is None:
        return np.array(columns["id"]), np.array(columns["features"])
    vectors_by_id = dict(zip(columns["id"], columns["features"]))
    return np.array([vectors_by_id.get(key, [0.0] * 10) for key in ids])


def extract_factor_matrices(factors_df, matrix, sides=("user", "movie")):
    """Pivot ``(side, id, component, weight)`` rows, which must be complete, into factor matrices."""
    long_pdf = factors_df.toArrow().to_pandas()
    assert set(long_pdf.side) == set(sides)
    factors = []
    for side, ids in zip(sides, (matrix.users, matrix.items)):
        wide_pdf = long_pdf[long_pdf.side == side].pivot(
            index="id", columns="component", values="weight"
        )
        assert sorted(wide_pdf.index) == ids
        assert list(wide_pdf.columns) == list(range(wide_pdf.shape[1]))
        factors.append(wide_pdf.loc[ids].to_numpy())
        assert np.isfinite(factors[-1]).all() and (factors[-1] >= 0).all()
    return factors


def assert_good_fit(matrix, users, items, share=0.85):
    """Assert the fit is normalized, near-best for its rank and optimal in the last-updated component."""
    column_sums = users.sum(axis=0)
    assert (np.isclose(column_sums, 1, rtol=1e-9) | (column_sums == 0)).all()
    max_explained = max_explained_fraction(matrix.values, users.shape[1])
    assert (
        share * max_explained
        <= explained(matrix.values, users, items)
        <= max_explained + 1e-9
    )
    last_component = items[:, -1]
    delta = (matrix.values @ last_component - users @ (items.T @ last_component)) / (
        last_component @ last_component
    )
    np.testing.assert_allclose(
        np.maximum(0, users[:, -1] + delta), users[:, -1], atol=1e-12
    )
