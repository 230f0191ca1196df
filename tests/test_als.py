import numpy as np
import pytest
from factorloom.operators.indexing import index_ratings
from tests.support import dense
from tests.support.compare import collect_sorted_rows
from tests.support.dense import collect_factor_matrices, create_ratings_df

SCHEMA = "user long, item string, rating double"


@pytest.fixture(scope="module")
def problem():
    """Generate noisy rank-2 ratings with 64-bit user ids and string item ids.

    One hot user and one hot item each account for about a third of the rows.
    """
    rng, num_ratings = np.random.default_rng(1), 6000
    row_indices, col_indices = (
        rng.integers(1, size, num_ratings) * (rng.random(num_ratings) > 1 / 3)
        for size in (200, 40)
    )
    users = rng.uniform(0.2, 2, (200, 2))
    items = rng.uniform(0.2, 2, (40, 2))
    ratings = np.sum(users[row_indices] * items[col_indices], axis=1) + rng.normal(
        0, 0.2, num_ratings
    )
    entries = [
        (2**40 + int(u), f"item {i:02}", float(r))
        for u, i, r in zip(row_indices, col_indices, ratings)
    ]
    return entries, (row_indices, col_indices, ratings)


def test_indexing_is_contiguous_and_reversible(spark, large_scale, problem, tmp_path):
    ratings_df = create_ratings_df(spark, problem[0], SCHEMA)
    indexed = index_ratings(ratings_df, str(tmp_path))
    assert collect_sorted_rows(indexed.decode()) == collect_sorted_rows(ratings_df)
    for dictionary_df in indexed.dictionaries.values():
        codes = sorted(row.code for row in dictionary_df.collect())
        assert codes == list(range(len(codes)))
