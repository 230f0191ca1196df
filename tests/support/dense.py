"""Reference implementations of matrix factorization on dense NumPy matrices."""

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom import Factorization


class DenseMatrix(NamedTuple):
    """A matrix with its sorted row and column ids."""

    values: np.ndarray
    users: list
    items: list


def to_dense_matrix(entries):
    """Build a matrix from ``(user, item, rating)`` tuples or an Arrow table, summing duplicates."""
    if isinstance(entries, pa.Table):
        entries = list(zip(*(column.to_pylist() for column in entries.columns[:3])))
    users, items = (sorted({entry[axis] for entry in entries}) for axis in (0, 1))
    row_index, col_index = (
        {key: i for i, key in enumerate(ids)} for ids in (users, items)
    )
    values = np.zeros((len(users), len(items)))
    for user, item, rating in entries:
        values[row_index[user], col_index[item]] += rating
    return DenseMatrix(values, users, items)


def create_ratings_df(spark, entries, schema="user long, item long, rating double"):
    return table(spark, entries, schema)


def table(spark, rows, schema):
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = [[row[i] for row in rows] for i in range(len(struct))]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct)), struct
    )


def create_factors_df(spark, ids, vectors, id_type="long"):
    rows = [
        (key, [float(weight) for weight in vector]) for key, vector in zip(ids, vectors)
    ]
    return table(spark, rows, f"id {id_type}, features array<double>")


def create_model(spark, users, items):
    """Create a model from user and item factor matrices, using row indices as ids."""
    factor_dfs = (
        create_factors_df(spark, range(len(factors)), factors)
        for factors in (users, items)
    )
    return Factorization(*factor_dfs, len(users[0]))


def collect_vectors(factors_df, ids, rank=None):
    """Collect vectors for ``ids``. With ``rank``, zero-fill missing ids; otherwise ids must match."""
    arrow_table = factors_df.select("id", "features").toArrow()
    vectors_by_id = dict(zip(*(column.to_pylist() for column in arrow_table.columns)))
    if rank is None:
        assert sorted(arrow_table["id"].to_pylist()) == sorted(ids)
    return np.array(
        [vectors_by_id[key] if key in vectors_by_id else [0.0] * rank for key in ids]
    )


def collect_factor_matrices(model, matrix):
    return collect_vectors(model.users, matrix.users), collect_vectors(
        model.items, matrix.items
    )


def hals_half_step(values, factors, fixed_factors, sweeps, ridge=0.0):
    """Return ``factors`` after one HALS update; ``values`` has one row per row of ``factors``."""
    gram = fixed_factors.T @ fixed_factors + ridge * np.eye(fixed_factors.shape[1])
    products = values @ fixed_factors
    factors = factors.copy()
    for _ in range(sweeps):
        for j in np.flatnonzero(gram.diagonal()):
            delta = (products[:, j] - factors @ gram[j]) / gram[j, j]
            factors[:, j] = np.maximum(0, factors[:, j] + delta)
    return factors


def normalize_factors(factors, fixed_factors):
    column_sums = factors.sum(axis=0)
    column_sums[column_sums == 0] = 1
    return factors / column_sums, fixed_factors * column_sums


def hals(values, users, items, iterations, sweeps):
    """Train with HALS, normalizing the factors after every half-step."""
    for _ in range(iterations):
        items, users = normalize_factors(
            hals_half_step(values.T, items, users, sweeps), users
        )
        users, items = normalize_factors(
            hals_half_step(values, users, items, sweeps), items
        )
    return users, items


def item_projected_gradient_norm(values, users, items):
    gradient = items @ (users.T @ users) - values.T @ users
    return np.linalg.norm(gradient[(gradient < 0) | (items > 0)])


def explained(values, users, items):
    """Return the fraction of the matrix's sum of squares explained by the factors."""
    explained_sum_squares = 2 * np.sum(users * (values @ items)) - np.sum(
        (users.T @ users) * (items.T @ items)
    )
    return explained_sum_squares / np.sum(values**2)


def max_explained_fraction(values, rank):
    """Return the highest explained fraction at ``rank`` without the non-negativity constraint."""
    gram = values @ values.T if len(values) < values.shape[1] else values.T @ values
    return np.linalg.eigvalsh(gram)[-rank:].sum() / np.sum(values**2)


def min_nnls_objective(gram, products):
    """Return the minimum of ``v B v / 2 - c v`` over ``v >= 0`` by enumerating all active sets."""
    min_objective = 0.0
    for size in range(1, len(products) + 1):
        for free_indices in map(list, combinations(range(len(products)), size)):
            sub_gram = gram[np.ix_(free_indices, free_indices)]
            weights = np.linalg.lstsq(sub_gram, products[free_indices])[0]
            if (weights >= 0).all():
                min_objective = min(
                    min_objective,
                    weights @ sub_gram @ weights / 2 - products[free_indices] @ weights,
                )
    return min_objective


def als_half_step(row_indices, col_indices, ratings, fixed_factors, reg_param=0.1):
    """Solve for each row's optimal non-negative factor vector using coordinate descent."""
    rank = fixed_factors.shape[1]
    entry_factors = fixed_factors[col_indices]
    factors = np.zeros((row_indices.max() + 1, rank))
    grams = np.zeros((len(factors), rank, rank))
    products = np.zeros_like(factors)
    np.add.at(
        grams,
        row_indices,
        entry_factors[:, :, None] * entry_factors[:, None, :]
        + reg_param * np.eye(rank),
    )
    np.add.at(products, row_indices, ratings[:, None] * entry_factors)
    for j in list(range(rank)) * 1000:
        delta = (products[:, j] - np.sum(grams[:, j] * factors, axis=1)) / grams[
            :, j, j
        ]
        factors[:, j] = np.maximum(0, factors[:, j] + delta)
    return factors


def als_objective(row_indices, col_indices, ratings, users, items, reg_param=0.1):
    residuals = ratings - np.sum(users[row_indices] * items[col_indices], axis=1)
    return np.sum(residuals**2) + reg_param * (
        np.sum(users[row_indices] ** 2) + np.sum(items[col_indices] ** 2)
    )


def als_user_optimality_gap(
    row_indices, col_indices, ratings, users, items, reg_param=0.1
):
    """Return the relative drop in the ALS objective from solving user factors to convergence."""
    optimal_users = als_half_step(row_indices, col_indices, ratings, items, reg_param)
    before, after = (
        als_objective(row_indices, col_indices, ratings, u, items, reg_param)
        for u in (users, optimal_users)
    )
    return 1 - after / before
