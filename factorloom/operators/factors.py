"""Factor tables and individual factorization steps, implemented as joins and aggregations.

These operators are intended for a single step on a stored model. Training repeats the same steps
on a precomputed layout; see :mod:`factorloom.operators.hals`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions import vectors
from factorloom.functions.arrow import from_matrix, prepare_worker, to_matrix
from factorloom.functions.solvers import run_hals_sweeps
from factorloom.operators.matrix import SIDES, distinct_ids, other_side
from factorloom.plans.skew import lookup_join


@dataclass(frozen=True)
class Factorization:
    """User and item factor tables. A prediction is the dot product of a user and an item vector."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def empty(cls, ratings: DataFrame, rank: int) -> Factorization:
        """Create an empty model with the same id types as ``ratings``."""
        empty_df = ratings.limit(0).withColumn("features", vectors.zeros(rank))
        return cls(
            *(empty_df.selectExpr(f"{side} AS id", "features") for side in SIDES), rank
        )

    def side(self, name: str) -> DataFrame:
        """Return the ``user`` or ``item`` factor table."""
        return {"user": self.users, "item": self.items}[name]

    def keyed(self, side: str) -> DataFrame:
        """Return one side's factors aliased for a ratings join, e.g. ``(user, user_features)``."""
        return self.side(side).selectExpr(
            f"id AS {side}", f"features AS {side}_features"
        )

    def transposed(self) -> Factorization:
        """Return the model of the transposed matrix, with users and items swapped."""
        return Factorization(self.items, self.users, self.rank)

    def stacked(self, labels: tuple[str, str] = SIDES) -> DataFrame:
        """Union both factor tables, labelling each row's source in a ``side`` column."""
        users, items = (
            self.side(side).select(F.lit(label).alias("side"), "id", "features")
            for side, label in zip(SIDES, labels)
        )
        return users.unionByName(items)


def weights(factors: DataFrame, floor: float = 0.0) -> DataFrame:
    """Explode vectors to one row per ``component``, zeroing weights below a positive ``floor``."""
    # With plain posexplode, Spark infers a non-empty filter that evaluates the vectors twice.
    explode_expr = (
        "posexplode_outer(CAST(features AS array<double>)) AS (component, weight)"
    )
    exploded = factors.selectExpr("* EXCEPT (features)", explode_expr)
    if floor > 0:
        return exploded.withColumn(
            "weight", F.expr(f"if(weight < {floor!r}D, 0D, weight)")
        )
    return exploded


def random_factors(ids: DataFrame, side: str, rank: int, seed: int) -> DataFrame:
    """Generate a reproducible, non-negative initial vector for each ``id``."""
    return ids.select(
        "id", vectors.random_init_vector("id", side, rank, seed).alias("features")
    )


def initialize(ratings: DataFrame, rank: int, seed: int = 0) -> Factorization:
    """Return the random initial model that training uses for this seed."""
    users, items = (
        random_factors(distinct_ids(ratings, s), s, rank, seed) for s in SIDES
    )
    return Factorization(users, items, rank)


def gram(factors: DataFrame, rank: int) -> DataFrame:
    """Compute a factor table's Gram matrix as ``(row_no, col_no, total)``, including zeros."""
    zero_row = factors.sparkSession.range(1, numPartitions=1).select(
        vectors.zeros(rank)
    )
    return (
        factors.selectExpr("CAST(features AS array<double>) AS features")
        .union(zero_row)
        .selectExpr("features", "posexplode(features) AS (row_no, weight)")
        .groupBy("row_no")
        .agg(vectors.sum_of_vectors("features", rank, times="weight").alias("totals"))
        .selectExpr("row_no", "posexplode(totals) AS (col_no, total)")
    )


def collect_gram(factors: DataFrame, rank: int) -> np.ndarray:
    """Collect the Gram matrix to the driver as a ``rank`` by ``rank`` array."""
    matrix = np.zeros((rank, rank))
    for row_no, col_no, total in gram(factors, rank).collect():
        matrix[row_no, col_no] = total
    return matrix


def collect_sums(factors: DataFrame, rank: int) -> np.ndarray:
    """Collect a factor table's per-component sums to the driver."""
    return np.array(factors.agg(vectors.sum_of_vectors("features", rank)).first()[0])


def rescale(model: Factorization, scales: np.ndarray) -> Factorization:
    """Divide user factors and multiply item factors by ``scales``, treating a scale of 0 as 1."""
    scales = np.where(scales == 0, 1.0, scales)
    return Factorization(
        model.users.withColumn("features", vectors.divide_vector("features", scales)),
        model.items.withColumn("features", vectors.scale_vector("features", scales)),
        model.rank,
    )


def normalize(model: Factorization) -> Factorization:
    """Scale each nonzero user component to sum to 1, rescaling items to preserve predictions."""
    return rescale(model, collect_sums(model.users, model.rank))


def cross_product(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    side: str,
    rank: int,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Multiply the ratings matrix by ``fixed_factors``, the other side's factor table.

    Returns one row per ``id`` of ``side`` with its row count (``entries``) and the rating-weighted
    sum of the fixed vectors (``products``). A rating with no matching vector adds nothing to the
    sum; with ``how="inner"`` it is also excluded from the count.
    """
    fixed_side = other_side(side)
    factor_lookup = fixed_factors.selectExpr(f"id AS {fixed_side}", "features")
    return (
        lookup_join(ratings, factor_lookup, fixed_side, how, keys_from)
        .groupBy(F.col(side).alias("id"))
        .agg(
            F.count("*").alias("entries"),
            vectors.sum_of_vectors("features", rank, times="rating").alias("products"),
        )
    )


def filter_to_rated_ids(factors: DataFrame, ratings: DataFrame, side: str) -> DataFrame:
    """Filter ``factors`` to the ids of ``side`` that appear in the ratings."""
    return factors.join(distinct_ids(ratings, side), "id", "left_semi")


def with_current_features(
    products: DataFrame, factors: DataFrame, rank: int
) -> DataFrame:
    """Left join each id's ``features`` from a factor table, defaulting to a zero vector."""
    return products.join(factors.select("id", "features"), "id", "left").withColumn(
        "features", vectors.coalesce_zeros("features", rank)
    )


def build_least_squares_problem(
    ratings: DataFrame, model: Factorization, side: str
) -> tuple[DataFrame, np.ndarray]:
    """Build the inputs for fitting ``side``, using only ids that appear in the ratings: each id's
    ``features`` and ``products``, and the other side's Gram matrix."""
    other = other_side(side)
    products = cross_product(ratings, model.side(other), side, model.rank)
    fixed_gram = collect_gram(
        filter_to_rated_ids(model.side(other), ratings, other), model.rank
    )
    return with_current_features(products, model.side(side), model.rank), fixed_gram


def apply_vector_kernel(
    kernel: Callable[..., np.ndarray], rank: int, *col_names: str
) -> Column:
    """Apply a NumPy ``kernel`` to batches of the named columns, as matrices of width ``rank``."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        prepare_worker()
        return from_matrix(kernel(*(to_matrix(values, rank) for values in columns)))

    return F.arrow_udf(apply_to_batch, "array<double>")(*col_names)


def sweep_features(fixed_gram: np.ndarray, sweeps: int) -> Column:
    """Return the ``features`` column after ``sweeps`` HALS sweeps using the ``products`` column.

    Each component update depends on the previous one. Expressing that in SQL would require
    interpreted lambda functions, so only this step runs in NumPy.
    """
    return apply_vector_kernel(
        lambda features, products: run_hals_sweeps(
            features, products, fixed_gram, sweeps
        ),
        len(fixed_gram),
        "features",
        "products",
    )


def update(
    ratings: DataFrame, model: Factorization, side: str, sweeps: int = 10
) -> DataFrame:
    """Run one half-step without normalisation and return the updated factor table of ``side``.

    Includes only ids that appear in the ratings, initialised from the model's vectors or zeros.
    """
    problem, fixed_gram = build_least_squares_problem(ratings, model, side)
    return problem.select("id", sweep_features(fixed_gram, sweeps).alias("features"))
