"""Online training that refits user and item factors to all ratings received so far.

Old ratings do not decay, so each batch is merged into a stored matrix and HALS is warm-started from
the previous model. A warm start alone would leave the components stuck on the earliest patterns, so
the weakest component is then reinitialized from the positive residuals. This repeats until the fit
stops improving by more than the tolerance.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.arguments import require_at_least
from factorloom.functions import vectors
from factorloom.operators.factors import Factorization, collect_gram
from factorloom.operators.hals import HalsRun, training_matrix
from factorloom.operators.matrix import SIDES, cells
from factorloom.operators.ratings import usable
from factorloom.operators.scoring import residuals
from factorloom.plans.blocks import Layout
from factorloom.plans.lineage import materialize
from factorloom.plans.tile_tasks import SumTerms
from factorloom.plans.tiles import TiledAlternatingSolver
from factorloom.sources.filesystem import child
from factorloom.sources.keyed import KeyedTable
from factorloom.sources.models import ModelStore
from factorloom.streaming.runner import start

_ITERATIONS_PER_CHECK = 3
# Mean of a randomly initialized weight, max(0, z) for a standard normal z.
_MEAN_START_WEIGHT = 0.4


class _FitResult(NamedTuple):
    """A fitted model and its reduction in squared error over all cells versus predicting 0."""

    model: Factorization
    explained: float
    run: HalsRun


def train_online(
    ratings: DataFrame,
    initial: Factorization,
    model_store: ModelStore,
    sweeps: int = 10,
    *,
    tol: float = 0.01,
    max_iter: int = 300,
    interval: str | None = None,
) -> StreamingQuery:
    """After each batch, refit on all ratings and publish the normalized model to ``model_store``.

    Args:
        tol: relative tolerance. Iteration and component reseeding continue while they improve the
            explained sum of squares by more than this fraction.
        max_iter: maximum iterations per fit. If a fit needs more, the stream fails without
            publishing a model.
    """
    require_at_least(1, sweeps=sweeps, max_iter=max_iter)
    cells_table = KeyedTable(
        ratings.sparkSession, child(model_store.path, "_cells"), SIDES
    )

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        updates = cells(batch_df)
        if cells_table.exists() and not cells_table.has(commit_name):
            updates = materialize(updates)
            updates = cells(updates.unionByName(cells_table.fetch(updates)))
        cells_table.upsert(commit_name, updates)
        prev_model = model_store.load() if model_store.exists() else initial
        model_store.publish(
            commit_name,
            refit_all(
                materialize(cells_table.read()), prev_model, sweeps, tol, max_iter
            ),
        )

    return start(
        usable(ratings).select("user", "item", "rating"),
        model_store,
        process_batch,
        interval,
    )


def refit_all(
    matrix_cells: DataFrame,
    prev_model: Factorization,
    sweeps: int,
    tol: float,
    max_iter: int,
) -> Factorization:
    """Fit a normalized model for exactly the ids in ``matrix_cells``, starting from ``prev_model``."""
    num_entries = matrix_cells.count()
    if not num_entries:
        return Factorization.empty(matrix_cells, prev_model.rank)
    with training_matrix(matrix_cells, num_entries, prev_model.rank) as matrix:
        best = _train_to_convergence(
            matrix, _randomize_zero_factors(prev_model, matrix), sweeps, tol, max_iter
        )
        while True:
            candidate = _train_to_convergence(
                matrix,
                _reseed_weakest_component(best, matrix_cells),
                sweeps,
                tol,
                max_iter,
            )
            if candidate.explained <= (1 + tol) * max(best.explained, 0):
                return max(best, candidate, key=lambda fit: fit.explained).model
            best = candidate


def _train_to_convergence(
    matrix: Layout, initial: Factorization, sweeps: int, tol: float, max_iter: int
) -> _FitResult:
    run = HalsRun(matrix, initial.rank, sweeps, initial=initial)
    run.advance(1)
    explained = run.explained()
    while run.iterations < max_iter:
        run.advance(min(_ITERATIONS_PER_CHECK, max_iter - run.iterations))
        prev_explained = explained
        explained = run.explained()
        if explained - prev_explained <= tol * abs(explained):
            return _FitResult(run.model(), explained, run)
    raise RuntimeError(f"the online model did not converge in {max_iter} iterations")


def _randomize_zero_factors(model: Factorization, matrix: Layout) -> Factorization:
    """Randomly initialize new users, all-zero users and all-zero components at the model's scale.

    Otherwise, a group of new users and items would stay at zero through every update. Items need
    no initialization because they are updated first.
    """
    users = matrix.ids("user").join(model.users, "id", "left")
    means = users.agg(*(F.avg(F.col("features")[j]) for j in range(model.rank))).first()
    initial_features = vectors.vector(
        (
            f"if(array_max(features) > 0, features[{j}], random[{j}] * {mean / _MEAN_START_WEIGHT!r}D)"
            if mean
            else f"random[{j}]"
        )
        for j, mean in enumerate(means)
    )
    users = users.withColumn(
        "random", vectors.random_init_vector("id", "user", model.rank, seed=0)
    )
    return replace(model, users=users.select("id", initial_features.alias("features")))


def _reseed_weakest_component(
    fit: _FitResult, matrix_cells: DataFrame
) -> Factorization:
    """Reinitialize the weakest component from each user's sum of squared positive residuals."""
    model = fit.model
    squared_norms = [
        collect_gram(model.side(side), model.rank).diagonal() for side in SIDES
    ]
    weakest = np.argmin(squared_norms[0] * squared_norms[1])

    def replace_component(factors: DataFrame, weight_expr: str) -> DataFrame:
        feature_exprs = (
            weight_expr if j == weakest else f"features[{j}]" for j in range(model.rank)
        )
        return factors.select("id", vectors.vector(feature_exprs).alias("features"))

    users = replace_component(
        model.users.join(_underprediction_by_user(fit, matrix_cells), "id"), "shortfall"
    )
    return Factorization(users, replace_component(model.items, "0D"), model.rank)


def _underprediction_by_user(fit: _FitResult, matrix_cells: DataFrame) -> DataFrame:
    """Sum the squared positive residuals per user, reusing the run's tiles if available."""
    if isinstance(fit.run.state, TiledAlternatingSolver):
        sums = fit.run.state.sums(
            "user", SumTerms(1, _underprediction_terms, needs_own=True)
        )
        return sums.selectExpr("id", "features[0] AS shortfall")
    return (
        residuals(matrix_cells, fit.model)
        .groupBy(F.col("user").alias("id"))
        .agg(F.expr("sum(pow(greatest(residual, 0), 2)) AS shortfall"))
    )


def _underprediction_terms(
    ratings: np.ndarray, items: np.ndarray, users: np.ndarray
) -> np.ndarray:
    return np.maximum(ratings - np.sum(users * items, axis=0, keepdims=True), 0) ** 2
