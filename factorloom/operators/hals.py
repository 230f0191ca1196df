"""Non-negative matrix factorization by hierarchical alternating least squares (HALS).

Training minimises ``|X - W H'|^2 + ridge * (|W|^2 + |H|^2)`` over non-negative ``W`` and ``H``.
The loss covers every cell of ``X``: duplicates are summed and missing cells are treated as zeros.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import resolve_storage_level, require_at_least
from factorloom.functions import vectors
from factorloom.functions.solvers import run_hals_sweeps, projected_gradient
from factorloom.operators.factors import Factorization
from factorloom.operators.matrix import SIDES
from factorloom.operators.ratings import RowCounts, count_usable, usable
from factorloom.plans.block_tasks import HalfStep
from factorloom.plans.blocks import BlockedMatrix, Layout, compute_num_blocks
from factorloom.plans.tiles import TiledMatrix, plan_tiles

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its training statistics.

    ``gradient_norms`` has one value per iteration if a tolerance was given, and is empty otherwise.
    """

    model: Factorization
    rows: RowCounts
    iterations: int
    gradient_norms: tuple[float, ...] = ()


@contextmanager
def training_matrix(
    ratings: DataFrame,
    entries: int,
    rank: int,
    partitions: int | None = None,
    storage_level: StorageLevel | str = "MEMORY_AND_DISK",
) -> Iterator[Layout]:
    """Partition the usable ratings (``entries`` rows) once, for reuse by runs up to ``rank``."""
    require_at_least(1, rank=rank, partitions=partitions)
    ratings = usable(ratings)
    level = resolve_storage_level(storage_level)
    if tiled_blocks := plan_tiles(ratings, entries, rank, partitions):
        matrix = TiledMatrix(ratings, tiled_blocks, level)
    else:
        num_blocks = compute_num_blocks(ratings.sparkSession, entries, rank, partitions)
        matrix = BlockedMatrix(ratings, num_blocks, level)
    with matrix:
        yield matrix


class HalsRun:
    """A HALS training run that can be advanced, evaluated or snapshotted at any iteration."""

    def __init__(
        self,
        matrix: Layout,
        rank: int,
        sweeps: int = 10,
        *,
        seed: int = 0,
        ridge: float = 0.0,
        initial: Factorization | None = None,
    ):
        require_at_least(1, rank=rank, sweeps=sweeps)
        require_at_least(0, ridge=ridge)
        if initial is None:
            users, items = (
                vectors.random_init_vector("id", side, rank, seed) for side in SIDES
            )
        elif initial.rank == rank:
            users, items = initial.users, initial.items
        else:
            raise ValueError(
                f"cannot train at rank {rank} from a model of rank {initial.rank}"
            )
        self.rank, self.ridge = rank, ridge
        self.iterations = 0
        self._rule = partial(_update_factors, sweeps=sweeps, ridge=ridge)
        self.state = matrix.alternate(users, items, rank)

    def advance(self, iterations: int = 1) -> None:
        """Run additional iterations, each updating the items and then the users."""
        self.state.advance(self._rule, iterations)
        self.iterations += iterations

    def gradient_norm(self) -> float:
        """Return the items' projected gradient norm, with user components scaled to sum to 1."""
        penalty = self.ridge * np.eye(self.rank)

        def squared_norm(step: HalfStep) -> float:
            gradient = projected_gradient(
                step.factors, step.products, step.gram + penalty
            )
            return np.square(
                gradient / np.where(step.fixed_sums > 0, step.fixed_sums, 1)
            ).sum()

        return math.sqrt(self.state.inspect(F.sum, squared_norm)[0])

    def explained(self) -> float:
        """Return the reduction in squared error over all cells compared with predicting 0."""

        def loss_reduction(step: HalfStep) -> float:
            return np.sum(step.factors * (2 * step.products - step.factors @ step.gram))

        return self.state.inspect(F.sum, loss_reduction)[0]

    def next_change(self) -> float:
        """Return the next update's maximum item weight change, relative to the largest weight."""
        update_rule = self._rule
        max_change, max_weight = self.state.inspect(
            F.max,
            lambda step: np.abs(update_rule(step) - step.factors).max(initial=0),
            lambda step: step.factors.max(initial=0),
        )
        return max_change / max_weight if max_weight else 0.0

    def raw_model(self, *, lasting: bool = True) -> Factorization:
        """Return the current unnormalised factors; warm-starting from them resumes this run."""
        return Factorization(*self.state.factor_tables(lasting=lasting), self.rank)

    def model(self, *, lasting: bool = True) -> Factorization:
        """Return the current model, normalised if at least one iteration has run.

        ``lasting`` copies the factors. Without it, use the model before the run advances or ends.
        """
        if not self.iterations:
            return self.raw_model(lasting=lasting)
        tables = self.state.factor_tables(
            partial(final_scales, ridge=self.ridge), lasting=lasting
        )
        return Factorization(*tables, self.rank)


def _update_factors(step: HalfStep, sweeps: int, ridge: float) -> np.ndarray:
    gram = step.gram + ridge * np.eye(len(step.gram))
    return run_hals_sweeps(step.factors, step.products, gram, sweeps)


def final_scales(
    user_sums: np.ndarray, item_sums: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the scales (user divisors, item multipliers) that make user components sum to 1.

    Without regularisation, updates are invariant to how scale is split between the sides, so this
    is equivalent to normalising each side after every update. To match that behaviour, a component
    whose user weights are all zero is scaled to sum to 1 over the items.
    """
    fallback_scales = 1.0 if ridge else 1 / np.where(item_sums > 0, item_sums, 1)
    return np.where(user_sums > 0, user_sums, fallback_scales)


def train(
    ratings: DataFrame,
    rank: int = 10,
    max_iter: int = 10,
    sweeps: int = 10,
    *,
    seed: int = 0,
    ridge: float = 0.0,
    tol: float = 0.0,
    initial: Factorization | None = None,
    partitions: int | None = None,
    storage_level: StorageLevel | str = "MEMORY_AND_DISK",
    strict: bool = False,
) -> TrainingResult:
    """Factorize a ratings table. User and item ids may independently be integers or strings.

    Args:
        max_iter: maximum number of iterations; each updates the items and then the users.
        sweeps: number of passes over the components per update.
        ridge: L2 regularisation strength, applied to all factor vectors.
        tol: stop once the projected gradient norm falls to this fraction of the first iteration's
            (Lin, 2007); 0 always runs ``max_iter`` iterations.
        initial: warm-start model to use instead of random factors; missing ids start at zero.
        partitions: minimum number of blocks; derived from the data and cluster by default.
        strict: raise on unusable rows instead of counting and dropping them.
    """
    require_at_least(0, max_iter=max_iter, tol=tol, ridge=ridge)
    require_at_least(1, rank=rank, sweeps=sweeps, partitions=partitions)
    row_counts = count_usable(ratings, strict)
    with training_matrix(
        ratings, row_counts.usable, rank, partitions, storage_level
    ) as matrix:
        run = HalsRun(matrix, rank, sweeps, seed=seed, ridge=ridge, initial=initial)
        norms: list[float] = []
        if tol:
            while run.iterations < max_iter and not (
                norms and norms[-1] <= tol * norms[0]
            ):
                run.advance()
                norms.append(run.gradient_norm())
        else:
            run.advance(max_iter)
        return TrainingResult(run.model(), row_counts, run.iterations, tuple(norms))


def train_rank_one(
    ratings: DataFrame, tol: float = 1e-13, max_iter: int = 10_000
) -> TrainingResult:
    """Fit a rank-1 factorization of a non-negative matrix until no item weight changes by more
    than ``tol`` times the largest weight. The result is the matrix's leading singular pair.
    """
    row_counts = count_usable(ratings)
    with training_matrix(ratings, row_counts.usable, rank=1) as matrix:
        # Strictly positive initial factors cover every connected component of the matrix.
        initial_model = Factorization(matrix.ones("user"), matrix.ones("item"), rank=1)
        run = HalsRun(matrix, rank=1, sweeps=1, initial=initial_model)
        change = math.inf
        while run.iterations < max_iter:
            run.advance(min(5 if run.iterations else 10, max_iter - run.iterations))
            prev_change, change = change, run.next_change()
            # Rounding error in very long sums may exceed ``tol``, causing the change to plateau.
            if change <= tol or prev_change <= change <= _ROUNDING_TOLERANCE:
                return TrainingResult(run.model(), row_counts, run.iterations)
    raise RuntimeError(
        f"the rank-1 factorization did not converge in {max_iter} iterations"
    )
