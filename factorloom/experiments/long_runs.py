"""Training jobs that checkpoint their progress so they can resume after an interruption."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.experiments.trials import plan_trials, run_trials
from factorloom.operators.factors import Factorization, collect_sums, rescale
from factorloom.operators.hals import HalsRun, final_scales, training_matrix
from factorloom.operators.ratings import count_usable
from factorloom.plans.lineage import scratch_scope
from factorloom.sources.committed import AppendTable
from factorloom.sources.filesystem import child
from factorloom.sources.models import ModelStore

_CHECKPOINT_PREFIX = "iteration-"


class BestRestart(NamedTuple):
    """The published model from the best trial, with its trial number and relative error."""

    model: Factorization
    trial: int
    relative_error: float | None


def train_with_checkpoints(
    ratings: DataFrame,
    output_dir: str,
    rank: int = 10,
    max_iter: int = 10,
    sweeps: int = 10,
    *,
    seed: int = 0,
    ridge: float = 0.0,
    initial: Factorization | None = None,
    partitions: int | None = None,
    save_every: int = 1,
) -> Factorization:
    """Train with HALS until ``max_iter`` iterations are checkpointed under ``output_dir``.

    Both factor tables are saved to ``<output_dir>/progress`` by iteration number. A rerun with
    the same ratings and parameters resumes from the last complete checkpoint. The result matches
    an uninterrupted run and is published to ``<output_dir>/final``.
    """
    require_at_least(1, max_iter=max_iter, save_every=save_every)
    spark = ratings.sparkSession
    checkpoint_store = ModelStore(spark, child(output_dir, "progress"))
    checkpoints = {
        int(commit.name.removeprefix(_CHECKPOINT_PREFIX)): commit
        for commit in checkpoint_store.commits()
    }
    completed_iters = max(
        (iteration for iteration in checkpoints if iteration <= max_iter), default=0
    )
    model = (
        checkpoint_store.load(checkpoints[completed_iters])
        if completed_iters
        else initial
    )
    if completed_iters < max_iter:
        with training_matrix(
            ratings, count_usable(ratings).usable, rank, partitions
        ) as matrix:
            run = HalsRun(matrix, rank, sweeps, seed=seed, ridge=ridge, initial=model)
            while completed_iters < max_iter:
                num_iters = min(save_every, max_iter - completed_iters)
                run.advance(num_iters)
                completed_iters += num_iters
                with scratch_scope(spark):
                    model = checkpoint_store.publish(
                        f"{_CHECKPOINT_PREFIX}{completed_iters}",
                        run.raw_model(lasting=False),
                    )
    scales = final_scales(
        collect_sums(model.users, rank), collect_sums(model.items, rank), ridge
    )
    final_store = ModelStore(spark, child(output_dir, "final"))
    return final_store.publish(
        f"{_CHECKPOINT_PREFIX}{completed_iters}", rescale(model, scales)
    )


def train_with_restarts(
    ratings: DataFrame,
    output_dir: str,
    trials: int,
    rank: int = 10,
    max_iter: int = 10,
    sweeps: int = 10,
    *,
    algorithm: str = "HALS",
    seed: int = 0,
) -> BestRestart:
    """Train with random restarts and publish the model with the lowest relative error.

    Under ``output_dir``, ``log`` stores each trial's seed and error, ``trials`` stores each
    trial's model and ``best`` stores the selected model. Completed trials are skipped on a rerun.
    Ties are broken by the lowest trial number.
    """
    spark = ratings.sparkSession
    trial_store = ModelStore(spark, child(output_dir, "trials"))
    results = run_trials(
        ratings,
        plan_trials(algorithm, rank, [max_iter], trials, sweeps, seed),
        log=AppendTable(spark, child(output_dir, "log")),
        models=trial_store,
    )
    best = results.orderBy(F.asc_nulls_last("relative_error"), "trial").first()
    version = max(commit for commit in trial_store.commits() if commit.name == best.run)
    model = ModelStore(spark, child(output_dir, "best")).publish(
        best.run, trial_store.load(version)
    )
    return BestRestart(model, best.trial, best.relative_error)
