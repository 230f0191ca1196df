"""Jobs that compare training runs and report on past trial logs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.experiments.launch import iteration_sweep, restarts
from factorloom.experiments.long_runs import train_with_restarts
from factorloom.experiments.promotion import ModelRegistry, promote_if_better
from factorloom.experiments.reports import find_pareto_frontier, summarize_runs
from factorloom.experiments.trials import ALGORITHMS, plan_trials, run_trials
from factorloom.experiments.validation import (
    confirmed_recommendations,
    cross_validate_als,
    split_at,
)
from factorloom.operators.als import train_als
from factorloom.operators.factors import Factorization
from factorloom.operators.hals import train
from factorloom.operators.matrix import cells
from factorloom.operators.ratings import to_ratings
from factorloom.operators.scoring import predict
from factorloom.operators.spectrum import error_floors
from factorloom.plans.lineage import materialize, new_output_path, new_scratch_path
from factorloom.queries.inputs import (
    HOLDOUT_START,
    RANK,
    read_all_ratings,
    read_distinct_plays,
    rename_to_movie_columns,
    model_to_rows,
    read_purchase_ratings,
    load_stored_model,
    story_terms,
)
from factorloom.sources.catalog import read_table, table_path
from factorloom.sources.committed import AppendTable
from factorloom.sources.filesystem import child
from factorloom.sources.result_logs import append_result_lines, parse_results

_RESTART_COLUMNS = (
    "trial",
    "seed",
    "entries",
    "rating_norm",
    "train_ms",
    "relative_error",
)


def hals_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training time and error for three random restarts of HALS on the ratings file."""
    results = restarts(spark, table_path(data_dir, "ratings"), "HALS", RANK, trials=3)
    return results.select(*_RESTART_COLUMNS, "cell_error")


def als_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training time and error for three random restarts of ALS on the ratings file."""
    results = restarts(spark, table_path(data_dir, "ratings"), "ALS", RANK, trials=3)
    return results.select(*_RESTART_COLUMNS)


def purchase_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seed sensitivity on purchases with three HALS runs (10 iterations, 10 sweeps)."""
    results = restarts(
        spark, _prepare_purchases_file(spark, data_dir), "HALS", RANK, trials=3
    )
    return results.select(*_RESTART_COLUMNS, "cell_error")


def purchase_iteration_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log HALS and ALS training time and error on purchases for 1, 2, 4, 8 and 16 iterations."""
    path = _prepare_purchases_file(spark, data_dir)
    log_dir = output_dir or new_output_path(spark, "sweep")
    hals, als = (
        iteration_sweep(spark, path, algorithm, RANK, log=log_dir)
        for algorithm in ALGORITHMS
    )
    return hals.union(als).select(
        "algorithm",
        "model_rank",
        "max_iter",
        "trial",
        "seed",
        "train_ms",
        "loss",
        "relative_error",
    )


def _prepare_purchases_file(spark: SparkSession, data_dir: str) -> str:
    path = child(new_scratch_path(spark), "purchases.parquet")
    read_purchase_ratings(spark, data_dir).write.parquet(path)
    return path


def partition_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log HALS and ALS runs with 4, 10 and 20 partitions; the count affects time but not error."""
    path = table_path(data_dir, "ratings")
    log_dir = output_dir or new_output_path(spark, "scaling")
    for algorithm, num_partitions in product(ALGORITHMS, (4, 10, 20)):
        # The trial number is added to the seed, so the only trial (number 1) runs with seed 0.
        iteration_sweep(
            spark, path, algorithm, RANK, num_partitions, 10, 11, log=log_dir, seed=-1
        )
    results = AppendTable(spark, log_dir).read()
    return results.select(
        "algorithm", "partitions", "entries", "train_ms", "relative_error", "cell_error"
    )


def compare_hals_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare HALS and ALS training time and error on the story-term matrix."""
    trials = [
        t
        for algorithm in ALGORITHMS
        for t in plan_trials(algorithm, RANK, [10], trials=1)
    ]
    results = run_trials(story_terms(spark, data_dir), trials, partitions=4)
    return results.select(
        "algorithm", "entries", "train_ms", "relative_error", "cell_error"
    )


def rank_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error and training time by rank to help choose the number of story topics."""
    trials = [
        t for rank in (2, 5, 10, 20) for t in plan_trials("HALS", rank, [10], trials=1)
    ]
    return run_trials(story_terms(spark, data_dir), trials).select(
        "model_rank",
        "entries",
        "train_ms",
        "live_components",
        "relative_error",
        "cell_error",
    )


def singular_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lower bound on the rating matrix's reconstruction error for ranks 1 to 20."""
    return error_floors(read_all_ratings(spark, data_dir), max_rank=20)


def sweep_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error and training time after five iterations by number of sweeps per update."""
    trials = [
        t for sweeps in (1, 3, 10) for t in plan_trials("HALS", RANK, [5], 1, sweeps)
    ]
    results = run_trials(read_all_ratings(spark, data_dir), trials)
    return results.select(
        "sweeps", "entries", "train_ms", "relative_error", "cell_error"
    )


def best_restart_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Factorize the play counts with three random restarts and publish the best model."""
    plays = to_ratings(
        read_distinct_plays(spark, data_dir), "user_id", "movie_id", rating_col=""
    )
    output_path = output_dir or new_output_path(spark, "restarts")
    best = train_with_restarts(materialize(cells(plays)), output_path, trials=3)
    return model_to_rows(best.model).withColumns(
        {
            "trial": F.lit(best.trial),
            "relative_error": F.lit(best.relative_error).cast("double"),
        }
    )


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on ratings through May and predict the holdout set to assess generalization."""
    train_df, holdout_df = split_at(
        read_all_ratings(spark, data_dir), F.col("rated_at"), HOLDOUT_START
    )
    model = (
        Factorization.empty(train_df, RANK)
        if train_df.isEmpty()
        else train_als(train_df)
    )
    return rename_to_movie_columns(predict(holdout_df, model))


def nmf_holdout_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings through May, recommend ten movies per user and flag the holdout hits."""
    train_df, holdout_df = split_at(
        read_all_ratings(spark, data_dir), F.col("rated_at"), HOLDOUT_START
    )
    model = (
        Factorization.empty(train_df, RANK)
        if train_df.isEmpty()
        else train(train_df).model
    )
    return rename_to_movie_columns(
        confirmed_recommendations(model, train_df, holdout_df, count=10)
    )


def model_promotion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on data received through May; promote if it beats the stored model on June hits."""
    train_df, holdout_df = split_at(
        read_all_ratings(spark, data_dir), F.col("received_at"), HOLDOUT_START
    )
    candidate = train(train_df).model
    registry = ModelRegistry(spark, output_dir or new_output_path(spark, "registry"))
    registry.add("stored", load_stored_model(spark, data_dir))
    return promote_if_better(registry, "candidate", candidate, train_df, holdout_df)


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ALS regularization by three-fold cross-validation, assigning folds by day of month."""
    fold = F.dayofmonth("rated_at") % 3
    return cross_validate_als(
        read_all_ratings(spark, data_dir), fold, 3, penalties=(0.01, 0.1, 1.0)
    )


def append_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append logged results to a typed table in two batches, HALS first, and return its rows."""
    lines = read_table(spark, data_dir, "trial_logs")
    is_hals = F.col("algorithm") == "HALS"
    output_path = output_dir or new_output_path(spark, "results")
    results, quarantine = (
        AppendTable(spark, child(output_path, name))
        for name in ("results", "quarantine")
    )
    append_result_lines(lines.filter(is_hals), "hals", results, quarantine)
    append_result_lines(lines.filter(~is_hals), "others", results, quarantine)
    return results.read()


def trial_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged error and training time by dataset, algorithm, rank and iteration count."""
    runs = parse_results(read_table(spark, data_dir, "trial_logs"))
    return summarize_runs(runs, by=["dataset", "algorithm", "model_rank", "max_iter"])


def time_error_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged runs on the time-error Pareto frontier for each dataset and rank."""
    runs = parse_results(read_table(spark, data_dir, "trial_logs"))
    return find_pareto_frontier(runs, by=["dataset", "model_rank"]).select(
        "log_name",
        "line_no",
        "dataset",
        "model_rank",
        "algorithm",
        "max_iter",
        "train_ms",
        "relative_error",
    )
