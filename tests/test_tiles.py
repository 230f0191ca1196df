"""Tests that tiled training matches dense NumPy results without shuffling replicated vectors."""

import numpy as np
import pytest
from pyspark import StorageLevel

from factorloom import train
from factorloom.experiments.long_runs import train_with_restarts, train_with_checkpoints
from factorloom.operators import factors
from factorloom.operators.hals import HalsRun, train_rank_one, training_matrix
from factorloom.operators.matrix import cells
from factorloom.operators.pruning import filter_k_core
from factorloom.plans import tiles
from factorloom.plans.skew import estimated_bytes
from factorloom.settings import BLOCK_VALUES, TILED_RATINGS, overridden
from factorloom.streaming.learning import _FitResult, _underprediction_by_user
from tests.support import dense
from tests.support.compare import collect_sorted_rows
from tests.support.dense import (
    collect_factor_matrices,
    create_factors_df,
    create_ratings_df,
)
from tests.support.traffic import measure_shuffle_write_bytes, measure_output_rows

USERS, ITEMS, ENTRIES = 400, 300, 12_000


@pytest.fixture(autouse=True)
def tiled(spark):
    with (
        overridden(spark, TILED_RATINGS.key, "1"),
        overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(scope="module")
def entries():
    """Return ratings with duplicate cells; user 0 and item 0 each appear in about 10% of rows."""
    rng = np.random.default_rng(0)
    ids = (
        rng.integers(1, n, ENTRIES) * (rng.random(ENTRIES) > 0.1)
        for n in (USERS, ITEMS)
    )
    return list(
        zip(*(side.tolist() for side in ids), rng.uniform(-0.5, 5, ENTRIES).tolist())
    )


def assert_close(actual_arrays, expected_arrays):
    for actual, expected in zip(actual_arrays, expected_arrays, strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-8, atol=1e-11)


@pytest.mark.parametrize("partitions", [1, 18])
def test_iteration_shuffles_each_vector_at_most_once_for_any_block_count(
    spark, entries, partitions
):
    ratings = create_ratings_df(spark, entries)
    matrix = dense.to_dense_matrix(entries)
    rank = 6
    initial_factors = collect_factor_matrices(
        factors.initialize(ratings, rank, seed=7), matrix
    )
    with training_matrix(ratings, ENTRIES, rank, partitions) as tiled_matrix:
        run = HalsRun(tiled_matrix, rank, sweeps=3, seed=7)
        run.advance()
        assert (
            measure_shuffle_write_bytes(spark, run.advance)
            < 1.3 * (USERS + ITEMS) * rank * 8
        )
        model = run.model()
    assert_close(
        collect_factor_matrices(model, matrix),
        dense.hals(matrix.values, *initial_factors, 2, sweeps=3),
    )


def test_training_handles_string_ids_empty_blocks_and_mismatched_initial_ids(spark):
    rows = [(1, "a", 2.0), (1, "b", 1.0), (2, "a", 1.0), (2, "a", 3.0), (3, "c", 1.0)]
    schema = "user int, item string, rating double"
    ratings = create_ratings_df(spark, [*rows, (None, "a", 1.0)], schema)
    users = create_factors_df(
        spark, [1, 2, *range(10, 30)], [[1.0, 0.5], *[[0.5, 1.0]] * 21]
    )
    items = spark.createDataFrame(
        [("a", [1.0, 2.0]), ("z", [1.0, 1.0])], ["id", "features"]
    )
    model = train(
        ratings, 2, 1, initial=factors.Factorization(users, items, 2), partitions=7
    ).model
    matrix = dense.to_dense_matrix(rows)
    initial_factors = np.array([[1, 0.5], [0.5, 1], [0, 0]]), np.array(
        [[1.0, 2], [0, 0], [0, 0]]
    )
    assert_close(
        collect_factor_matrices(model, matrix),
        dense.hals(matrix.values, *initial_factors, 1, sweeps=10),
    )


def test_tiles_recover_from_executor_state_loss_and_unpersist_on_exit(spark, entries):
    matrix = dense.to_dense_matrix(entries)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    existing_rdd_ids = set(get_persistent_rdds())
    with training_matrix(
        create_ratings_df(spark, entries), ENTRIES, 2, partitions=3
    ) as tiled_matrix:
        run = HalsRun(tiled_matrix, rank=2)
        initial_factors = collect_factor_matrices(run.model(), matrix)
        run.advance()
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in set(get_persistent_rdds()) - existing_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        run.advance()
        (users, items), explained = (
            collect_factor_matrices(run.model(), matrix),
            run.explained(),
        )
    assert set(get_persistent_rdds()) <= existing_rdd_ids
    assert_close(
        (users, items), dense.hals(matrix.values, *initial_factors, 2, sweeps=10)
    )
    squared_error = np.square(matrix.values - users @ items.T).sum()
    assert explained == pytest.approx(np.square(matrix.values).sum() - squared_error)


def test_k_core_filtering_with_tiling(spark):
    core_entries = [(user, item, 1.0) for user in (-1, 0) for item in (-1, 0)]
    ratings = create_ratings_df(spark, [*core_entries, (0, 1, 1.0), (1, 1, 1.0)])
    assert collect_sorted_rows(filter_k_core(ratings, min_cells=2)) == core_entries


def test_tiling_is_skipped_when_vector_read_amplification_is_high(spark):
    diagonal_df = spark.range(2000).selectExpr(
        "id AS user", "id AS item", "1D AS rating"
    )
    assert tiles.plan_tiles(diagonal_df, 2000, 2, partitions=4) == {
        "user": 4,
        "item": 4,
    }
    assert tiles.plan_tiles(diagonal_df, 2000, 2, partitions=40) is None


def test_tiling_is_skipped_when_hot_key_exceeds_block_limit(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_RATINGS", {"user": 2000, "item": 2000})
    uniform_df = spark.range(20_000).selectExpr(
        "id % 100 AS user", "id % 99 AS item", "1D AS rating"
    )
    assert tiles.plan_tiles(uniform_df, 20_000, 2, partitions=4) == {
        "user": 12,
        "item": 12,
    }
    assert (
        tiles.plan_tiles(uniform_df.replace(list(range(50)), 0, "item"), 20_000, 2, 4)
        is None
    )


def test_block_size_is_bounded_for_low_ranks_and_wide_aggregations(spark, entries):
    ratings = create_ratings_df(spark, entries)
    with training_matrix(ratings, 10**7, rank=1, partitions=1) as tiled_matrix:
        assert 10**7 / tiled_matrix.blocks["user"] <= 2**21
    with overridden(spark, BLOCK_VALUES.key, "10000"):
        assert USERS * 66 / tiles.plan_tiles(ratings, ENTRIES, 66, 1)["user"] < 5500


def test_tiled_rank_one_training_matches_leading_singular_pair(spark, entries):
    positive_entries = [entry for entry in entries if entry[2] > 0]
    matrix = dense.to_dense_matrix(positive_entries)
    users, items = collect_factor_matrices(
        train_rank_one(create_ratings_df(spark, positive_entries)).model, matrix
    )
    left, singular_values, right = np.linalg.svd(matrix.values)
    assert_close(users @ items.T, singular_values[0] * np.outer(left[:, 0], right[0]))


def test_underprediction_is_aggregated_without_shuffling_cells(spark, entries):
    matrix_cells = cells(create_ratings_df(spark, entries))
    matrix = dense.to_dense_matrix(entries)
    actual = []
    with training_matrix(matrix_cells, ENTRIES, 3, partitions=3) as tiled_matrix:
        run = HalsRun(tiled_matrix, rank=3)
        run.advance()
        fit = _FitResult(run.model(), run.explained(), run)
        shuffle_bytes = measure_shuffle_write_bytes(
            spark,
            lambda: actual.extend(
                collect_sorted_rows(_underprediction_by_user(fit, matrix_cells))
            ),
        )
    users, items = collect_factor_matrices(fit.model, matrix)
    expected = np.square(np.maximum(matrix.values - users @ items.T, 0)).sum(axis=1)
    assert dict(actual) == pytest.approx(dict(enumerate(expected)))
    assert shuffle_bytes < 4 * ENTRIES


@pytest.mark.parametrize("given_start", [False, True])
def test_iterations_and_model_extraction_do_not_shuffle(spark, entries, given_start):
    ratings = create_ratings_df(spark, entries)
    matrix = dense.to_dense_matrix(entries)
    rank = 6
    models = []
    initial_model = factors.initialize(ratings, rank, seed=7)
    with training_matrix(ratings, ENTRIES, rank, partitions=5) as tiled_matrix:
        run = HalsRun(
            tiled_matrix,
            rank,
            sweeps=3,
            seed=7,
            initial=initial_model if given_start else None,
        )
        run.advance()
        assert measure_shuffle_write_bytes(spark, lambda: run.advance(2)) == 0
        assert (
            measure_shuffle_write_bytes(spark, lambda: models.append(run.model())) == 0
        )
    expected = dense.hals(
        matrix.values, *collect_factor_matrices(initial_model, matrix), 3, sweeps=3
    )
    assert_close(collect_factor_matrices(models[0], matrix), expected)


def test_plan_size_estimate_stays_bounded_across_iterations(spark, entries):
    """Catalyst multiplies size estimates, so planning takes minutes if they grow without bound."""
    with training_matrix(
        create_ratings_df(spark, entries), ENTRIES, 2, partitions=2
    ) as tiled_matrix:
        run = HalsRun(tiled_matrix, rank=2)
        run.advance(2)
        assert estimated_bytes(run.state._vectors["user"]) < 2**64


def test_tiling_shuffles_ratings_once_without_extra_columns(spark):
    ids_df = spark.range(50_000, numPartitions=2)
    ratings = ids_df.selectExpr(
        "pmod(xxhash64(id), 5000) AS user",
        "pmod(hash(id), 20) AS item",
        "double(id % 5) AS rating",
    )
    baseline_bytes = measure_shuffle_write_bytes(
        spark, ratings.repartition(8, "user").toArrow
    )
    blocks = {"user": 8, "item": 2}
    storage_level = StorageLevel.MEMORY_AND_DISK
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: tiles.TiledMatrix(ratings, blocks, storage_level).close()
    )
    assert shuffle_bytes < 1.01 * baseline_bytes


@pytest.mark.parametrize("rank", [1, 2])
def test_block_size_is_bounded_for_low_ranks_without_tiling(spark, entries, rank):
    spark.conf.set(TILED_RATINGS.key, str(10**8))
    with training_matrix(
        create_ratings_df(spark, entries), 10**7, rank, partitions=1
    ) as block_matrix:
        assert 10**7 / block_matrix.blocks <= 2**21


def test_convergence_is_checked_without_shuffling_vectors(spark, entries):
    with training_matrix(
        create_ratings_df(spark, entries), ENTRIES, 6, partitions=2
    ) as tiled_matrix:
        run = HalsRun(tiled_matrix, rank=6)
        run.advance()
        for check in (run.gradient_norm, run.next_change):
            assert measure_shuffle_write_bytes(spark, check) < ITEMS


def test_checkpoints_encode_each_zero_weight_as_one_bit(spark, entries):
    with training_matrix(
        create_ratings_df(spark, entries), ENTRIES, 10, partitions=2
    ) as tiled_matrix:
        run = HalsRun(tiled_matrix, rank=10)
        run.advance(2)
        encoded_bytes = (
            run.state._vectors["user"].selectExpr("sum(length(vectors))").first()[0]
        )
        users, _ = collect_factor_matrices(run.model(), dense.to_dense_matrix(entries))
    assert (
        encoded_bytes
        < 8 * np.count_nonzero(users) + users.size / 8 + 20
        < 0.9 * users.nbytes
    )


def test_resumed_training_writes_each_checkpoint_once(spark, entries, tmp_path):
    ratings = create_ratings_df(spark, entries)
    matrix = dense.to_dense_matrix(entries)
    models = []

    def train_until(max_iter):
        models.append(
            train_with_checkpoints(ratings, str(tmp_path), 2, max_iter, partitions=2)
        )

    train_until(1)
    # Expect writes for two checkpoints and the final model.
    assert measure_output_rows(spark, lambda: train_until(3)) == 3 * (USERS + ITEMS)
    initial_factors = collect_factor_matrices(factors.initialize(ratings, 2), matrix)
    assert_close(
        collect_factor_matrices(models[1], matrix),
        dense.hals(matrix.values, *initial_factors, 3, sweeps=10),
    )


def test_restarts_write_each_model_once(spark, entries, tmp_path):
    ratings = create_ratings_df(spark, entries)
    matrix = dense.to_dense_matrix(entries)
    results = []

    def run_trials():
        results.append(
            train_with_restarts(ratings, str(tmp_path), trials=2, rank=2, max_iter=1)
        )

    # Expect writes for two trial models, one log row per trial, and the best model.
    assert measure_output_rows(spark, run_trials) == 3 * (USERS + ITEMS) + 2
    initial_factors = collect_factor_matrices(
        factors.initialize(ratings, 2, seed=results[0].trial), matrix
    )
    assert_close(
        collect_factor_matrices(results[0].model, matrix),
        dense.hals(matrix.values, *initial_factors, 1, sweeps=10),
    )
