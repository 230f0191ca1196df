"""Test HALS training against hand-computed values, dense NumPy and the single-step operators."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark import StorageLevel

from factorloom import Factorization, all_cells_error, reconstruction_error, train
from factorloom.operators import factors
from factorloom.operators.hals import HalsRun, train_rank_one, training_matrix
from factorloom.operators.matrix import cells
from factorloom.operators.metrics import gradient_norm
from factorloom.operators.pruning import filter_k_core
from factorloom.plans.blocks import AlternatingSolver, compute_num_blocks
from factorloom.plans.lineage import RollingCheckpoint
from factorloom.queries.inputs import purchases
from factorloom.settings import BLOCK_VALUES
from tests.support import dense
from tests.support.compare import collect_sorted_rows
from tests.support.dense import (
    collect_factor_matrices,
    create_factors_df,
    create_model,
    create_ratings_df,
    collect_vectors,
)

TOY_ENTRIES = [
    (0, 0, 2.0),
    (0, 1, 2.0),
    (0, 2, 2.0),
    (0, 3, 1.0),
    (1, 0, 1.0),
    (1, 2, 1.0),
    (1, 3, 1.0),
]


def assert_close(actual, expected, tolerance=1e-8):
    for actual_value, expected_value in zip(actual, expected, strict=True):
        np.testing.assert_allclose(
            actual_value, expected_value, rtol=tolerance, atol=1e-11
        )


def generate_skewed_entries(count=900):
    """Generate ratings where user 0 and item 0 each account for about a third of the rows.

    The (0, 0) cell has many duplicate entries.
    """
    rng = np.random.default_rng(0)
    users, items = (
        rng.integers(1, n, count) * (rng.random(count) > 1 / 3) for n in (90, 200)
    )
    return list(
        zip(users.tolist(), items.tolist(), rng.uniform(-0.5, 5, count).tolist())
    )


def test_single_steps_match_hand_computed_values(spark):
    ratings_df = create_ratings_df(spark, TOY_ENTRIES)
    initial_model = create_model(spark, [[1, 0.5], [0.5, 1]], np.ones((4, 2)))
    assert reconstruction_error(
        ratings_df, initial_model
    ).first().relative_error == pytest.approx(0.330718914)
    assert all_cells_error(
        ratings_df, initial_model
    ).first().cell_error == pytest.approx(0.5)
    assert factors.collect_gram(initial_model.users, 2).tolist() == [
        [1.25, 1],
        [1, 1.25],
    ]
    products = (
        factors.cross_product(ratings_df, initial_model.users, "item", 2)
        .orderBy("id")
        .collect()
    )
    assert [row.products for row in products] == [
        [2.5, 2],
        [2, 1],
        [2.5, 2],
        [1.5, 1.5],
    ]
    assert gradient_norm(ratings_df, initial_model, "item").first() == (
        4,
        pytest.approx(math.sqrt(3)),
    )
    updated_items = collect_vectors(
        factors.update(ratings_df, initial_model, "item", sweeps=1), range(4)
    )
    assert_close(updated_items, [[1.2, 0.64], [0.8, 0.16], [1.2, 0.64], [0.4, 0.88]])

    model = train(ratings_df, rank=2, max_iter=1, sweeps=1, initial=initial_model).model
    users = collect_vectors(model.users, range(2))
    assert_close(users, [[0.880778589, 0.253286906], [0.119221411, 0.746713094]])
    assert reconstruction_error(
        ratings_df, model
    ).first().relative_error == pytest.approx(0.177840768)
    assert all_cells_error(ratings_df, model).first().cell_error == pytest.approx(
        0.197264745
    )


def test_missing_cells_count_as_zeros(spark):
    ratings_df = create_ratings_df(spark, TOY_ENTRIES)
    model = train_rank_one(ratings_df).model
    users, items = collect_factor_matrices(model, dense.to_dense_matrix(TOY_ENTRIES))
    assert_close(users[:, 0], [0.707106781, 0.292893219])
    assert_close(items[:, 0], [2.914213562, 2.414213562, 2.914213562, 1.707106781])
    assert all_cells_error(ratings_df, model).first().cell_error == pytest.approx(
        0.963811282 / 4
    )


def test_purchases_error_matches_known_value_with_fixed_initialization(
    spark, small_dir
):
    def compute_initial_weight(side, key, component):
        digest = hashlib.md5(f"42:{side}:{key}:{component}".encode()).hexdigest()
        u, v = (
            (int(digest[offset : offset + 8], 16) + 0.5) / 2**32 for offset in (0, 8)
        )
        return max(0.0, math.sqrt(-2 * math.log(u)) * math.cos(2 * math.pi * v))

    ratings_df = cells(purchases(spark, small_dir))
    matrix = dense.to_dense_matrix(ratings_df.toArrow())
    factor_dfs = (
        create_factors_df(
            spark,
            ids,
            [[compute_initial_weight(side, key, j) for j in range(3)] for key in ids],
        )
        for side, ids in (("user", matrix.users), ("item", matrix.items))
    )
    model = train(
        ratings_df, rank=3, max_iter=2, sweeps=2, initial=Factorization(*factor_dfs, 3)
    ).model
    error = reconstruction_error(ratings_df, model, strict=True).first().relative_error
    assert error == pytest.approx(0.830457178, abs=1e-9)


@pytest.mark.parametrize(
    ("partitions", "reverse"), [(1, False), (5, True), (17, False)]
)
def test_matches_dense_reference_for_any_partitioning(spark, partitions, reverse):
    entries = generate_skewed_entries()
    ratings_df = create_ratings_df(spark, entries[:: -1 if reverse else 1])
    matrix = dense.to_dense_matrix(entries)
    initial_factors = collect_factor_matrices(
        factors.initialize(create_ratings_df(spark, entries), 4, seed=7), matrix
    )
    model = train(
        ratings_df, rank=4, max_iter=6, sweeps=3, seed=7, partitions=partitions
    ).model
    assert_close(
        collect_factor_matrices(model, matrix),
        dense.hals(matrix.values, *initial_factors, 6, sweeps=3),
    )


@pytest.mark.parametrize("partitions", [4, 17])
def test_hot_user_is_distributed_across_item_blocks(spark, large_scale, partitions):
    entries = [
        (user, f"item {item}", rating)
        for user, item, rating in generate_skewed_entries()
    ]
    ratings_df = create_ratings_df(
        spark, entries, "user int, item string, rating double"
    )
    matrix = dense.to_dense_matrix(entries)
    with training_matrix(
        ratings_df, len(entries), rank=3, partitions=partitions
    ) as block_matrix:
        run = HalsRun(block_matrix, rank=3, sweeps=2)
        initial_factors = collect_factor_matrices(run.model(), matrix)
        run.advance(2)
        trained_factors = collect_factor_matrices(run.model(), matrix)
        cell_counts_df = block_matrix.linked["item"].selectExpr("len(layout.rows) / 4")
        cells_per_block = [count for (count,) in cell_counts_df.collect()]
    assert_close(
        trained_factors, dense.hals(matrix.values, *initial_factors, 2, sweeps=2)
    )
    assert sum(cells_per_block) == np.count_nonzero(matrix.values[0])
    assert max(cells_per_block) < sum(cells_per_block) / 2


def test_training_recovers_from_executor_state_loss_and_unpersists_rdds(spark):
    entries = generate_skewed_entries()
    matrix = dense.to_dense_matrix(entries)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    with training_matrix(
        create_ratings_df(spark, entries), len(entries), rank=2
    ) as block_matrix:
        run = HalsRun(block_matrix, rank=2)
        initial_factors = collect_factor_matrices(run.model(), matrix)
        run.advance()
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in set(get_persistent_rdds()) - initial_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        run.advance()
        model = run.model()
    assert set(get_persistent_rdds()) <= initial_rdd_ids
    assert_close(
        collect_factor_matrices(model, matrix),
        dense.hals(matrix.values, *initial_factors, 2, sweeps=10),
    )


def test_half_step_uses_one_shuffle_and_plan_does_not_grow(spark, monkeypatch):
    operator_counts = []
    original_take = RollingCheckpoint.take

    def spy_take(checkpoint, df):
        operator_counts.append(count_operators(df._jdf.queryExecution().executedPlan()))
        return original_take(checkpoint, df)

    def count_operators(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        return sum(map(count_operators, children), Counter([plan.nodeName()]))

    with training_matrix(
        create_ratings_df(spark, TOY_ENTRIES), len(TOY_ENTRIES), rank=2
    ) as block_matrix:
        run = HalsRun(block_matrix, rank=2)
        run.advance()
        monkeypatch.setattr(RollingCheckpoint, "take", spy_take)
        run.advance()
        run.advance()
    assert operator_counts[0] == operator_counts[1]
    assert (
        operator_counts[0]["Exchange"] == operator_counts[0]["InMemoryTableScan"] == 2
    )
    assert not operator_counts[0]["BroadcastExchange"]


def test_zero_iterations_returns_initial_factors_and_counts_invalid_rows(spark):
    invalid_rows = [
        (None, 1, 1.0),
        (5, None, 1.0),
        (5, 1, None),
        (5, 1, math.nan),
        (5, 9, math.inf),
    ]
    result = train(
        create_ratings_df(spark, TOY_ENTRIES + invalid_rows), 3, max_iter=0, seed=42
    )
    matrix = dense.to_dense_matrix(TOY_ENTRIES)
    assert result.rows == (7, 5)
    narrow_ids_df = create_ratings_df(
        spark, TOY_ENTRIES, "user int, item short, rating double"
    )
    initial_factors = collect_factor_matrices(
        factors.initialize(narrow_ids_df, 3, seed=42), matrix
    )
    assert_close(collect_factor_matrices(result.model, matrix), initial_factors)
    assert not np.allclose(
        initial_factors[1],
        collect_factor_matrices(factors.initialize(narrow_ids_df, 3, seed=43), matrix)[
            1
        ],
    )


@pytest.mark.parametrize(
    "entries",
    [
        pytest.param(
            [(user, item, 0.0) for user, item, _ in TOY_ENTRIES], id="all zero"
        ),
        pytest.param([(0, 0, -1.0), (1, 1, -2.0)], id="all negative"),
        pytest.param([(0, 0, 1.0), (0, 0, 2.0)], id="one repeated cell"),
        pytest.param(TOY_ENTRIES[:4], id="one user"),
    ],
)
def test_fits_degenerate_matrices_when_rank_exceeds_dimensions(spark, entries):
    matrix = dense.to_dense_matrix(entries)
    users, items = collect_factor_matrices(
        train(create_ratings_df(spark, entries), 6, max_iter=2).model, matrix
    )
    assert (users >= 0).all() and (items >= 0).all()
    assert_close(users @ items.T, np.maximum(matrix.values, 0))


def test_component_with_zero_user_weights_is_normalized_over_items(spark):
    entries = [(0, 0, 1.0), (0, 1, -3.0), (1, 0, 2.0), (1, 2, -6.0)]
    initial_model = create_model(spark, [[1, 0], [1, 0]], [[1, 0], [0, 5], [0, 15]])
    model = train(
        create_ratings_df(spark, entries), 2, max_iter=1, initial=initial_model
    ).model
    users, items = collect_factor_matrices(model, dense.to_dense_matrix(entries))
    assert not users[:, 1].any()
    assert_close(items[:, 1], [0, 0.25, 0.75])


@pytest.mark.parametrize(
    "bad",
    [
        {"rank": 0},
        {"sweeps": 0},
        {"partitions": 0},
        {"max_iter": -1},
        {"ridge": -0.1},
        {"tol": math.nan},
        {"storage_level": StorageLevel.NONE},
        {"storage_level": "IN_THE_CLOUDS"},
    ],
    ids=lambda params: next(iter(params)),
)
def test_rejects_invalid_params(spark, bad):
    with pytest.raises(ValueError):
        train(create_ratings_df(spark, TOY_ENTRIES), **bad)


@pytest.mark.parametrize("entries", [[], [(1, 1, math.nan), (None, 1, 1.0)]])
def test_rejects_input_without_valid_rows(spark, entries):
    with pytest.raises(ValueError, match="no usable ratings"):
        train(create_ratings_df(spark, entries))


@pytest.mark.parametrize("entries", [10**8, 10**10, 4 * 10**12])
def test_block_size_respects_configured_limit_at_any_scale(spark, entries):
    num_blocks = compute_num_blocks(spark, entries, rank=10, partitions=4)
    assert 0.9 < entries * 10 / num_blocks / BLOCK_VALUES.default <= 1


@pytest.mark.parametrize("blocks", [20, 60])
def test_gram_rows_grow_linearly_with_block_count(spark, monkeypatch, blocks):
    message_dfs = []
    original_delivered = AlternatingSolver._delivered

    def spy_delivered(solver, side, messages_df):
        message_dfs.extend([messages_df, original_delivered(solver, side, messages_df)])
        return message_dfs[-1]

    monkeypatch.setattr(AlternatingSolver, "_delivered", spy_delivered)
    ratings_df = spark.range(2000).selectExpr(
        "id AS user", "id AS item", "1D AS rating"
    )
    with training_matrix(ratings_df, 2000, rank=2, partitions=blocks) as block_matrix:
        HalsRun(block_matrix, rank=2)
        row_counts = [
            messages_df.filter("kind IN ('shares', 'moments')").count()
            for messages_df in message_dfs
        ]
    assert row_counts == [3 * blocks, 3 * blocks]


def test_k_core_filter_fully_prunes_long_chain(spark):
    core_entries = [(user, item, 1.0) for user in (-1, 0) for item in (-1, 0)]
    chain_entries = [
        (step + offset, step + 1, 1.0) for step in range(8) for offset in (0, 1)
    ]
    assert (
        collect_sorted_rows(
            filter_k_core(
                create_ratings_df(spark, core_entries + chain_entries), min_cells=2
            )
        )
        == core_entries
    )
    assert filter_k_core(create_ratings_df(spark, []), min_cells=2).isEmpty()
