"""Tests for the metrics and failure recovery of sweeps, restarts and long training runs."""

from unittest.mock import Mock

import numpy as np
import pytest
from factorloom.cli import main
from factorloom.experiments.long_runs import train_with_checkpoints
from factorloom.experiments.promotion import ModelRegistry, promote_if_better
from factorloom.operators.factors import initialize
from factorloom.operators.hals import HalsRun
from factorloom.sources.committed import AppendTable
from factorloom.sources.models import ModelStore
from factorloom.sources.result_logs import parse_results
from tests.support import dense
from tests.support.compare import collect_sorted_rows
from tests.support.dense import collect_factor_matrices, create_model, create_ratings_df

ENTRIES = [(n % 9, n * n % 11 % 6, 1.0 + n % 5) for n in range(60)]
MATRIX = dense.to_dense_matrix(ENTRIES)
ROW_INDICES = np.searchsorted(MATRIX.users, [user for user, _, _ in ENTRIES])
COL_INDICES = np.searchsorted(MATRIX.items, [item for _, item, _ in ENTRIES])
VALUES = np.array([rating for _, _, rating in ENTRIES])


@pytest.fixture
def csv_file(tmp_path):
    """Write a CSV with a header, the entries and one synthetic malformed line; return its path."""
    lines = ["u,m,r", *(",".join(map(str, entry)) for entry in ENTRIES), "1,2,oops"]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    return str(tmp_path / "ratings.csv")


def fit_dense_model(spark, seed, iterations, sweeps):
    initial_factors = collect_factor_matrices(
        initialize(create_ratings_df(spark, ENTRIES), 2, seed), MATRIX
    )
    return dense.hals(MATRIX.values, *initial_factors, iterations, sweeps)


def assert_errors(row, users, items):
    predicted = users @ items.T
    relative_error = np.linalg.norm(
        VALUES - predicted[ROW_INDICES, COL_INDICES]
    ) / np.linalg.norm(VALUES)
    cell_error = np.linalg.norm(MATRIX.values - predicted) / np.linalg.norm(
        MATRIX.values
    )
    assert (row.relative_error, row.cell_error) == pytest.approx(
        (relative_error, cell_error), rel=1e-5
    )


def test_training_resumes_from_last_committed_checkpoint(spark, tmp_path, monkeypatch):
    ratings_df = create_ratings_df(spark, ENTRIES)
    checkpoint_store = ModelStore(spark, tmp_path / "progress")
    train_with_checkpoints(ratings_df, str(tmp_path), rank=2, max_iter=2)
    with pytest.raises(KeyboardInterrupt), checkpoint_store.commit(
        "iteration-3"
    ) as partial_commit:
        spark.range(1).write.parquet(f"{partial_commit.folder}/userFactors")
        raise KeyboardInterrupt

    iteration_counts = []
    original_advance = HalsRun.advance
    monkeypatch.setattr(
        HalsRun,
        "advance",
        lambda run, n: (iteration_counts.append(n), original_advance(run, n)),
    )
    train_with_checkpoints(ratings_df, str(tmp_path), rank=2, max_iter=3)
    assert iteration_counts == [1]
    assert [commit.name for commit in checkpoint_store.commits()] == [
        f"iteration-{n}" for n in (1, 2, 3)
    ]
    final_factors = collect_factor_matrices(
        ModelStore(spark, tmp_path / "final").load(), MATRIX
    )
    for actual, expected in zip(
        final_factors, fit_dense_model(spark, seed=0, iterations=3, sweeps=10)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_promotion_requires_better_model_and_is_atomic(spark, tmp_path, monkeypatch):
    old_model, better_model = (
        create_model(spark, [[1]], items)
        for items in ([[3], [2], [1]], [[3], [1], [2]])
    )
    split_dfs = [
        create_ratings_df(spark, rows)
        for rows in ([(0, 0, 5.0)], [(0, 2, 4.0), (7, 1, 4.0)] * 2)
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    registry.add("old", old_model)
    tie_report_df = promote_if_better(registry, "same", old_model, *split_dfs, count=1)
    assert collect_sorted_rows(tie_report_df) == [
        ("old", 2, 1, 0, True),
        ("same", 2, 1, 0, False),
    ]

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(registry, "make_current", Mock(side_effect=KeyboardInterrupt))
        promote_if_better(registry, "better", better_model, *split_dfs, count=1)
    assert collect_sorted_rows(registry.load().items) == collect_sorted_rows(
        old_model.items
    )
    promotion_report_df = promote_if_better(
        registry, "better", better_model, *split_dfs, count=1
    )
    assert collect_sorted_rows(promotion_report_df) == [
        ("better", 2, 1, 1, True),
        ("old", 2, 1, 0, False),
    ]
    assert collect_sorted_rows(registry.load().items) == collect_sorted_rows(
        better_model.items
    )
    assert collect_sorted_rows(registry.load("old").items) == collect_sorted_rows(
        old_model.items
    )


def test_cli_end_to_end_from_csv_to_recommendations(
    spark, csv_file, odd_dir, tmp_path, capsys
):
    parquet_path, log_path, export_path, model_path, recommendations_path = (
        str(tmp_path / name)
        for name in ("copy.parquet", "log", "lines", "model", "lists")
    )
    main(["convert", csv_file, parquet_path, "2", "--header"])
    main(["sweep", parquet_path, "HALS", "2", "2", "1", "2", "1", "1"])
    assert "relative_error" in capsys.readouterr().out
    main(
        ["sweep", parquet_path, "ALS", "2", "2", "1", "3", "1", "1", "--log", log_path]
    )
    assert not capsys.readouterr().out

    main(["export-log", log_path, export_path])
    exported_df = parse_results(spark.read.text(export_path).toDF("line"))
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        AppendTable(spark, log_path).read().select(exported_df.columns)
    )
    main(["restarts", parquet_path, "HALS", "2", "2", "1", "2"])
    assert capsys.readouterr().out.count("|HALS") == 2

    main(["train", parquet_path, model_path, "--rank", "2", "--max-iter", "1"])
    main(["recommend", parquet_path, model_path, recommendations_path, "--count", "1"])
    recommendations = collect_sorted_rows(
        spark.read.parquet(recommendations_path).select("user", "item")
    )
    assert recommendations and not set(recommendations) & {
        entry[:2] for entry in ENTRIES
    }
    main(["job", "matrix_shape", odd_dir])
    assert "max_movie_entries" in capsys.readouterr().out
