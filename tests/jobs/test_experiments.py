"""Validate experiment metrics against dense NumPy references and held-out ratings."""

import numpy as np
import pytest

from factorloom.queries import experiments
from factorloom.queries.shared_sql import USABLE_RATINGS_CTE
from tests.support.compare import run_sql
from tests.support.dense import max_explained_fraction
from tests.support.matrices import (
    PLAYS_SQL,
    PURCHASES_SQL,
    RATINGS_SQL,
    TERMS_SQL,
    assert_good_fit,
    matrix_of,
    extract_factor_matrices,
    read_factor_vectors,
)

TRAIN_RATINGS_SQL = f"{RATINGS_SQL} WHERE rated_at < TIMESTAMP '2025-06-01'"
HOLDOUT_RATINGS_SQL = f"{RATINGS_SQL} WHERE rated_at >= TIMESTAMP '2025-06-01'"


def mean_baseline_error(ratings):
    return np.linalg.norm(ratings - ratings.mean()) / np.linalg.norm(ratings)


def assert_explained_fraction(row, matrix, rank, min_ratio):
    optimum = max_explained_fraction(matrix.values, rank)
    assert min_ratio * optimum <= 1 - row.cell_error**2 <= optimum


def assert_three_restarts(rows, ratings):
    assert sorted(row.trial for row in rows) == [1, 2, 3]
    assert (
        len({row.seed for row in rows})
        == len({row.relative_error for row in rows})
        == 3
    )
    for row in rows:
        assert row.entries == len(ratings) and row.train_ms > 0
        assert row.rating_norm == pytest.approx(np.linalg.norm(ratings))


def test_hals_restarts(spark, data_dir):
    rows = experiments.hals_restarts(spark, data_dir).collect()
    assert_three_restarts(rows, run_sql(data_dir, RATINGS_SQL)[2].to_numpy())
    for row in rows:
        assert_explained_fraction(row, matrix_of(data_dir, RATINGS_SQL), 10, 0.85)


def test_als_restarts(spark, data_dir):
    rows = experiments.als_restarts(spark, data_dir).collect()
    ratings = run_sql(data_dir, RATINGS_SQL)[2].to_numpy()
    assert_three_restarts(rows, ratings)
    assert max(row.relative_error for row in rows) < 0.65 * mean_baseline_error(ratings)


def test_purchase_restarts(spark, small_dir):
    rows = experiments.purchase_restarts(spark, small_dir).collect()
    assert_three_restarts(rows, run_sql(small_dir, PURCHASES_SQL)[2].to_numpy())
    for row in rows:
        assert_explained_fraction(row, matrix_of(small_dir, PURCHASES_SQL), 10, 0.85)


def test_purchase_iteration_sweep_has_decreasing_loss(spark, small_dir):
    rows = experiments.purchase_iteration_sweep(spark, small_dir).toArrow().to_pandas()
    assert set(rows.algorithm) == {"HALS", "ALS"} and set(rows.model_rank) == {10}
    for _, curve in rows.sort_values("max_iter").groupby("algorithm"):
        assert (
            list(curve.max_iter) == [1, 2, 4, 8, 16]
            and (curve.loss.diff()[1:] < 0).all()
        )


def test_errors_are_independent_of_partition_count(spark, small_dir):
    rows = sorted(experiments.partition_scaling(spark, small_dir).collect())
    assert [row[:2] for row in rows] == [
        (name, n) for name in ("ALS", "HALS") for n in (4, 10, 20)
    ]
    for first, *others in (rows[:3], rows[3:]):
        assert all(row[-2:] == pytest.approx(first[-2:], rel=1e-8) for row in others)
    ratings = run_sql(small_dir, RATINGS_SQL)[2].to_numpy()
    assert rows[0].relative_error < 0.65 * mean_baseline_error(ratings)
    assert_explained_fraction(rows[-1], matrix_of(small_dir, RATINGS_SQL), 10, 0.85)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_singular_spectrum_matches_dense_svd(spark, request, folder):
    folder = request.getfixturevalue(folder)
    values = matrix_of(folder, RATINGS_SQL).values
    expected = np.append(np.linalg.svd(values, compute_uv=False), np.zeros(20))[:20]
    expected[expected < 1e-6 * expected[0]] = 0
    rows = experiments.singular_spectrum(spark, folder).toArrow().to_pandas()
    np.testing.assert_allclose(rows.singular_value, expected, rtol=1e-4)
    np.testing.assert_allclose(
        rows.explained_share, np.cumsum(expected**2) / np.sum(values**2), 1e-4
    )
    np.testing.assert_allclose(
        rows.error_floor**2, 1 - rows.explained_share, atol=1e-12
    )


def test_model_promotion_selects_model_with_more_hits(spark, small_dir):
    train, holdout = (
        run_sql(
            small_dir, query.replace("WHERE rated_at", "WHERE received_at")
        ).to_pandas()
        for query in (TRAIN_RATINGS_SQL, HOLDOUT_RATINGS_SQL)
    )
    seen, relevant = (
        split.groupby("user_id").movie_id.agg(set) for split in (train, holdout)
    )
    movies, vectors = read_factor_vectors(small_dir, "movie_factors")
    served_users = hits = 0
    for user, vector in zip(*read_factor_vectors(small_dir, "user_factors")):
        ranked = sorted(
            (-dot, movie) for dot, movie in zip(vectors @ vector, movies) if dot > 0
        )
        top_k = [movie for _, movie in ranked if movie not in seen.get(user, ())][:10]
        if user in relevant.index:
            served_users = served_users + bool(top_k)
            hits = hits + len(relevant[user].intersection(top_k))
    candidate, stored = sorted(experiments.model_promotion(spark, small_dir).collect())
    assert stored == (
        "stored",
        len(relevant),
        served_users,
        hits,
        hits >= candidate.hits,
    )
    assert candidate.hits > 0 and candidate.is_current != stored.is_current


def test_each_algorithm_has_lower_error_on_its_own_objective(spark, data_dir):
    als, hals = sorted(experiments.compare_hals_als(spark, data_dir).collect())
    counts = run_sql(data_dir, TERMS_SQL)[2].to_numpy()
    assert als.entries == hals.entries == len(counts)
    assert hals.cell_error < als.cell_error
    assert als.relative_error < min(hals.relative_error, mean_baseline_error(counts))
    assert_explained_fraction(hals, matrix_of(data_dir, TERMS_SQL), 10, 0.85)


def test_rank_selection(spark, data_dir):
    rows = sorted(experiments.rank_selection(spark, data_dir).collect())
    assert [row.model_rank for row in rows] == [2, 5, 10, 20]
    for row in rows:
        assert 0 < row.live_components <= row.model_rank
        assert_explained_fraction(
            row, matrix_of(data_dir, TERMS_SQL), row.model_rank, 0.8
        )


def test_sweep_selection(spark, small_dir):
    rows = sorted(experiments.sweep_selection(spark, small_dir).collect())
    assert [row.sweeps for row in rows] == [1, 3, 10]
    assert rows[-1].cell_error < rows[0].cell_error
    assert_explained_fraction(rows[-1], matrix_of(small_dir, RATINGS_SQL), 10, 0.85)


def test_best_restart_reports_error_of_returned_model(spark, data_dir):
    matrix = matrix_of(data_dir, PLAYS_SQL)
    result = experiments.best_restart_model(spark, data_dir)
    users, items = extract_factor_matrices(result, matrix)
    assert_good_fit(matrix, users, items)
    [(_, error)] = result.select("trial", "relative_error").distinct().collect()
    residuals = (matrix.values - users @ items.T)[matrix.values > 0]
    assert error == pytest.approx(
        np.linalg.norm(residuals) / np.linalg.norm(matrix.values)
    )


def test_als_outperforms_mean_baseline_on_holdout(spark, data_dir):
    train, holdout = (
        run_sql(data_dir, query).to_pandas()
        for query in (TRAIN_RATINGS_SQL, HOLDOUT_RATINGS_SQL)
    )
    rows = experiments.als_holdout_predictions(spark, data_dir).toArrow().to_pandas()
    assert sorted(rows[holdout.columns].itertuples(False)) == sorted(
        holdout.itertuples(False)
    )
    is_known = rows.user_id.isin(train.user_id) & rows.movie_id.isin(train.movie_id)
    assert (rows.prediction.notna() == is_known).all()
    scored = rows[is_known]
    error = np.linalg.norm(scored.rating - scored.prediction)
    assert error < 0.95 * np.linalg.norm(scored.rating - train.rating.mean())


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    train, holdout = (
        run_sql(data_dir, query).to_pandas()
        for query in (TRAIN_RATINGS_SQL, HOLDOUT_RATINGS_SQL)
    )
    seen, relevant = (
        split.groupby("user_id").movie_id.agg(set) for split in (train, holdout)
    )
    popularity = (
        train.groupby("movie_id").size().sort_values(ascending=False, kind="stable")
    )
    rows = (
        experiments.nmf_holdout_recommendations(spark, data_dir).toArrow().to_pandas()
    )
    assert set(rows.user_id) == set(seen.index) & set(relevant.index)
    baseline_hits = 0
    for user, top_k in rows.sort_values("place").groupby("user_id"):
        unseen = [movie for movie in popularity.index if movie not in seen[user]]
        assert list(top_k.place) == list(range(1, min(10, len(unseen)) + 1))
        assert (
            set(top_k.movie_id) <= set(unseen) and top_k.score.is_monotonic_decreasing
        )
        assert list(top_k.hit) == [movie in relevant[user] for movie in top_k.movie_id]
        baseline_hits += len(relevant[user].intersection(unseen[:10]))
    assert rows.hit.sum() > baseline_hits


def test_cross_validation_reports_fold_sizes_and_selects_best_penalty(spark, data_dir):
    rows = experiments.als_cross_validation(spark, data_dir).toArrow().to_pandas()
    folds_sql = f"WITH {USABLE_RATINGS_CTE} SELECT *, day(rated_at) % 3 AS fold FROM usable WHERE fold IS NOT NULL"
    ratings = run_sql(data_dir, folds_sql).to_pandas()
    assert len(rows) == 9
    for row in rows.itertuples():
        train = ratings[ratings.fold != row.fold]
        test = ratings[ratings.fold == row.fold]
        test = test[
            test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)
        ]
        assert (row.train_rows, row.scored_rows) == (len(train), len(test))
        baseline = np.sqrt(np.mean((test.rating - train.rating.mean()) ** 2))
        assert row.baseline_rmse == pytest.approx(baseline)
    mean_rmse = rows.groupby("penalty").rmse.mean()
    assert (rows.is_best == (rows.penalty == mean_rmse.idxmin())).all()
    assert mean_rmse.min() < rows.baseline_rmse.mean()
