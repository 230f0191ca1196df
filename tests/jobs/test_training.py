"""Validate the results of training jobs against dense NumPy references."""

import numpy as np
import pytest

from factorloom import to_ratings
from factorloom.operators.factors import initialize
from factorloom.queries import factors, streams, training
from factorloom.queries.inputs import read_distinct_plays
from factorloom.sources.models import ModelStore
from tests.support import dense
from tests.support.compare import run_sql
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

VALID_PANEL_ROW = """coalesce(score IS NOT NULL AND member_no = try_cast(member_no AS INTEGER)
                             AND title_no = try_cast(title_no AS INTEGER), false)"""
EVENTS = """SELECT user_id::VARCHAR, event_type, 1 FROM events
            WHERE user_id IS NOT NULL AND event_type IS NOT NULL"""


@pytest.mark.parametrize(
    ("job", "statement", "sides", "rank", "share"),
    [
        (training.nmf_train, RATINGS_SQL, ("user", "movie"), 10, 0.85),
        (training.nmf_string_ids, TERMS_SQL, ("story", "term"), 10, 0.85),
        (training.purchase_patterns, PURCHASES_SQL, ("customer", "part"), 10, 0.8),
        (training.activity_patterns, EVENTS, ("user", "event_type"), 3, 0.85),
        (streams.stream_online_nmf, RATINGS_SQL, ("user", "movie"), 10, 0.85),
    ],
    ids=["ratings", "terms", "purchases", "events", "stream"],
)
def test_factors_achieve_near_optimal_fit(
    spark, data_dir, job, statement, sides, rank, share
):
    matrix = matrix_of(data_dir, statement)
    users, items = extract_factor_matrices(job(spark, data_dir), matrix, sides)
    assert users.shape[1] == rank
    assert_good_fit(matrix, users, items, share)


def test_estimator_fits_valid_rows_and_quarantines_invalid_rows(
    spark, data_dir, tmp_path
):
    query = (
        "SELECT member_no::INTEGER, title_no::INTEGER, score::DOUBLE FROM panel_scores"
    )
    matrix = matrix_of(data_dir, f"{query} WHERE {VALID_PANEL_ROW}")
    result = training.estimator_fit(spark, data_dir, str(tmp_path))
    assert dict(result.dtypes)["id"] == "int"
    assert_good_fit(matrix, *extract_factor_matrices(result, matrix))
    invalid = run_sql(
        data_dir, f"SELECT entry_id FROM panel_scores WHERE NOT {VALID_PANEL_ROW}"
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).toArrow()
    assert sorted(quarantined["entry_id"].to_pylist()) == sorted(
        invalid["entry_id"].to_pylist()
    )


def test_play_count_predictions_match_dense_hals_for_known_ids(spark, small_dir):
    matrix = matrix_of(small_dir, PLAYS_SQL)
    plays = to_ratings(
        read_distinct_plays(spark, small_dir), "user_id", "movie_id", rating_col=""
    )
    initial_factors = dense.collect_factor_matrices(initialize(plays, 10), matrix)
    users, items = dense.hals(matrix.values, *initial_factors, iterations=10, sweeps=10)
    users = dict(zip(matrix.users, users))
    items = dict(zip(matrix.items, items))
    rows = training.predict_play_counts(spark, small_dir).collect()
    assert len(rows) == len(run_sql(small_dir, "FROM score_requests"))
    assert max(row.prediction or 0 for row in rows) > 0.1
    for row in rows:
        is_known = row.user_id in users and row.movie_id in items
        expected = users[row.user_id] @ items[row.movie_id] if is_known else None
        assert row.prediction == pytest.approx(expected, abs=1e-8)


def test_early_stopping_matches_dense_trace_and_publishes_final_model(
    spark, small_dir, tmp_path
):
    matrix = matrix_of(small_dir, RATINGS_SQL)
    users = read_factor_vectors(small_dir, "user_factors", matrix.users)
    items = read_factor_vectors(small_dir, "movie_factors", matrix.items)
    norms = []
    while len(norms) < 30 and not (norms and norms[-1] <= 0.1 * norms[0]):
        users, items = dense.hals(matrix.values, users, items, iterations=1, sweeps=10)
        norms.append(dense.item_projected_gradient_norm(matrix.values, users, items))

    trace = sorted(training.nmf_early_stop(spark, small_dir, str(tmp_path)).collect())
    assert [row.iteration for row in trace] == list(range(1, len(norms) + 1))
    assert [row.gradient_norm for row in trace] == pytest.approx(norms, rel=1e-8)
    assert [row.converged for row in trace] == [
        norm <= 0.1 * norms[0] for norm in norms
    ]
    published = dense.collect_factor_matrices(
        ModelStore(spark, tmp_path).load(), matrix
    )
    for actual, expected in zip(published, (users, items)):
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-10)


def test_rank_one_factors_match_leading_singular_vectors(spark, small_dir):
    matrix = matrix_of(small_dir, f"{RATINGS_SQL} WHERE rating > 0")
    u, singular_values, vt = np.linalg.svd(matrix.values, full_matrices=False)
    result = training.rank_one_factors(spark, small_dir).selectExpr(
        "*", "0 AS component"
    )
    users, items = extract_factor_matrices(result, matrix)
    scale = u[:, 0].sum()
    np.testing.assert_allclose(users[:, 0], u[:, 0] / scale, rtol=1e-9)
    np.testing.assert_allclose(
        items[:, 0], vt[0] * singular_values[0] * scale, rtol=1e-9
    )


def test_als_fits_observed_ratings_with_optimal_user_factors(spark, data_dir):
    entries = run_sql(data_dir, RATINGS_SQL)
    matrix = matrix_of(data_dir, RATINGS_SQL)
    users, items = extract_factor_matrices(
        training.als_nonnegative(spark, data_dir), matrix
    )
    row_idx = np.searchsorted(matrix.users, entries["user_id"].to_numpy())
    col_idx = np.searchsorted(matrix.items, entries["movie_id"].to_numpy())
    ratings = entries["rating"].to_numpy()
    residuals = ratings - np.sum(users[row_idx] * items[col_idx], axis=1)
    assert np.sqrt(np.mean(residuals**2)) < 0.65 * ratings.std()
    assert dense.als_user_optimality_gap(row_idx, col_idx, ratings, users, items) < 1e-3


def test_initial_factors_are_clipped_standard_normals(spark, data_dir):
    for factor in extract_factor_matrices(
        factors.init_factors(spark, data_dir), matrix_of(data_dir, RATINGS_SQL)
    ):
        for weights in (*factor.T, factor.ravel()):
            std_error = len(weights) ** -0.5
            assert abs(np.mean(weights == 0) - 0.5) < 3 * std_error
            assert abs(weights.mean() - (2 * np.pi) ** -0.5) < 3.5 * std_error
            assert abs(np.mean(weights**2) - 0.5) < 7 * std_error
        assert (
            np.abs(np.corrcoef(factor.T) - np.eye(10)).max() < 6 * len(factor) ** -0.5
        )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(("side", "other"), [("user", "movie"), ("movie", "user")])
def test_fold_in_factors_satisfy_kkt_conditions(spark, request, folder, side, other):
    folder = request.getfixturevalue(folder)
    values, ids, other_ids = matrix_of(folder, RATINGS_SQL)
    if side == "movie":
        values, ids, other_ids = values.T, other_ids, ids
    is_new = ~np.isin(ids, read_factor_vectors(folder, f"{side}_factors")[0])
    rows = getattr(factors, f"fold_in_new_{side}s")(spark, folder).toArrow().to_pandas()
    pivoted = rows.pivot(index=f"{side}_id", columns="component", values="weight")
    assert list(pivoted.index) == list(np.array(ids)[is_new])

    weights = pivoted.to_numpy()
    fixed_factors = read_factor_vectors(folder, f"{other}_factors")[1]
    products = values[is_new] @ read_factor_vectors(
        folder, f"{other}_factors", other_ids
    )
    gradient = weights @ (fixed_factors.T @ fixed_factors) - products
    assert (weights >= 0).all() and (gradient > -1e-9).all()
    assert np.abs(gradient[weights > 0]).max() < 1e-9
    assert not weights[:, ~fixed_factors.any(axis=0)].any()
