"""Check that approximate jobs stay within their error bounds of the brute-force result."""

import numpy as np
import pytest

from factorloom.queries import evaluation, preparation, recommendations
from factorloom.queries.shared_sql import SCORED_RATINGS_CTE, USABLE_RATINGS_CTE
from tests.support.compare import run_sql
from tests.support.matrices import read_factor_vectors


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_matrix_shape_is_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""WITH {USABLE_RATINGS_CTE}
            SELECT month_start, count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
                   count(DISTINCT (user_id, movie_id))
            FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start FROM usable)
            JOIN usable ON date_trunc('month', received_at) <= month_start
            GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    estimates = sorted(preparation.approx_matrix_shape(spark, folder).collect())
    for actual, expected in zip(estimates, exact, strict=True):
        expected = tuple(expected.values())
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_residual_quantiles_are_within_rank_error_bound(spark, folder):
    errors = run_sql(
        folder, f"WITH {SCORED_RATINGS_CTE} SELECT abs(residual) FROM scored"
    )[0].to_numpy()
    rows = sorted(evaluation.approx_residual_quantiles(spark, folder).collect())
    assert [row.pct for row in rows] == [25, 50, 75, 90, 99]
    for row in rows:
        assert row.scored_rows == len(errors)
        assert 100 * np.mean(errors <= row.abs_error + 1e-9) >= row.pct - 0.1
        assert 100 * np.mean(errors < row.abs_error - 1e-9) <= row.pct + 0.1


def test_sampled_error_is_close_to_exact_error(spark, folder):
    query = "SELECT count(*), sqrt(sum(residual ** 2) / sum(rating ** 2)) FROM scored"
    row_count, error = (
        run_sql(folder, f"WITH {SCORED_RATINGS_CTE} {query}").to_pylist()[0].values()
    )
    sample = evaluation.sampled_relative_error(spark, folder).first()
    assert abs(sample.sample_rows - row_count / 10) <= 2 * row_count**0.5
    assert sample.relative_error == pytest.approx(
        error, rel=3 / sample.sample_rows**0.5
    )


def test_approx_recommendations_have_high_recall(spark, folder):
    users, user_factors = read_factor_vectors(folder, "user_factors")
    movies, movie_factors = read_factor_vectors(folder, "movie_factors")
    scores = user_factors @ movie_factors.T
    rated = run_sql(
        folder,
        """SELECT user_id, movie_id FROM ratings WHERE user_id IN (SELECT id FROM user_factors)
           AND movie_id IN (SELECT id FROM movie_factors)""",
    )
    scores[np.searchsorted(users, rated[0]), np.searchsorted(movies, rated[1])] = 0
    scores[scores <= 0] = -np.inf
    result = recommendations.approx_recommend_movies(spark, folder)
    assert fraction_of_correct_rows(result, users, movies, scores, count=10) >= 0.9


def test_approx_nearest_neighbours_have_high_recall(spark, folder):
    users, vectors = read_factor_vectors(folder, "user_factors")
    users = users[vectors.any(axis=1)]
    vectors = vectors[vectors.any(axis=1)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    result = recommendations.approx_similar_users(spark, folder)
    assert fraction_of_correct_rows(result, users, users, similarities, count=5) >= 0.8


def fraction_of_correct_rows(result, query_ids, candidate_ids, scores, count):
    """Return the fraction of rows that are in the exact top ``count`` for their query.

    Also assert that each list is complete, sorted, free of duplicates and correctly scored.
    A score of ``-inf`` marks an ineligible candidate.
    """
    rows = result.toDF("owner", "place", "partner", "score").toArrow().to_pandas()
    rows = rows.sort_values(["owner", "place"])
    row_idx = np.searchsorted(query_ids, rows.owner)
    col_idx = np.searchsorted(candidate_ids, rows.partner)
    expected_lengths = np.minimum(np.isfinite(scores).sum(axis=1), count)
    assert (np.bincount(row_idx, minlength=len(query_ids)) == expected_lengths).all()
    assert (rows.groupby("owner").cumcount() + 1 == rows.place).all()
    assert not rows.duplicated(["owner", "partner"]).any()
    assert not (rows.groupby("owner").score.diff() > 0).any()
    np.testing.assert_allclose(rows.score, scores[row_idx, col_idx], atol=1e-9)
    kth_best_scores = np.partition(scores, -count, axis=1)[:, -count]
    return np.mean(scores[row_idx, col_idx] >= kth_best_scores[row_idx] - 1e-9)
