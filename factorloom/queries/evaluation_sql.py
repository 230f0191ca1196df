"""DuckDB SQL equivalents of the jobs in :mod:`factorloom.queries.evaluation`."""

from factorloom.queries.shared_sql import (
    SCORED_RATINGS_CTE,
    STORED_FACTORS_CTE,
    ACTIVE_FACTORS_CTE,
    USABLE_RATINGS_CTE,
    dot,
)

_PREDICTION = dot("u.features", "m.features")
_RELATIVE_ERROR = "sqrt(sum(residual * residual) / nullif(sum(rating * rating), 0))"

PREDICT_PAIRS = f"""
WITH {STORED_FACTORS_CTE}
SELECT request_id, user_id, movie_id, {_PREDICTION} AS prediction
FROM score_requests LEFT JOIN users u USING (user_id) LEFT JOIN movies m USING (movie_id)
"""

PREDICT_RATINGS = f"WITH {SCORED_RATINGS_CTE} SELECT user_id, movie_id, rating, prediction FROM predicted"

EXPLAIN_PREDICTIONS = f"""
WITH {USABLE_RATINGS_CTE}, {STORED_FACTORS_CTE},
answered AS (
    SELECT request_id, user_id, movie_id, {_PREDICTION} AS prediction,
           list_transform(u.features, lambda w, j: w * m.features[j]) AS parts,
           list_position(parts, list_max(parts)) AS position
    FROM score_requests JOIN users u USING (user_id) JOIN movies m USING (movie_id)),
reasons AS (
    SELECT request_id,
           first(r.movie_id ORDER BY rating * features[position] DESC, r.movie_id) AS movie_id
    FROM answered a JOIN usable r ON r.user_id = a.user_id AND r.movie_id != a.movie_id
    JOIN movies m ON m.movie_id = r.movie_id
    WHERE rating * features[position] > 0 GROUP BY request_id)
SELECT request_id, prediction, position - 1 AS component, list_max(parts) / prediction AS share,
       reasons.movie_id AS because_movie_id
FROM answered LEFT JOIN reasons USING (request_id) WHERE prediction > 0
"""

RECONSTRUCTION_ERROR = f"""
WITH {SCORED_RATINGS_CTE}
SELECT count(*) AS scored_rows, (SELECT count(*) FROM usable) - count(*) AS unscored_rows,
       sqrt(coalesce(sum(residual * residual), 0)) AS residual_norm,
       sqrt(coalesce(sum(rating * rating), 0)) AS rating_norm,
       {_RELATIVE_ERROR} AS relative_error
FROM scored
"""

RESIDUAL_NORM = f"SELECT residual_norm, unscored_rows FROM ({RECONSTRUCTION_ERROR})"

MONTHLY_RELATIVE_ERROR = f"""
WITH {SCORED_RATINGS_CTE}
SELECT date_trunc('month', received_at)::DATE AS month_start, count(*) AS scored_rows,
       {_RELATIVE_ERROR} AS relative_error
FROM scored GROUP BY ALL
"""

ALL_CELLS_ERROR = f"""
WITH {USABLE_RATINGS_CTE}, {ACTIVE_FACTORS_CTE},
every_cell AS (
    SELECT cell, {_PREDICTION} AS prediction
    FROM user_0 u CROSS JOIN movie_0 m
    LEFT JOIN (SELECT user_id, movie_id, sum(rating) AS cell FROM usable GROUP BY ALL)
        USING (user_id, movie_id))
SELECT coalesce(sum((cell - prediction) ** 2), 0) AS stored_loss,
       coalesce(sum(prediction ** 2) FILTER (cell IS NULL), 0) AS missing_loss,
       sqrt((stored_loss + missing_loss) / nullif(sum(cell ** 2), 0)) AS cell_error
FROM every_cell
"""

ERROR_BY_MOVIE = f"""
WITH {SCORED_RATINGS_CTE}
SELECT movie_id, count(*) AS scored_rows, avg(residual) AS mean_residual,
       sqrt(avg(residual * residual)) AS rmse, {_RELATIVE_ERROR} AS relative_error,
       sum(residual * residual) / nullif(sum(sum(residual * residual)) OVER (), 0) AS error_share
FROM scored GROUP BY movie_id
"""

WORST_FIT_USERS = f"""
WITH {SCORED_RATINGS_CTE}
SELECT (row_number() OVER (ORDER BY sum(residual * residual) DESC, user_id))::INTEGER AS place,
       user_id, count(*) AS scored_rows, sum(residual * residual) AS squared_error,
       first(movie_id ORDER BY abs(residual) DESC, movie_id, residual) AS worst_movie_id,
       first(residual ORDER BY abs(residual) DESC, movie_id, residual) AS worst_residual
FROM scored GROUP BY user_id QUALIFY place <= 100
"""

MODEL_COVERAGE = f"""
WITH {USABLE_RATINGS_CTE}, {STORED_FACTORS_CTE},
counted AS (
    SELECT received_at::DATE AS received_day,
           CASE WHEN u.features IS NULL AND m.features IS NULL THEN 'both_new'
                WHEN u.features IS NULL THEN 'new_user'
                WHEN m.features IS NULL THEN 'new_movie'
                ELSE 'known' END AS status,
           count(*) AS entries, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
    FROM usable LEFT JOIN users u USING (user_id) LEFT JOIN movies m USING (movie_id) GROUP BY ALL)
SELECT *, entries / sum(entries) OVER (PARTITION BY received_day) AS share FROM counted
"""
