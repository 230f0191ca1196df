"""DuckDB queries for the final results of the jobs in :mod:`factorloom.queries.streams`."""

from factorloom.queries.shared_sql import (
    COMPONENTS,
    PARSED_LINES_CTE,
    SCORED_RATINGS_CTE,
    STORED_FACTORS_CTE,
    USABLE_RATINGS_CTE,
    ZEROS,
    denoise_sql,
    dot,
    gram,
    ten_sweeps_sql,
    vector_sum,
)

STREAM_CONVERT_RATINGS = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, user_id, movie_id, rating FROM parsed WHERE line_no != 1 AND accepted
"""

STREAM_PLAY_COUNTS = """
SELECT user_id, movie_id, count(DISTINCT play_id) AS plays, max(played_at)::DATE AS last_day
FROM plays WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
"""

STREAM_PREDICT = f"""
WITH {STORED_FACTORS_CTE}
SELECT request_id,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'invalid'
            WHEN u.features IS NULL THEN 'unknown_user'
            WHEN m.features IS NULL THEN 'unknown_movie'
            ELSE 'scored' END AS status,
       {dot("u.features", "m.features")} AS prediction
FROM score_requests LEFT JOIN users u USING (user_id) LEFT JOIN movies m USING (movie_id)
"""

STREAM_ERROR_MONITOR = f"""
WITH {SCORED_RATINGS_CTE},
sorted AS (
    SELECT *, CASE WHEN received_at > rated_at + INTERVAL 24 HOURS THEN 'late'
                   WHEN residual IS NULL THEN 'unscored'
                   ELSE 'scored' END AS kind
    FROM predicted WHERE rated_at IS NOT NULL)
SELECT rated_at::DATE AS rated_day, count(*) FILTER (kind = 'late') AS late_rows,
       count(*) FILTER (kind = 'scored') AS scored_rows,
       count(*) FILTER (kind = 'unscored') AS unscored_rows,
       sqrt(sum(residual * residual) FILTER (kind = 'scored')
            / nullif(sum(rating * rating) FILTER (kind = 'scored'), 0)) AS relative_error
FROM sorted GROUP BY ALL
"""

STREAM_USER_FACTORS = f"""
WITH {USABLE_RATINGS_CTE}, {STORED_FACTORS_CTE},
sums AS (
    SELECT user_id, count(*) AS entries, {vector_sum("features", "rating")} AS products,
           {gram("movies")} AS gram
    FROM usable JOIN movies USING (movie_id) GROUP BY user_id),
updated AS MATERIALIZED (
    SELECT user_id, entries, {ten_sweeps_sql(ZEROS, "products", "gram")} AS weights FROM sums)
SELECT user_id, component, entries, {denoise_sql("weights[component + 1]")} AS weight
FROM updated, {COMPONENTS}
"""
