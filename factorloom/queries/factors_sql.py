"""DuckDB SQL equivalents of the jobs in :mod:`factorloom.queries.factors`."""

from factorloom.queries.shared_sql import (
    COMPONENTS,
    STORED_FACTORS_CTE,
    ACTIVE_FACTORS_CTE,
    USABLE_RATINGS_CTE,
    ZEROS,
    denoise_sql,
    gram,
    ten_sweeps_sql,
    vector_sum,
)


def _problem(side: str, fixed_side: str) -> str:
    """Build a subquery of each id's ``features`` and ``products`` and the fixed side's ``gram``."""
    return f"""(
    SELECT {side}_id AS id, features, products, {gram(f"{fixed_side}_0")} AS gram
    FROM {side}_0 JOIN (
        SELECT {side}_id, {vector_sum("features", "rating")} AS products
        FROM usable JOIN {fixed_side}_0 USING ({fixed_side}_id) GROUP BY ALL) USING ({side}_id))"""


_SUBPROBLEMS_CTE = f"""{USABLE_RATINGS_CTE}, {ACTIVE_FACTORS_CTE},
problems AS (SELECT 'user' AS side, * FROM {_problem("user", "movie")}
             UNION ALL SELECT 'movie', * FROM {_problem("movie", "user")})"""

_ALL_FACTORS_CTE = f"""{STORED_FACTORS_CTE},
vectors AS (SELECT 'user' AS side, user_id AS id, features FROM users
            UNION ALL SELECT 'movie', * FROM movies)"""

GRAM_MATRIX = f"""
WITH {_ALL_FACTORS_CTE}
SELECT side, a.component AS row_no, b.component AS col_no,
       coalesce(sum(features[a.component + 1] * features[b.component + 1]), 0) AS total
FROM (VALUES ('user'), ('movie')) sides(side) LEFT JOIN vectors USING (side),
     {COMPONENTS} a, {COMPONENTS} b
GROUP BY ALL
"""

CROSS_PRODUCT = f"""
WITH {_SUBPROBLEMS_CTE}
SELECT side, id, component, products[component + 1] AS total FROM problems, {COMPONENTS}
"""

UPDATE_FACTORS = f"""
WITH {_SUBPROBLEMS_CTE},
updated AS MATERIALIZED (
    SELECT id, {ten_sweeps_sql("features", "products", "gram")} AS swept
    FROM problems WHERE side = 'movie')
SELECT id AS movie_id, component, {denoise_sql("swept[component + 1]")} AS weight
FROM updated, {COMPONENTS}
"""

NORMALIZE_FACTORS = f"""
WITH {_ALL_FACTORS_CTE},
scales AS (
    SELECT component, coalesce(nullif(
        (SELECT sum(features[component + 1]) FROM users), 0), 1) AS scale
    FROM {COMPONENTS})
SELECT side, id, component,
       CASE side WHEN 'user' THEN features[component + 1] / scale
                 ELSE features[component + 1] * scale END AS weight
FROM vectors, scales
"""

PROJECTED_GRADIENT_NORM = f"""
WITH {_SUBPROBLEMS_CTE},
entries AS (
    SELECT side, id, features[component + 1] AS weight,
           list_dot_product(features, gram[component + 1]) - products[component + 1] AS gradient
    FROM problems, {COMPONENTS})
SELECT side, count(DISTINCT id) AS ids,
       sqrt(coalesce(sum(gradient * gradient) FILTER (gradient < 0 OR weight > 0), 0))
           AS gradient_norm
FROM (VALUES ('user'), ('movie')) sides(side) LEFT JOIN entries USING (side) GROUP BY ALL
"""

REFRESH_USER_FACTORS = f"""
WITH {USABLE_RATINGS_CTE}, {STORED_FACTORS_CTE},
fresh AS (
    SELECT user_id, {vector_sum("features", "rating")} AS products, {gram("movies")} AS gram
    FROM usable LEFT JOIN movies USING (movie_id)
    GROUP BY user_id HAVING max(received_at) >= TIMESTAMP '2025-06-24'),
merged AS MATERIALIZED (
    SELECT user_id, CASE WHEN features IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           {ten_sweeps_sql(f"coalesce(features, {ZEROS})", "products", "gram")} AS weights
    FROM fresh LEFT JOIN users USING (user_id)
    UNION ALL
    SELECT user_id, 'kept', features FROM users ANTI JOIN fresh USING (user_id))
SELECT user_id, component,
       CASE action WHEN 'kept' THEN weights[component + 1]
                   ELSE {denoise_sql("weights[component + 1]")} END AS weight,
       action
FROM merged, {COMPONENTS}
"""

MODEL_SAVE_LOAD = f"""
WITH {_ALL_FACTORS_CTE}
SELECT *, 10 AS model_rank, 16 AS max_iter, 5 AS sweeps, 42::BIGINT AS seed,
       'user_id' AS user_col, 'rating' AS rating_col
FROM vectors
"""
