"""DuckDB queries for the warm-started jobs in :mod:`factorloom.queries.training`."""

from factorloom.queries.shared_sql import (
    COMPONENTS,
    ACTIVE_FACTORS_CTE,
    USABLE_RATINGS_CTE,
    denoise_sql,
    gram,
    ten_sweeps_sql,
    vector_sum,
)


def _half_step(
    step: int, side: str, fixed_side: str, ridge: float, normalize: bool
) -> str:
    """Build the ``user_<step>`` and ``movie_<step>`` CTEs from those of the previous step."""
    prev_step = step - 1
    sums_sql = f"(SELECT {vector_sum('features')} AS sums FROM swept_{step})"
    scale = "coalesce(nullif(sums[j], 0), 1)" if normalize else "1"
    return f"""
problem_{step} AS MATERIALIZED (
    SELECT {side}_id, {vector_sum("features", "rating")} AS products,
           {gram(f"{fixed_side}_{prev_step}", ridge)} AS gram
    FROM usable JOIN {fixed_side}_{prev_step} USING ({fixed_side}_id) GROUP BY {side}_id),
swept_{step} AS MATERIALIZED (
    SELECT {side}_id, {ten_sweeps_sql("own.features", "products", "gram")} AS features
    FROM problem_{step} JOIN {side}_{prev_step} own USING ({side}_id)),
{side}_{step} AS MATERIALIZED (
    SELECT {side}_id, list_transform(features, lambda w, j: w / {scale}) AS features
    FROM swept_{step}, {sums_sql}),
{fixed_side}_{step} AS MATERIALIZED (
    SELECT {fixed_side}_id, list_transform(features, lambda w, j: w * {scale}) AS features
    FROM {fixed_side}_{prev_step}, {sums_sql})"""


def _training_sql(ratings_cte: str, iterations: int, ridge: float = 0.0) -> str:
    last_step = 2 * iterations
    step_ctes = (
        _half_step(step, *sides, ridge, normalize=not ridge or step == last_step)
        for step, sides in enumerate(
            [("movie", "user"), ("user", "movie")] * iterations, 1
        )
    )
    return f"""
WITH {ratings_cte}, {ACTIVE_FACTORS_CTE}, {",".join(step_ctes)}
SELECT side, id, component, {denoise_sql("features[component + 1]")} AS weight
FROM (SELECT 'user' AS side, user_id AS id, features FROM user_{last_step}
      UNION ALL SELECT 'movie', * FROM movie_{last_step}), {COMPONENTS}
"""


_PLAYS_CTE = """usable AS (
    SELECT DISTINCT play_id, user_id, movie_id, 1::DOUBLE AS rating FROM plays
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""

NMF_UNIT_RATINGS = _training_sql(_PLAYS_CTE, iterations=3)

NMF_RIDGE = _training_sql(USABLE_RATINGS_CTE, iterations=3, ridge=0.1)

NMF_RESUME_TRAINING = _training_sql(USABLE_RATINGS_CTE, iterations=4)
