"""Common table expressions and SQL helpers shared by the DuckDB queries."""

RANK = 10
ZEROS = f"list_transform(range({RANK}), lambda j: 0::DOUBLE)"
COMPONENTS = f"(SELECT unnest(range({RANK}))::INTEGER AS component)"


def dot(left: str, right: str) -> str:
    return (
        "("
        + " + ".join(f"{left}[{j}] * {right}[{j}]" for j in range(1, RANK + 1))
        + ")"
    )


def vector_sum(features: str, weight: str = "1") -> str:
    sums = (f"coalesce(sum({weight} * {features}[{j}]), 0)" for j in range(1, RANK + 1))
    return f"[{', '.join(sums)}]"


def gram(table: str, ridge: float = 0.0) -> str:
    """Build a subquery that returns the Gram matrix of a table's ``features`` as a list of rows."""
    rows = (
        ", ".join(
            f"coalesce(sum(features[{i}] * features[{j}]), 0) + {ridge if i == j else 0}"
            for j in range(1, RANK + 1)
        )
        for i in range(1, RANK + 1)
    )
    return f"(SELECT [{', '.join(f'[{row}]' for row in rows)}] FROM {table})"


def ten_sweeps_sql(initial_features: str, products: str, gram_rows: str) -> str:
    """Build SQL for ten HALS sweeps as a reduce over 100 component indices, each in a list."""
    gram_row = f"{gram_rows}[j]"
    update_expr = f"greatest(0, w + ({products}[j] - list_dot_product(v, {gram_row})) / {gram_row}[j])"
    return f"""list_reduce(
        list_transform(range({10 * RANK}), lambda step: [(step % {RANK} + 1)::DOUBLE]),
        lambda v, step: list_transform(
            v, lambda w, j: CASE WHEN j = step[1] AND {gram_row}[j] > 0 THEN {update_expr} ELSE w END),
        {initial_features})"""


def denoise_sql(weight: str) -> str:
    return f"CASE WHEN {weight} < 1e-15 THEN 0 ELSE {weight} END"


USABLE_RATINGS_CTE = """usable AS (
    SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at, received_at FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

STORED_FACTORS_CTE = """users AS (SELECT id AS user_id, features::DOUBLE[] AS features FROM user_factors),
movies AS (SELECT id AS movie_id, features::DOUBLE[] AS features FROM movie_factors)"""

SCORED_RATINGS_CTE = f"""{USABLE_RATINGS_CTE}, {STORED_FACTORS_CTE},
predicted AS (
    SELECT usable.*, {dot("u.features", "m.features")} AS prediction,
           rating - prediction AS residual
    FROM usable LEFT JOIN users u USING (user_id) LEFT JOIN movies m USING (movie_id)),
scored AS (SELECT * FROM predicted WHERE prediction IS NOT NULL)"""

# Stored factors for each id in the "usable" CTE, defaulting to a zero vector when missing.
ACTIVE_FACTORS_CTE = f"""{STORED_FACTORS_CTE},
user_0 AS MATERIALIZED (
    SELECT user_id, coalesce(features, {ZEROS}) AS features
    FROM (SELECT DISTINCT user_id FROM usable) LEFT JOIN users USING (user_id)),
movie_0 AS MATERIALIZED (
    SELECT movie_id, coalesce(features, {ZEROS}) AS features
    FROM (SELECT DISTINCT movie_id FROM usable) LEFT JOIN movies USING (movie_id))"""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_LINES_CTE = f"""numbers AS (
    SELECT *, list_transform(
        string_split(line, ',')[:3],
        lambda field: CASE WHEN regexp_full_match(field, ' *{DECIMAL_PATTERN} *|"{DECIMAL_PATTERN}"')
                           THEN trim(field, ' "') END) AS fields
    FROM rating_lines),
parsed AS (
    SELECT file_name, line_no, line, len(fields) AS field_count,
           try_cast(trunc(try_cast(fields[1] AS DECIMAL(38, 18))) AS BIGINT) AS user_id,
           try_cast(trunc(try_cast(fields[2] AS DECIMAL(38, 18))) AS BIGINT) AS movie_id,
           CASE WHEN isfinite(try_cast(fields[3] AS DOUBLE))
                THEN try_cast(fields[3] AS DOUBLE) END AS rating,
           user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AS accepted
    FROM numbers)"""
