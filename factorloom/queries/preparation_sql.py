"""DuckDB SQL equivalents of the jobs in :mod:`factorloom.queries.preparation`."""

from factorloom.queries.shared_sql import PARSED_LINES_CTE, USABLE_RATINGS_CTE


def _id_validation_sql(id_col: str) -> str:
    return f"""CASE WHEN {id_col} IS NULL THEN 'missing'
        WHEN NOT isfinite({id_col}) THEN 'not_finite'
        WHEN {id_col} NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
        WHEN {id_col} != trunc({id_col}) THEN 'fraction' END"""


def _sparse_lists_sql(source: str, key_col: str, index_col: str) -> str:
    return f"""
SELECT {key_col}, chunk,
       list(struct_pack({index_col}, rating) ORDER BY {index_col}, rating) AS entries
FROM (SELECT *, ((row_number() OVER (PARTITION BY {key_col} ORDER BY {index_col}, rating) - 1)
                 // 1000)::INTEGER AS chunk
      FROM {source})
GROUP BY ALL
"""


_STORY_TERMS_CTE = """story_terms AS (
    SELECT story_key, term, freq::DOUBLE AS rating FROM term_counts
    WHERE story_key IS NOT NULL AND term IS NOT NULL AND freq > 0)"""

CSV_REJECTS = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, line,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN field_count < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN movie_id IS NULL THEN 'bad_movie'
            ELSE 'bad_rating' END AS reason
FROM parsed WHERE line_no != 1 AND NOT accepted
"""

PANEL_RATINGS = """
SELECT member_no AS "user", title_no AS item, score::DOUBLE AS rating FROM panel_scores
"""

UNIT_RATINGS = """
SELECT user_id, movie_id, count(DISTINCT play_id)::DOUBLE AS rating
FROM plays WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
"""

CHECKED_ID_CAST = f"""
SELECT entry_id,
       CASE WHEN user_problem IS NULL THEN try_cast(member_no AS INTEGER) END AS user_id,
       CASE WHEN movie_problem IS NULL THEN try_cast(title_no AS INTEGER) END AS movie_id,
       user_problem, movie_problem
FROM (SELECT *, {_id_validation_sql("member_no")} AS user_problem,
                {_id_validation_sql("title_no")} AS movie_problem
      FROM panel_scores)
"""

TRUNCATE_ID_CAST = """
SELECT entry_id, try_cast(trunc(member_no) AS BIGINT) AS user_id,
       try_cast(trunc(title_no) AS BIGINT) AS movie_id
FROM panel_scores
"""

VALIDATE_RATINGS = f"""
WITH {USABLE_RATINGS_CTE}
SELECT count(*) AS total_rows,
       count(*) - count(user_id) AS null_user,
       count(*) - count(movie_id) AS null_movie,
       count(*) - count(rating) AS null_rating,
       count(*) FILTER (NOT isfinite(rating)) AS non_finite,
       count(*) FILTER (isfinite(rating) AND rating < 0) AS negative,
       count(*) FILTER (rating = 0) AS zero,
       (SELECT count(*) FROM usable) AS usable,
       (SELECT count(*) FROM (SELECT 1 FROM usable GROUP BY user_id, movie_id HAVING count(*) > 1))
           AS repeated_cells,
       count(*) > 0 AND count(*) = (SELECT count(*) FROM usable) AS is_valid
FROM ratings
"""

MATRIX_SHAPE = f"""
WITH {USABLE_RATINGS_CTE}
SELECT count(*) AS entries, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       count(DISTINCT (user_id, movie_id)) AS cells, cells / nullif(users * movies, 0) AS density,
       coalesce(max(of_user), 0) AS max_user_entries,
       coalesce(max(of_movie), 0) AS max_movie_entries
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user,
                count(*) OVER (PARTITION BY movie_id) AS of_movie
      FROM usable)
"""

FROBENIUS_NORM = f"""
WITH {USABLE_RATINGS_CTE}, cells AS (SELECT sum(rating) AS cell FROM usable GROUP BY user_id, movie_id)
SELECT (SELECT sqrt(coalesce(sum(rating * rating), 0)) FROM usable) AS rating_norm,
       (SELECT sqrt(coalesce(sum(cell * cell), 0)) FROM cells) AS cell_norm
"""

RATINGS_BY_MOVIE = (
    f"WITH {USABLE_RATINGS_CTE} {_sparse_lists_sql('usable', 'movie_id', 'user_id')}"
)

RATINGS_BY_USER = (
    f"WITH {USABLE_RATINGS_CTE} {_sparse_lists_sql('usable', 'user_id', 'movie_id')}"
)

RATINGS_BY_TERM = (
    f"WITH {_STORY_TERMS_CTE} {_sparse_lists_sql('story_terms', 'term', 'story_key')}"
)

DENSE_CORE = f"""
WITH RECURSIVE {USABLE_RATINGS_CTE},
passes AS (
    SELECT user_id, movie_id, sum(rating) AS rating, false AS stable FROM usable GROUP BY ALL
    UNION ALL
    SELECT user_id, movie_id, rating, stable
    FROM (SELECT *, bool_and(stays) OVER () AS stable
          FROM (SELECT user_id, movie_id, rating,
                       count(*) OVER (PARTITION BY user_id) >= 10
                       AND count(*) OVER (PARTITION BY movie_id) >= 10 AS stays
                FROM passes WHERE NOT stable))
    WHERE stays)
SELECT user_id, movie_id, rating FROM passes WHERE stable
"""

INDEX_STRING_IDS = f"""
WITH {_STORY_TERMS_CTE},
names AS (SELECT 'story' AS side, story_key AS name FROM story_terms
          UNION ALL SELECT 'term', term FROM story_terms)
SELECT side, name, (row_number() OVER (PARTITION BY side ORDER BY name) - 1)::INTEGER AS id,
       count(*) AS entries
FROM names GROUP BY side, name
"""

UPSERT_LATEST_RATINGS = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, movie_id, latest AS rating,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN stored != latest THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT user_id, movie_id,
             first(rating ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC)
                 AS latest,
             first(rating ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC)
                 FILTER (received_at < TIMESTAMP '2025-06-01') AS stored
      FROM usable GROUP BY ALL)
"""
