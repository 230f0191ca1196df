"""Brute-force DuckDB SQL equivalents of the jobs in :mod:`factorloom.queries.recommendations`."""

from factorloom.queries.shared_sql import STORED_FACTORS_CTE, dot


def _top_ten_sql(key_col: str, candidate_col: str, exclude_table: str) -> str:
    return f"""
SELECT {key_col},
       (row_number() OVER (PARTITION BY {key_col} ORDER BY score DESC, {candidate_col}))::INTEGER AS place,
       {candidate_col}, score
FROM (SELECT user_id, movie_id, {dot("u.features", "m.features")} AS score FROM users u, movies m)
ANTI JOIN {exclude_table} USING (user_id, movie_id)
WHERE score > 0 QUALIFY place <= 10
"""


RECOMMEND_MOVIES = (
    f"WITH {STORED_FACTORS_CTE} {_top_ten_sql('user_id', 'movie_id', 'ratings')}"
)

RECOMMEND_USERS = (
    f"WITH {STORED_FACTORS_CTE} {_top_ten_sql('movie_id', 'user_id', 'ratings')}"
)

SIMILAR_MOVIES = f"""
WITH {STORED_FACTORS_CTE},
live AS (SELECT *, sqrt({dot("features", "features")}) AS length FROM movies WHERE length > 0)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_id))::INTEGER
           AS place,
       similar_id, cosine
FROM (SELECT a.movie_id, b.movie_id AS similar_id,
             round({dot("a.features", "b.features")} / (a.length * b.length), 9) AS cosine
      FROM live a JOIN live b ON a.movie_id != b.movie_id)
QUALIFY place <= 10
"""

RANKING_QUALITY = f"""
WITH {STORED_FACTORS_CTE},
seen AS (SELECT user_id, movie_id FROM ratings WHERE rated_at < TIMESTAMP '2025-06-01'),
wanted AS (
    SELECT DISTINCT user_id, movie_id FROM plays ANTI JOIN seen USING (user_id, movie_id)
    WHERE played_at >= TIMESTAMP '2025-06-01' AND movie_id IS NOT NULL),
listed AS ({_top_ten_sql("user_id", "movie_id", "seen")}),
counted AS (
    SELECT user_id, count(*) AS relevant, count(place) AS hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM wanted SEMI JOIN users USING (user_id) LEFT JOIN listed USING (user_id, movie_id)
    GROUP BY ALL)
SELECT user_id, relevant, hits, hits / 10 AS precision_at_10, hits / relevant AS recall_at_10,
       gain / list_sum(list_transform(range(least(relevant, 10)), lambda p: 1 / log2(p + 2)))
           AS ndcg_at_10
FROM counted
"""
