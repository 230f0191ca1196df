"""DuckDB queries for the results of :mod:`factorloom.queries.topics`."""

TFIDF_MATRIX = """
WITH cells AS (
    SELECT story_key, term, sum(freq)::BIGINT AS tf FROM term_counts
    WHERE story_key IS NOT NULL AND term IS NOT NULL AND freq > 0 GROUP BY ALL),
weighted AS (
    SELECT *, tf * ln(((SELECT count(DISTINCT story_key) FROM cells) + 1)
                      / (count(*) OVER (PARTITION BY term) + 1)) AS raw
    FROM cells)
SELECT story_key, term, tf,
       coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY story_key)), 0), 0) AS weight
FROM weighted
"""
