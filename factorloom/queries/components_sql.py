"""DuckDB reference queries for :mod:`factorloom.queries.components`."""

from factorloom.queries.shared_sql import COMPONENTS, STORED_FACTORS_CTE, vector_sum

_WEIGHT = "features[component + 1]::DOUBLE AS weight"

COMPONENT_TOP_MOVIES = f"""
WITH shares AS (
    SELECT component, id AS movie_id, {_WEIGHT},
           weight / sum(weight) OVER (PARTITION BY component) AS share
    FROM movie_factors, {COMPONENTS} WHERE weight > 0)
SELECT component, (row_number() OVER by_weight)::INTEGER AS place, movie_id, weight, share,
       sum(share) OVER by_weight AS running_share
FROM shares
WINDOW by_weight AS (PARTITION BY component ORDER BY weight DESC, movie_id)
QUALIFY place <= 20
"""

USER_SEGMENTS = f"""
WITH {STORED_FACTORS_CTE},
mixtures AS (
    SELECT user_id, list_transform(features, lambda w, j: w * sums[j]) AS masses
    FROM users, (SELECT {vector_sum("features")} AS sums FROM movies)),
assigned AS (
    SELECT user_id,
           CASE WHEN list_sum(masses) > 0 THEN list_position(masses, list_max(masses)) - 1 END
               AS segment,
           list_max(masses) / nullif(list_sum(masses), 0) AS strength
    FROM mixtures)
SELECT *, nullif(count(segment) OVER (PARTITION BY segment), 0) AS segment_size FROM assigned
"""

FACTOR_HEALTH = f"""
WITH saved AS (
    SELECT 'user' AS source, features FROM user_factors
    UNION ALL SELECT 'movie', features FROM movie_factors
    UNION ALL SELECT 'trial_' || trial, features FROM restart_factors)
SELECT source, component, count(*) AS ids, count(*) FILTER (weight > 0) AS nonzero,
       sum(weight) AS l1_norm, sqrt(sum(weight * weight)) AS l2_norm,
       CASE WHEN nonzero > 0 AND ids > 1
            THEN (sqrt(ids) - l1_norm / l2_norm) / (sqrt(ids) - 1) END AS sparseness,
       nonzero = 0 AS dead
FROM (SELECT source, component, {_WEIGHT} FROM saved, {COMPONENTS}) GROUP BY source, component
"""

RESTART_COMPONENT_MATCHING = f"""
WITH weights AS (SELECT id, trial, component, {_WEIGHT} FROM restart_factors, {COMPONENTS}),
cosines AS (
    SELECT a.trial, b.trial AS other_trial, a.component, b.component AS other_component,
           round(sum(a.weight * b.weight) / sqrt(sum(a.weight ** 2)) / sqrt(sum(b.weight ** 2)), 9)
               AS cosine
    FROM weights a JOIN weights b ON a.id = b.id AND a.trial != b.trial
    GROUP BY ALL HAVING max(a.weight) > 0 AND max(b.weight) > 0),
best AS (
    SELECT * FROM cosines
    QUALIFY row_number() OVER (
        PARTITION BY trial, other_trial, component ORDER BY cosine DESC, other_component) = 1),
trials AS (SELECT DISTINCT trial FROM restart_factors),
asked AS (
    SELECT a.trial, b.trial AS other_trial, component
    FROM trials a, trials b, {COMPONENTS} WHERE a.trial != b.trial)
SELECT asked.*, best.other_component, best.cosine,
       coalesce(back.other_component = asked.component, false) AS mutual
FROM asked LEFT JOIN best USING (trial, other_trial, component)
LEFT JOIN best back ON back.trial = best.other_trial AND back.other_trial = best.trial
                   AND back.component = best.other_component
"""

RESTART_CLUSTER_STABILITY = """
WITH clusters AS (
    SELECT id, trial,
           list(id) OVER (PARTITION BY trial, list_position(features, list_max(features)))
               AS members
    FROM restart_factors WHERE list_max(features) > 0)
SELECT id AS movie_id,
       (SELECT count(*) FROM clusters WHERE clusters.id = movie.id) AS assigned_trials,
       (SELECT avg(len(list_intersect(a.members, b.members))
                   / len(list_distinct(a.members || b.members)))
        FROM clusters a JOIN clusters b ON a.id = b.id AND a.trial < b.trial
        WHERE a.id = movie.id) AS stability
FROM (SELECT DISTINCT id FROM restart_factors) movie
"""
