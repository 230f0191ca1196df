"""DuckDB SQL equivalents of the log reports in :mod:`factorloom.queries.experiments`."""

from factorloom.queries.shared_sql import DECIMAL_PATTERN

_RUNS_CTE = f"""result_lines AS MATERIALIZED (
    SELECT *, string_split(line, ',') AS fields, try_cast(fields[4] AS DOUBLE) AS error
    FROM trial_logs WHERE regexp_full_match(line, '([0-9]{{1,18}},){{3}}({DECIMAL_PATTERN}|NaN|Infinity)')),
runs AS (
    SELECT log_name, line_no, dataset, algorithm, model_rank, fields[1]::BIGINT AS trial,
           fields[2]::BIGINT AS max_iter, fields[3]::BIGINT AS train_ms,
           CASE WHEN isfinite(error) THEN error END AS relative_error
    FROM result_lines)"""

APPEND_RESULTS = f"WITH {_RUNS_CTE} SELECT * FROM runs"

TRIAL_LOG_SUMMARY = f"""
WITH {_RUNS_CTE}
SELECT dataset, algorithm, model_rank, max_iter, count(*) AS runs,
       count(*) - count(relative_error) AS failed, min(relative_error) AS best_error,
       avg(relative_error) AS mean_error, stddev_samp(relative_error) AS error_stddev,
       median(train_ms::DOUBLE) FILTER (relative_error IS NOT NULL) AS median_ms
FROM runs GROUP BY ALL
"""

TIME_ERROR_FRONTIER = f"""
WITH {_RUNS_CTE}
SELECT log_name, line_no, dataset, model_rank, algorithm, max_iter, train_ms, relative_error
FROM runs a
WHERE relative_error IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM runs b
    WHERE b.dataset = a.dataset AND b.model_rank = a.model_rank
      AND b.train_ms <= a.train_ms AND b.relative_error <= a.relative_error
      AND (b.train_ms < a.train_ms OR b.relative_error < a.relative_error))
"""
