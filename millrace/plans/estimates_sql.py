"""DuckDB reference query for the only plan in `estimates` with an exact result."""

from millrace.plans.common_sql import ATTEMPTS_CTE

COMMIT_TIME_MODEL_SQL = f"""
WITH {ATTEMPTS_CTE},
samples AS (
    SELECT query_id, rows_written AS x, (epoch_us(commit_time) - epoch_us(begin_time)) / 1000 AS y FROM attempts)
SELECT query_id, count(*) AS sample_count, if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS base_ms,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS ms_per_row,
       if(ms_per_row > 0.001, (10000 - base_ms) / ms_per_row, NULL) AS rows_per_interval
FROM samples WHERE y IS NOT NULL GROUP BY query_id
"""
