"""DuckDB reference queries for the plans in `audits`."""

from millrace.plans.common_sql import (
    ATTEMPTS_CTE,
    COMMITS_CTE,
    COVERAGE_CTE,
    EMPLOYEES_CTE,
    MESSAGES_CTE,
    EMPLOYEE_COLUMNS,
)

_LOADS_CTE = f"""{MESSAGES_CTE}, {COVERAGE_CTE},
loads AS (
    SELECT log_partition, log_offset, minute_start, count(committed_at) AS times_loaded,
           epoch_us(min(committed_at)) - epoch_us(min(log_time)) AS delay
    FROM messages LEFT JOIN covers USING (topic, log_partition, log_offset) WHERE topic = 'employees' GROUP BY ALL)"""

RECONCILE_LOG_TARGET_SQL = f"""
WITH {EMPLOYEES_CTE}, {COMMITS_CTE},
sides AS (
    SELECT {EMPLOYEE_COLUMNS}, true AS in_log FROM records JOIN saved USING (topic, log_partition)
    WHERE group_id = 'employee_loader' AND log_offset < saved_offset
    UNION ALL
    SELECT {EMPLOYEE_COLUMNS}, false FROM employee_target)
SELECT {EMPLOYEE_COLUMNS}, count(*) FILTER (in_log) AS log_count, count(*) FILTER (NOT in_log) AS target_count,
       CASE WHEN target_count = 0 THEN 'missing' WHEN log_count = 0 THEN 'unexplained'
            WHEN target_count < log_count THEN 'too_few' ELSE 'too_many' END AS finding
FROM sides GROUP BY {EMPLOYEE_COLUMNS} HAVING log_count != target_count
"""

LEDGER_COUNT_AUDIT_SQL = f"""
WITH {EMPLOYEES_CTE}, {COVERAGE_CTE},
earliest AS (SELECT topic, log_partition, min(log_offset) AS first_offset FROM messages GROUP BY ALL),
planned AS (
    SELECT query_id, batch_id,
           bool_or(from_offset < until_offset AND (first_offset IS NULL OR from_offset < first_offset)) AS expired
    FROM batch_ranges LEFT JOIN earliest USING (topic, log_partition) GROUP BY ALL),
found AS (
    SELECT query_id, batch_id, count(*) AS messages
    FROM covers JOIN decoded USING (topic, log_partition, log_offset) WHERE valid GROUP BY ALL)
SELECT query_id, batch_id, row_count AS ledger_rows, if(expired IS NULL, NULL, coalesce(messages, 0)) AS expected_rows,
       CASE WHEN expired IS NULL THEN 'unplanned' WHEN row_count IS NULL THEN 'uncommitted' WHEN expired THEN 'expired'
            WHEN row_count < expected_rows THEN 'short' WHEN row_count > expected_rows THEN 'over' ELSE 'ok'
       END AS verdict
FROM planned LEFT JOIN found USING (query_id, batch_id) FULL JOIN load_ledger USING (query_id, batch_id)
"""

LOAD_COVERAGE_AUDIT_SQL = f"""
WITH {_LOADS_CTE},
numbered AS (
    SELECT *, max(log_offset) OVER (PARTITION BY log_partition) AS final_offset,
           row_number() OVER (PARTITION BY log_partition ORDER BY log_offset)
           - row_number() OVER (PARTITION BY log_partition, times_loaded ORDER BY log_offset) AS run
    FROM loads)
SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS message_count,
       times_loaded,
       CASE WHEN times_loaded = 1 THEN 'once' WHEN times_loaded > 1 THEN 'doubled'
            WHEN last_offset = final_offset THEN 'pending' ELSE 'lost' END AS finding
FROM numbered GROUP BY log_partition, times_loaded, run, final_offset
"""

COMMIT_LATENCY_SQL = f"""
WITH {_LOADS_CTE},
minutes AS (
    SELECT minute_start, count(*) AS message_count, count(delay) AS committed_count,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM loads GROUP BY ALL)
SELECT * EXCLUDE (delays), delays[(50 * committed_count + 99) // 100] AS p50_micros,
       delays[(99 * committed_count + 99) // 100] AS p99_micros, delays[-1] AS max_micros
FROM minutes
"""

TRANSACTION_OUTCOMES_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT query_id, batch_id, attempt, started_at, ended_at, rows_written,
       CASE WHEN 'commit' IN phases THEN 'committed' WHEN 'abort' IN phases THEN 'aborted'
            WHEN 'precommit' IN phases THEN 'in_doubt' ELSE 'abandoned' END AS outcome,
       ended_at > started_at + INTERVAL 100 SECOND AS timed_out,
       'begin' NOT IN phases OR ('commit' IN phases AND 'precommit' NOT IN phases) AS events_missing, batch_in_ledger
FROM attempts
"""

LOADER_OUTAGES_SQL = f"""
WITH {ATTEMPTS_CTE},
numbered AS (
    SELECT *, row_number() OVER tried AS attempt_no, lead(commit_time) OVER tried AS next_commit,
           row_number() OVER (PARTITION BY query_id, commit_time IS NULL ORDER BY batch_id, attempt) AS failure_no
    FROM attempts WINDOW tried AS (PARTITION BY query_id ORDER BY batch_id, attempt))
SELECT query_id, arg_min(batch_id, attempt_no) AS first_batch_id, arg_min(attempt, attempt_no) AS first_attempt,
       count(*) AS failed_count, min(started_at) AS started_at, max(next_commit) AS recovered_at,
       count(DISTINCT batch_id) FILTER (NOT batch_in_ledger) AS lost_batches
FROM numbered WHERE commit_time IS NULL GROUP BY query_id, attempt_no - failure_no
"""
