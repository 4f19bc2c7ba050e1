"""DuckDB reference queries for the plans in `monitors`."""

from millrace.plans.common_sql import EMPLOYEES_CTE, LOG_ORDER, MESSAGES_CTE

SLIDING_THROUGHPUT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, window_start - to_seconds(5 * steps_back) AS span_start, count(*) AS message_count,
       coalesce(sum(size), 0)::BIGINT AS value_bytes, count(*) / 60 AS messages_per_second
FROM (SELECT topic, window_start, size, unnest(range(12)) AS steps_back FROM messages) GROUP BY ALL
"""

REJECT_RATE_ALERTS_SQL = f"""
WITH {EMPLOYEES_CTE},
minutes AS (
    SELECT minute_start, count(*) AS message_count, count(*) FILTER (NOT valid) AS invalid_count,
           message_count >= 20 AND 20 * invalid_count > message_count AS is_alert
    FROM employees GROUP BY minute_start),
numbered AS (
    SELECT *, epoch_us(minute_start) // 60000000
              - row_number() OVER (PARTITION BY is_alert ORDER BY minute_start) AS run
    FROM minutes)
SELECT * EXCLUDE (run), if(is_alert, min(minute_start) OVER (PARTITION BY is_alert, run), NULL) AS incident_start
FROM numbered
"""

KEY_SESSIONS_SQL = f"""
WITH {MESSAGES_CTE},
marked AS (
    SELECT *, lag(log_time) OVER (PARTITION BY topic, msg_key ORDER BY log_time) AS time_before,
           log_time > time_before + INTERVAL 30 SECOND AS opens
    FROM messages WHERE msg_key IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic, msg_key ORDER BY log_time) AS session_no FROM marked)
SELECT topic, msg_key, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS message_count,
       coalesce(sum(size), 0)::BIGINT AS value_bytes
FROM numbered GROUP BY topic, msg_key, session_no
"""

DROP_PRODUCER_RETRIES_SQL = f"""
WITH {MESSAGES_CTE},
marked AS (
    SELECT *, lag(log_time) OVER (PARTITION BY topic, msg_value ORDER BY {LOG_ORDER}) AS time_before,
           (msg_value IS NOT NULL AND log_time <= time_before + INTERVAL 10 SECOND) IS NOT TRUE AS is_original
    FROM messages),
numbered AS (
    SELECT *, count(*) FILTER (is_original) OVER (PARTITION BY topic, msg_value ORDER BY {LOG_ORDER}) AS burst
    FROM marked)
SELECT topic, log_partition, log_offset, log_time,
       count(*) OVER (PARTITION BY topic, msg_value, burst) - 1 AS retry_count
FROM numbered QUALIFY is_original
"""

COMMIT_DEADLINE_MISSES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT m.log_partition, log_offset, log_time, min(committed_at) AS acknowledged_at
FROM messages m
LEFT JOIN (FROM group_offsets WHERE group_id = 'employee_loader') c
       ON c.topic = m.topic AND c.log_partition = m.log_partition AND c.next_offset > m.log_offset
WHERE m.topic = 'employees'
GROUP BY m.log_partition, log_offset, log_time
HAVING acknowledged_at IS NULL OR acknowledged_at > log_time + INTERVAL 100 SECOND
"""
