"""DuckDB reference queries for the plans in `windows`."""

from millrace.plans.common_sql import (
    EMPLOYEES_CTE,
    LOG_ORDER,
    MESSAGES_CTE,
    EMPLOYEE_COLUMNS,
    decode_employee_fields,
    parsed,
)
from millrace.plans.payloads_sql import DECODE_ENVELOPES_SQL

WINDOW_COUNTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS message_count
FROM messages WHERE topic = 'employees' GROUP BY ALL
"""

# Assumes the log arrives in a single micro-batch, so no message can fall behind the watermark.
CLOSED_WINDOW_COUNTS_SQL = f"""
SELECT *, 0::BIGINT AS dropped_count FROM ({WINDOW_COUNTS_SQL})
WHERE window_end + INTERVAL 10 SECOND <= (SELECT max(log_time) FROM message_log WHERE topic = 'employees')
"""

WINDOW_COUNTS_WITH_CUTOFF_SQL = f"""
WITH {MESSAGES_CTE},
judged AS (
    SELECT window_start,
           max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) AS newest,
           newest >= window_start + INTERVAL 15 SECOND AS late
    FROM messages WHERE topic = 'employees')
SELECT window_start, count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count
FROM judged GROUP BY ALL
"""

WINDOW_COLLECT_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT window_start, count(*) AS record_count,
       list(struct_pack(log_partition, log_offset, {EMPLOYEE_COLUMNS}) ORDER BY {LOG_ORDER}) AS records
FROM records GROUP BY ALL
"""

WINDOW_ENVELOPE_PAGES_SQL = f"""
WITH {MESSAGES_CTE},
items AS (
    SELECT window_start, envelope, row_number() OVER (PARTITION BY window_start ORDER BY {LOG_ORDER}) - 1 AS item_no
    FROM messages JOIN ({DECODE_ENVELOPES_SQL}) USING (topic, log_partition, log_offset) WHERE topic = 'employees')
SELECT window_start, item_no // 100 AS page_no, list(envelope ORDER BY item_no) AS envelopes FROM items GROUP BY ALL
"""

WINDOW_FLATTEN_SQL = f"""
WITH items AS (
    SELECT spool_id, window_start, (generate_subscripts(envelopes, 1) - 1)::INTEGER AS item_no,
           unnest(envelopes) AS text
    FROM spooled_windows),
opened AS (
    SELECT spool_id, window_start, item_no, kind AS envelope_kind,
           contents[list_position(names, 'value')]::VARCHAR AS text
    FROM {parsed("items")}),
judged AS {decode_employee_fields("opened")}
SELECT spool_id, item_no, window_start, 'ok' AS status, {EMPLOYEE_COLUMNS} FROM judged WHERE valid
UNION ALL BY NAME
SELECT spool_id, item_no, window_start,
       CASE WHEN envelope_kind != 'object' THEN 'bad_envelope' WHEN text IS NULL OR kind = 'null' THEN 'no_value'
            ELSE 'invalid' END AS status
FROM judged WHERE NOT valid
"""

WINDOW_APPLY_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT log_partition, log_offset, window_start, row_number() OVER arrival - 1 AS item_no,
       epoch_us(log_time) - lag(epoch_us(log_time)) OVER arrival AS gap_micros,
       salary - median(salary::DOUBLE) OVER (PARTITION BY window_start) AS salary_deviation
FROM records WINDOW arrival AS (PARTITION BY window_start ORDER BY {LOG_ORDER})
"""

WINDOW_INSERT_CHUNKS_SQL = f"""
WITH RECURSIVE {EMPLOYEES_CTE},
items AS MATERIALIZED (
    SELECT window_start, log_partition, log_offset, size,
           row_number() OVER (PARTITION BY window_start ORDER BY {LOG_ORDER}) AS item_no
    FROM records),
packed AS (
    SELECT *, 0 AS chunk_no, size AS filled FROM items WHERE item_no = 1
    UNION ALL
    SELECT i.*, p.chunk_no + (p.filled + i.size > 4096)::INTEGER, if(p.filled + i.size > 4096, 0, p.filled) + i.size
    FROM packed p JOIN items i ON i.window_start = p.window_start AND i.item_no = p.item_no + 1)
SELECT window_start, chunk_no, count(*) AS row_count, sum(size)::BIGINT AS total_bytes,
       arg_min(log_partition, item_no) AS first_partition, arg_min(log_offset, item_no) AS first_offset
FROM packed GROUP BY ALL
"""

DEPARTMENT_WINDOW_TOTALS_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT window_start, department, count(*) AS record_count, sum(salary)::BIGINT AS salary_sum,
       max(salary) AS salary_max, avg(age) AS age_mean
FROM records GROUP BY ALL
"""
