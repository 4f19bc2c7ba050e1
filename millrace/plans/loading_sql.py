"""DuckDB reference queries for the plans in `loading`."""

from millrace.plans.common_sql import (
    COMMITS_CTE,
    EMPLOYEES_CTE,
    MESSAGES_CTE,
    EMPLOYEE_COLUMNS,
    floor_time,
    parse_integer,
    member,
)
from millrace.plans.payloads_sql import CELLS_CTE

INGEST_EMPLOYEES_SQL = f"WITH {EMPLOYEES_CTE} SELECT {EMPLOYEE_COLUMNS} FROM records"

INGEST_FROM_SAVED_OFFSETS_SQL = f"""
WITH {EMPLOYEES_CTE}, {COMMITS_CTE},
earliest AS (SELECT log_partition, min(log_offset) AS first_offset FROM employees GROUP BY ALL)
SELECT {EMPLOYEE_COLUMNS} FROM employee_target
UNION ALL
SELECT {EMPLOYEE_COLUMNS} FROM records JOIN saved USING (topic, log_partition) JOIN earliest USING (log_partition)
WHERE group_id = 'employee_loader' AND saved_offset >= first_offset AND log_offset >= saved_offset
"""

INGEST_FAIL_FAST_SQL = f"""
WITH {EMPLOYEES_CTE},
halted AS (SELECT *, min(log_offset) FILTER (NOT valid) OVER (PARTITION BY log_partition) AS halt_offset FROM employees)
SELECT log_partition, halt_offset, count(*) FILTER (halt_offset IS NULL OR log_offset < halt_offset) AS rows_loaded,
       count(*) FILTER (log_offset >= halt_offset) AS blocked_count, count(*) FILTER (NOT valid) AS invalid_count
FROM halted GROUP BY ALL
"""

ENRICH_PAY_SLIPS_SQL = f"""
WITH {EMPLOYEES_CTE},
slips AS (
    SELECT log_partition, log_offset, log_time, id, {member("'period'")} AS period, {member("'cents'")} AS cents_text,
           {parse_integer("cents_text", "BIGINT")} AS cents
    FROM decoded WHERE topic = 'pay_slips' AND kind = 'object' AND (id_text IS NULL) = (id IS NULL))
SELECT s.* EXCLUDE (cents_text), r.name, r.department, r.salary, r.log_time AS record_time
FROM slips s LEFT JOIN records r ON r.id = s.id AND r.log_time <= s.log_time
WHERE (cents_text IS NULL) = (cents IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY s.log_partition, s.log_offset ORDER BY r.log_time DESC, r.log_partition DESC, r.log_offset DESC) = 1
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT log_partition, log_offset, log_time,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN text IS NULL THEN 'bad_encoding'
            WHEN kind = 'invalid' THEN 'bad_json' WHEN kind != 'object' THEN 'not_object'
            ELSE 'bad_field' END AS reason,
       field_name, msg_value
FROM employees WHERE NOT valid
"""

ARCHIVE_RAW_LOG_SQL = """
SELECT DISTINCT topic, log_partition, log_offset, make_timestamp(epoch_us(log_time))::DATE AS log_day, log_time,
       time_type, msg_key, msg_value
FROM message_log
"""

LOAD_TOPICS_BY_MAPPING_SQL = f"""
WITH {MESSAGES_CTE}, {CELLS_CTE},
loaded AS (
    SELECT topic, log_partition, log_offset, list(typed ORDER BY field_no, field_name) AS field_values
    FROM cells GROUP BY ALL HAVING bool_and(content IS NULL OR typed IS NOT NULL))
SELECT topic, log_partition, log_offset,
       CASE WHEN topic NOT IN (SELECT topic FROM sink_columns) THEN 'unmapped'
            WHEN field_values IS NULL THEN 'rejected' ELSE 'loaded' END AS status,
       field_values
FROM messages LEFT JOIN loaded USING (topic, log_partition, log_offset)
"""

DB_BATCH_INSERT_SQL = f"SELECT {EMPLOYEE_COLUMNS} FROM employee_target UNION ALL SELECT {EMPLOYEE_COLUMNS} FROM employee_feed"

BACKFILL_HOUR_FOLDERS_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT {floor_time("log_time", 3600)} AS hour_start, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       sum(salary)::BIGINT AS salary_sum, min(log_time) AS first_time, max(log_time) AS last_time
FROM records GROUP BY ALL
"""
