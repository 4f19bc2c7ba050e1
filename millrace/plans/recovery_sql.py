"""DuckDB reference queries for the plans in `recovery`. Redrive is omitted because DuckDB cannot decode GBK."""

from millrace.plans.common_sql import (
    ATTEMPTS_CTE,
    COVERAGE_CTE,
    EMPLOYEES_CTE,
    EMPLOYEE_COLUMNS,
    decode_employee_fields,
    floor_time,
    parse_integer,
    member,
    parsed,
)

LOAD_ROLLBACK_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT {floor_time("log_time", 10)} AS interval_start, count(*) AS message_count,
       count(*) FILTER (NOT valid) AS invalid_count, if(bool_and(valid), 'committed', 'rolled_back') AS outcome,
       if(bool_and(valid), count(*), 0) AS rows_visible
FROM employees GROUP BY interval_start
"""

REPLAY_UNCOMMITTED_BATCHES_SQL = f"""
WITH {EMPLOYEES_CTE}, {COVERAGE_CTE}
SELECT log_partition, log_offset, query_id, batch_id, {EMPLOYEE_COLUMNS}
FROM records JOIN covers USING (topic, log_partition, log_offset)
QUALIFY count(committed_at) OVER (PARTITION BY log_partition, log_offset) = 0
    AND row_number() OVER (PARTITION BY log_partition, log_offset ORDER BY planned_at, query_id, batch_id) = 1
"""

RECOVER_OPEN_TRANSACTIONS_SQL = f"""
WITH {ATTEMPTS_CTE},
chosen AS (
    SELECT query_id, batch_id, max(attempt) AS attempt FROM attempts
    WHERE 'precommit' IN phases AND 'abort' NOT IN phases AND NOT batch_in_ledger GROUP BY ALL)
SELECT topic, log_partition, log_offset, query_id, batch_id, attempt, {EMPLOYEE_COLUMNS}
FROM staged_rows JOIN chosen USING (query_id, batch_id, attempt)
QUALIFY row_number() OVER (PARTITION BY topic, log_partition, log_offset ORDER BY query_id, batch_id) = 1
"""

RELEASE_HALTED_PARTITIONS_SQL = f"""
WITH {EMPLOYEES_CTE},
halted AS (SELECT *, min(log_offset) FILTER (NOT valid) OVER (PARTITION BY log_partition) AS halt_offset FROM employees)
SELECT log_partition, log_offset, if(log_offset > halt_offset, 'released', 'loaded') AS outcome, {EMPLOYEE_COLUMNS}
FROM halted WHERE valid
UNION ALL BY NAME
SELECT log_partition, log_offset, 'quarantined' AS outcome FROM employees WHERE NOT valid
"""

REBUILD_LOST_TARGET_SQL = f"""
WITH {EMPLOYEES_CTE},
items AS (
    SELECT spool_id, generate_subscripts(envelopes, 1) AS item_no, unnest(envelopes) AS text FROM spooled_windows),
opened AS (
    SELECT spool_id, item_no, contents[list_position(names, 'value')]::VARCHAR AS enclosed,
           contents[list_position(names, 'metadata')]::VARCHAR AS text
    FROM {parsed("items")}),
placed AS (
    SELECT spool_id, item_no, enclosed AS text, {member("'topic'")} AS topic,
           {parse_integer("contents[list_position(names, 'partition')]::VARCHAR", "INTEGER")} AS log_partition,
           {parse_integer("contents[list_position(names, 'offset')]::VARCHAR", "BIGINT")} AS log_offset
    FROM {parsed("opened")}),
claims AS (
    SELECT 'log' AS source, * FROM records
    UNION ALL BY NAME SELECT 'spool' AS source, * FROM {decode_employee_fields("placed")} WHERE valid
    UNION ALL BY NAME SELECT 'staged' AS source, * FROM staged_rows)
SELECT log_partition, log_offset, source, {EMPLOYEE_COLUMNS} FROM claims
WHERE topic = 'employees' AND log_partition IS NOT NULL AND log_offset IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY log_partition, log_offset ORDER BY source, spool_id, item_no, query_id, batch_id, attempt) = 1
"""
