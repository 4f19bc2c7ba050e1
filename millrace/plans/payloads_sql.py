"""DuckDB reference queries for the plans in `payloads`."""

from millrace.plans.common_sql import (
    EMPLOYEES_CTE,
    MESSAGES_CTE,
    EMPLOYEE_COLUMNS,
    parse_integer,
    json_kind,
    member,
    parsed,
)

CELLS_CTE = f"""cells AS (
    SELECT *, {member("field_name")} AS content, sql_type NOT IN ('INTEGER', 'BIGINT') AS is_text,
           CASE sql_type WHEN 'INTEGER' THEN {parse_integer("content", "INTEGER")}::VARCHAR
                         WHEN 'BIGINT' THEN {parse_integer("content", "BIGINT")}::VARCHAR ELSE content END AS typed
    FROM {parsed("messages")} JOIN sink_columns USING (topic) WHERE kind = 'object')"""

DECODE_ENVELOPES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, log_partition, log_offset,
       if(msg_key IS NULL, 'absent', {json_kind("key_text")}) AS key_kind,
       if(msg_value IS NULL, 'absent', {json_kind("text")}) AS value_kind,
       if('invalid' IN (key_kind, value_kind), NULL, concat(
           '{{', '"key":' || key_text || ',', '"value":' || text || ',', '"metadata":',
           json_object('offset', log_offset, 'topic', topic, 'partition', log_partition), '}}')) AS envelope
FROM (SELECT *, try(decode(msg_key)) AS key_text FROM messages)
"""

DECODE_RECORDS_SQL = f"""
WITH {EMPLOYEES_CTE} SELECT log_partition, log_offset, log_time, window_start, {EMPLOYEE_COLUMNS} FROM records
"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE {MESSAGES_CTE},
nodes AS (
    SELECT topic, log_partition, log_offset, log_time, '' AS json_path, object::JSON AS node
    FROM {parsed("messages")} WHERE kind = 'object'
    UNION ALL
    SELECT topic, log_partition, log_offset, log_time,
           json_path || '/' || if(json_type(node) = 'ARRAY', '*', child.key), child.value
    FROM (SELECT *, row_number() OVER () AS parent_no FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
         json_each(node) AS child
    QUALIFY row_number() OVER (PARTITION BY parent_no, child.key ORDER BY child.id DESC) = 1)
SELECT topic, json_path, {json_kind("node::VARCHAR")} AS json_type,
       count(DISTINCT (log_partition, log_offset)) AS message_count, min(log_time) AS first_seen,
       max(log_time) AS last_seen,
       (topic, json_path) IN (SELECT (topic, '/' || field_name) FROM sink_columns) AS is_mapped
FROM nodes WHERE json_path != '' GROUP BY topic, json_path, json_type
"""

COLUMN_FIT_REPORT_SQL = f"""
WITH {MESSAGES_CTE}, {CELLS_CTE}
SELECT topic, field_name, count(log_offset) AS object_count,
       count(*) FILTER (NOT list_contains(names, field_name)) AS absent_count,
       count(*) FILTER (list_contains(names, field_name) AND content IS NULL) AS null_count,
       count(content) FILTER (if(is_text, length(content) > cells.max_chars, typed IS NULL)) AS unfit_count,
       max(length(content)) FILTER (is_text) AS longest_chars
FROM sink_columns LEFT JOIN cells USING (topic, field_name) GROUP BY ALL
"""
