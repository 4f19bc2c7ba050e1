"""DuckDB SQL shared by the reference queries: message deduplication, strict JSON parsing and employee decoding."""

EMPLOYEE_COLUMNS = "id, name, password, age, salary, department"
LOG_ORDER = "log_time, log_partition, log_offset"
LOG_ORDER_DESC = "log_time DESC, log_partition DESC, log_offset DESC"


def floor_time(timestamp: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned window containing `timestamp`."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {timestamp}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"


def json_kind(text: str) -> str:
    """Return SQL for the type of strict JSON text, else 'invalid'. DuckDB alone accepts NaN and trailing commas."""
    strings_blanked = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND NOT regexp_matches({strings_blanked}, '(?i)nan|inf|,\s*[\]}}]') THEN
        CASE regexp_extract({text}, '\S')
            WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END
        ELSE 'invalid' END"""


def parsed(source: str) -> str:
    """Return a subquery adding the JSON type of column `text` and, for objects, keys and values in reverse order."""
    return f"""(
        SELECT *, list_reverse(json_keys(object)) AS names, list_reverse(json_extract(object, '$.*')) AS contents
        FROM (SELECT *, {json_kind("text")} AS kind, if(kind = 'object', text, NULL) AS object FROM {source}))"""


def member(name: str) -> str:
    """Return SQL that extracts a JSON field of a `parsed` row as text; null if it is missing or null."""
    return f"(contents[list_position(names, {name})] ->> '$')"


def parse_integer(text: str, sql_type: str) -> str:
    """Return SQL that casts text to an integer; null unless it is digits with an optional minus sign and in range."""
    return f"if(regexp_full_match({text}, '-?[0-9]+'), try_cast({text} AS {sql_type}), NULL)"


def decode_employee_fields(source: str) -> str:
    """Return a subquery decoding `text` into the six employee fields, the first invalid `field_name`, and `valid`."""
    field_exprs = ", ".join(
        f"{member(repr(name))} AS {name}_text" for name in EMPLOYEE_COLUMNS.split(", ")
    )
    return f"""(
        SELECT *, {parse_integer("id_text", "BIGINT")} AS id, name_text AS name, password_text AS password,
               {parse_integer("age_text", "INTEGER")} AS age, {parse_integer("salary_text", "INTEGER")} AS salary,
               department_text AS department,
               CASE WHEN id_text IS NOT NULL AND id IS NULL THEN 'id'
                    WHEN age_text IS NOT NULL AND age IS NULL THEN 'age'
                    WHEN salary_text IS NOT NULL AND salary IS NULL THEN 'salary' END AS field_name,
               kind = 'object' AND field_name IS NULL AS valid
        FROM (SELECT *, {field_exprs} FROM {parsed(source)}))"""


MESSAGES_CTE = f"""messages AS (
    SELECT *, try(decode(msg_value)) AS text, {floor_time("log_time", 5)} AS window_start,
           {floor_time("log_time", 60)} AS minute_start, octet_length(msg_value) AS size
    FROM (SELECT DISTINCT * FROM message_log))"""

EMPLOYEES_CTE = f"""{MESSAGES_CTE},
decoded AS {decode_employee_fields("messages")},
employees AS (SELECT * FROM decoded WHERE topic = 'employees'),
records AS (SELECT * FROM employees WHERE valid)"""

COMMITS_CTE = """commits AS (
    SELECT group_id, topic, log_partition, committed_at, max(next_offset) AS next_offset
    FROM group_offsets WHERE next_offset IS NOT NULL GROUP BY ALL),
saved AS (
    SELECT group_id, topic, log_partition, arg_max(next_offset, committed_at) AS saved_offset
    FROM commits GROUP BY ALL)"""

COVERAGE_CTE = """covers AS (
    SELECT m.topic, m.log_partition, m.log_offset, r.query_id, r.batch_id, r.planned_at, l.committed_at
    FROM messages m
    JOIN batch_ranges r ON r.topic = m.topic AND r.log_partition = m.log_partition
                       AND m.log_offset >= r.from_offset AND m.log_offset < r.until_offset
    LEFT JOIN load_ledger l USING (query_id, batch_id))"""

ATTEMPTS_CTE = """attempts AS (
    SELECT query_id, batch_id, attempt, min(event_time) AS started_at, max(event_time) AS ended_at,
           list(phase) AS phases, coalesce(sum(row_count) FILTER (phase = 'write'), 0)::BIGINT AS rows_written,
           min(event_time) FILTER (phase = 'begin') AS begin_time,
           min(event_time) FILTER (phase = 'commit') AS commit_time,
           (query_id, batch_id) IN (SELECT (query_id, batch_id) FROM load_ledger) AS batch_in_ledger
    FROM (SELECT DISTINCT * FROM txn_events) GROUP BY query_id, batch_id, attempt)"""
