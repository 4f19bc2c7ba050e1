"""DuckDB reference queries for the plans in `publishing` that do not depend on random data or partition assignment."""

from millrace.plans.common_sql import MESSAGES_CTE, LOG_ORDER_DESC, EMPLOYEE_COLUMNS

FEED_TO_TARGET_SQL = f"SELECT {EMPLOYEE_COLUMNS} FROM employee_feed"

REPLICATE_EVENTS_SQL = "SELECT * FROM events"

PUBLISH_FEED_CHANGES_SQL = """
SELECT if(EXISTS (FROM employee_target t WHERE t.id = changed.id), 'update', 'insert') AS change_kind, *
FROM (FROM employee_feed EXCEPT FROM employee_target) changed
UNION ALL BY NAME
SELECT DISTINCT 'delete' AS change_kind, id FROM employee_target ANTI JOIN employee_feed USING (id) WHERE id IS NOT NULL
"""

COMPACT_LOG_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, log_partition, log_offset, log_time, size AS value_bytes,
       if(msg_key IS NULL, 0, count(*) OVER (PARTITION BY topic, msg_key) - 1) AS superseded_count
FROM messages
QUALIFY msg_key IS NULL
     OR (row_number() OVER (PARTITION BY topic, msg_key ORDER BY {LOG_ORDER_DESC}) = 1 AND msg_value IS NOT NULL)
"""
