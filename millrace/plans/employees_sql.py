"""DuckDB reference queries for the plans in `employees`."""

from millrace.plans.common_sql import (
    EMPLOYEES_CTE,
    LOG_ORDER,
    LOG_ORDER_DESC,
    EMPLOYEE_COLUMNS,
)

UPSERT_LATEST_EMPLOYEES_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT {EMPLOYEE_COLUMNS}, log_partition, log_offset, log_time FROM records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LOG_ORDER_DESC}) = 1
"""

UPSERT_WITH_DELETES_SQL = f"""
WITH feed AS (SELECT DISTINCT {EMPLOYEE_COLUMNS} FROM employee_feed),
stored AS (SELECT {EMPLOYEE_COLUMNS} FROM employee_target WHERE id IS NOT NULL),
differing AS ((FROM feed EXCEPT ALL FROM stored) UNION ALL (FROM stored EXCEPT ALL FROM feed))
SELECT *, CASE WHEN id NOT IN (SELECT id FROM differing) THEN 'kept'
               WHEN id IN (SELECT id FROM stored) THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM feed
UNION ALL
SELECT {EMPLOYEE_COLUMNS}, 'kept' FROM employee_target WHERE id IS NULL
"""

LIVE_DEPARTMENT_TOTALS_SQL = f"""
SELECT department, count(*) AS headcount, count(salary) AS paid_count, coalesce(sum(salary), 0)::BIGINT AS salary_sum
FROM ({UPSERT_LATEST_EMPLOYEES_SQL}) GROUP BY ALL
"""

CLASSIFY_INCOMING_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT log_partition, log_offset, id, (SELECT count(*) FROM employee_target t WHERE t.id = r.id) AS target_rows,
       CASE WHEN id IS NULL THEN 'no_id' WHEN NOT EXISTS (FROM employee_target t WHERE t.id = r.id) THEN 'new'
            WHEN json_array({EMPLOYEE_COLUMNS}) IN (SELECT json_array({EMPLOYEE_COLUMNS}) FROM employee_target) THEN 'same'
            ELSE 'changed' END AS verdict
FROM records r
"""

EMPLOYEE_HISTORY_SQL = f"""
WITH {EMPLOYEES_CTE},
marked AS (
    SELECT *, json_array({EMPLOYEE_COLUMNS}) IS DISTINCT FROM
              lag(json_array({EMPLOYEE_COLUMNS})) OVER (PARTITION BY id ORDER BY {LOG_ORDER}) AS changed
    FROM records WHERE id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY {LOG_ORDER}) AS version_no FROM marked)
SELECT id, version_no, name, password, age, salary, department, min(log_time) AS valid_from,
       lead(min(log_time)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS message_count
FROM numbered GROUP BY version_no, {EMPLOYEE_COLUMNS}
"""

MERGE_FEED_INTO_TARGET_SQL = """
WITH agreed AS (SELECT * FROM (SELECT DISTINCT * FROM employee_feed) QUALIFY count(*) OVER (PARTITION BY id) = 1)
SELECT *, 'kept' AS merge_action FROM employee_target ANTI JOIN agreed USING (id)
UNION ALL
SELECT *, if(EXISTS (FROM employee_target t WHERE t.id = agreed.id), 'replaced', 'inserted') FROM agreed
"""

DEDUPE_TARGET_SQL = f"""
SELECT {EMPLOYEE_COLUMNS}, count(*) AS copy_count, if(id IS NULL, NULL, count(*) OVER (PARTITION BY id)) AS id_variants
FROM employee_target GROUP BY {EMPLOYEE_COLUMNS}
"""

LINKED_EMPLOYEE_IDS_SQL = """
WITH RECURSIVE logins AS (
    SELECT DISTINCT id, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS login
    FROM (FROM employee_feed UNION ALL FROM employee_target) WHERE id IS NOT NULL),
spokes AS (SELECT id, min(id) OVER (PARTITION BY login) AS hub FROM logins WHERE login != ''),
links AS (SELECT id, hub AS other FROM spokes UNION SELECT hub, id FROM spokes),
reached AS (
    SELECT id, id AS origin FROM logins ANTI JOIN (FROM spokes WHERE hub < id) USING (id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin)
SELECT id, min(origin) AS account_id, count(*) OVER (PARTITION BY min(origin)) AS account_size FROM reached GROUP BY id
"""
