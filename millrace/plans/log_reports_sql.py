"""DuckDB reference queries for the plans in `log_reports`."""

from millrace.plans.common_sql import COMMITS_CTE, MESSAGES_CTE

PARTITION_HEALTH_SQL = f"""
WITH {MESSAGES_CTE},
delivered AS (SELECT topic, log_partition, count(*) AS deliveries FROM message_log GROUP BY ALL)
SELECT topic, log_partition, count(*) AS message_count, deliveries - count(*) AS redelivered_rows,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - count(*) AS missing_offsets, coalesce(sum(size), 0)::BIGINT AS value_bytes,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS skew
FROM messages JOIN delivered USING (topic, log_partition) GROUP BY topic, log_partition, deliveries
"""

OFFSET_GAPS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, log_partition, lag(log_offset) OVER offsets + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - first_missing AS missing_count, lag(log_time) OVER offsets AS time_before, log_time AS time_after
FROM messages WINDOW offsets AS (PARTITION BY topic, log_partition ORDER BY log_offset) QUALIFY missing_count > 0
"""

OFFSETS_FOR_TIMES_SQL = f"""
WITH {MESSAGES_CTE},
seeks AS (
    SELECT topic, log_partition, minutes.minute_start,
           coalesce(min(log_offset) FILTER (log_time >= minutes.minute_start), max(log_offset) + 1) AS seek_offset
    FROM (SELECT DISTINCT topic, minute_start FROM messages) minutes JOIN messages USING (topic) GROUP BY ALL)
SELECT seeks.*, count(*) FILTER (log_offset >= seek_offset AND log_time < seeks.minute_start) AS older_count
FROM seeks JOIN messages USING (topic, log_partition) GROUP BY ALL
"""

IDLE_INTERVALS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, window_start + INTERVAL 5 SECOND AS idle_start,
       lead(window_start) OVER (PARTITION BY topic ORDER BY window_start) AS idle_end,
       (epoch_us(idle_end) - epoch_us(idle_start)) // 5000000 AS empty_windows
FROM (SELECT DISTINCT topic, window_start FROM messages) QUALIFY empty_windows > 0
"""

LATENESS_LOSS_CURVE_SQL = f"""
WITH {MESSAGES_CTE},
trailing_by AS (
    SELECT topic, window_start,
           epoch_us(max(log_time) OVER (PARTITION BY topic, log_partition ORDER BY log_offset))
           - epoch_us(log_time) AS lag
    FROM messages)
SELECT topic, wait_seconds, count(*) AS message_count, count(*) FILTER (is_late) AS late_count,
       late_count / message_count AS late_share, count(DISTINCT window_start) FILTER (is_late) AS windows_affected
FROM (SELECT *, lag > wait_seconds * 1000000::BIGINT AS is_late
      FROM (SELECT *, unnest([0, 5, 10, 30, 100, 600, 3600]) AS wait_seconds FROM trailing_by))
GROUP BY topic, wait_seconds
"""

LOG_START_POSITIONS_SQL = f"""
WITH {MESSAGES_CTE}, {COMMITS_CTE}
SELECT group_id, topic, log_partition, saved_offset, max(log_offset) + 1 AS end_offset,
       CASE WHEN saved_offset IS NULL THEN 'missing' WHEN saved_offset < min(log_offset) THEN 'expired'
            WHEN saved_offset > end_offset THEN 'ahead' ELSE 'saved' END AS start_rule,
       if(start_rule = 'saved', saved_offset, end_offset) AS start_offset,
       if(start_rule = 'saved', count(*) FILTER (log_offset >= saved_offset), 0) AS backlog_count,
       if(start_rule IN ('missing', 'expired'), count(*), 0) AS skipped_count
FROM (SELECT DISTINCT group_id, topic FROM group_offsets) JOIN messages USING (topic)
LEFT JOIN saved USING (group_id, topic, log_partition)
GROUP BY group_id, topic, log_partition, saved_offset
"""

RETENTION_FLOORS_SQL = f"""
WITH {MESSAGES_CTE},
slowest AS (
    SELECT topic, log_partition, min(saved_offset) AS floor_offset, count(*) AS readers,
           first(group_id ORDER BY saved_offset, group_id) AS slowest_group
    FROM ({LOG_START_POSITIONS_SQL}) WHERE start_rule = 'saved' GROUP BY ALL)
SELECT topic, log_partition, min(log_offset) AS first_offset, coalesce(floor_offset, first_offset) AS keep_from_offset,
       coalesce(readers, 0) AS reader_count, slowest_group,
       count(*) FILTER (log_offset < floor_offset) AS trimmable_count
FROM messages LEFT JOIN slowest USING (topic, log_partition)
GROUP BY topic, log_partition, floor_offset, readers, slowest_group
"""

CONSUMER_LAG_HISTORY_SQL = f"""
WITH {MESSAGES_CTE}, {COMMITS_CTE},
ends AS (
    SELECT DISTINCT topic, log_partition, log_time,
           max(log_offset) OVER (PARTITION BY topic, log_partition ORDER BY log_time) + 1 AS end_offset
    FROM messages)
SELECT c.*, end_offset, if(end_offset < next_offset, 0, end_offset - next_offset) AS lag_offsets,
       greatest(epoch_us(committed_at) - epoch_us(m.log_time), 0) AS lag_micros
FROM commits c
ASOF LEFT JOIN ends e ON e.topic = c.topic AND e.log_partition = c.log_partition AND c.committed_at >= e.log_time
ASOF LEFT JOIN messages m ON m.topic = c.topic AND m.log_partition = c.log_partition AND c.next_offset <= m.log_offset
"""

OFFSET_REWINDS_SQL = f"""
WITH {MESSAGES_CTE}, {COMMITS_CTE},
rewinds AS (
    SELECT group_id, topic, log_partition, committed_at,
           lag(next_offset) OVER (PARTITION BY group_id, topic, log_partition ORDER BY committed_at) AS previous_offset,
           next_offset
    FROM commits QUALIFY next_offset < previous_offset)
SELECT *,
       (SELECT count(*) FROM messages m
        WHERE m.topic = r.topic AND m.log_partition = r.log_partition
          AND m.log_offset >= r.next_offset AND m.log_offset < r.previous_offset) AS replayed_count,
       (SELECT min(c.committed_at) FROM commits c
        WHERE c.group_id = r.group_id AND c.topic = r.topic AND c.log_partition = r.log_partition
          AND c.committed_at > r.committed_at AND c.next_offset >= r.previous_offset) AS caught_up_at
FROM rewinds r
"""
