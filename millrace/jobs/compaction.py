"""Log compaction: only the latest message per key is needed to rebuild a table."""

from pyspark.sql import DataFrame

from millrace.operators.grouping import get_latest_per_key
from millrace.operators.messages import deduplicate_messages
from millrace.schemas import LOG_ORDER, MESSAGE_SCHEMA
from millrace.sinks.store import WriteMode, Table

COMPACTED_LOG = Table(
    "compacted_log", f"{MESSAGE_SCHEMA}, superseded_count BIGINT", WriteMode.REPLACE
)


def compact(messages: DataFrame) -> DataFrame:
    """Keep all unkeyed messages and the latest per topic and key in log order, unless it is a tombstone (null value).

    Messages are unchanged except for an added superseded_count, the number of earlier messages with the same key.
    """
    keyed = deduplicate_messages(messages.filter("msg_key IS NOT NULL"))
    latest = get_latest_per_key(
        keyed, ["msg_key", "topic"], LOG_ORDER, superseded_count="count(*) - 1"
    )
    unkeyed = deduplicate_messages(messages.filter("msg_key IS NULL")).selectExpr(
        "*", "0L AS superseded_count"
    )
    return unkeyed.unionByName(latest.filter("msg_value IS NOT NULL"))
