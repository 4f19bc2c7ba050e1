"""Deduplicate log messages and decode them into records.

Deduplication requires a shuffle. Jobs that need only a few fields decode first to avoid shuffling payloads. Jobs that
need whole records deduplicate first, since records are no smaller than payloads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.operators.added_columns import AddedColumn, extend_records
from millrace.operators.codec import decode
from millrace.schemas import POSITION_KEYS, Schema


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Keep one row per log position. Messages are identified by position, never by content."""
    # Put the offset first because Spark sorts on a prefix of the first key, and most rows have the same topic.
    return df.dropDuplicates(
        [column for column in reversed(POSITION_KEYS) if column in df.columns]
    )


def decode_valid_records(
    messages: DataFrame, schema: Schema, *extra_exprs: str
) -> DataFrame:
    """Return the position, log time and decoded fields of valid messages, plus any extra SQL expressions."""
    return (
        decode(messages, schema)
        .filter("valid")
        .selectExpr(*POSITION_KEYS, "log_time", "record.*", *extra_exprs)
    )


def decode_for_load(
    messages: DataFrame, schema: Schema, added_columns: Sequence[AddedColumn] = ()
) -> DataFrame:
    """Decode messages for loading, keeping only the record for valid ones and only the raw bytes for invalid ones."""
    return extend_records(decode(messages, schema), added_columns).selectExpr(
        "* EXCEPT (record, msg_value)",
        "IF(valid, record, NULL) AS record",
        "IF(valid, NULL, msg_value) AS msg_value",
    )
