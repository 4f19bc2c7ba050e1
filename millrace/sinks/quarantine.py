"""The shared quarantine (dead-letter) table for records that jobs cannot load."""

from pyspark.sql import DataFrame

from millrace.schemas import POSITION_KEYS, POSITION_SCHEMA
from millrace.sinks.store import Table

# item_no is null when a whole message is quarantined, and set for a single rejected element of a record array.
QUARANTINE = Table(
    "quarantine",
    f"{POSITION_SCHEMA}, item_no INT, log_time TIMESTAMP, reason STRING, field_name STRING, msg_value BINARY",
)


def to_quarantine_rows(decoded_df: DataFrame) -> DataFrame:
    """Select the invalid decoded messages and project them to the quarantine schema."""
    return decoded_df.filter("NOT valid").selectExpr(
        *POSITION_KEYS,
        "CAST(NULL AS INT) AS item_no",
        "log_time",
        "reason",
        "field_name",
        "msg_value",
    )
