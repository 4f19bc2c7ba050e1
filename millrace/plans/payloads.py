"""Plans that decode and profile message payloads."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.envelopes import add_envelopes
from millrace.operators.messages import deduplicate_messages, decode_valid_records
from millrace.operators.windows import assign_windows
from millrace.plans.wiring import TOPIC, message_log
from millrace.reports.payloads import check_column_compatibility, detect_schema_drift
from millrace.schemas import EMPLOYEE_SCHEMA, EMPLOYEE_FIELDS, POSITION_KEYS
from millrace.sources.tables import read_table


def decode_envelopes(spark: SparkSession, data: str) -> DataFrame:
    """Wrap each message's key and value, which may be arbitrary JSON, in an envelope with its log position."""
    messages = deduplicate_messages(message_log(spark, data).read())
    return add_envelopes(messages).select(
        *POSITION_KEYS, "key_kind", "value_kind", "envelope"
    )


def decode_records(spark: SparkSession, data: str) -> DataFrame:
    """Decode each valid employee message into a typed record with its log position and window."""
    records = assign_windows(
        decode_valid_records(
            deduplicate_messages(message_log(spark, data).read(TOPIC)), EMPLOYEE_SCHEMA
        )
    )
    return records.select(
        "log_partition", "log_offset", "log_time", "window_start", *EMPLOYEE_FIELDS
    )


def payload_schema_drift(spark: SparkSession, data: str) -> DataFrame:
    """Report every field producers send, including nested ones, with its types and whether it is loaded."""
    return detect_schema_drift(
        message_log(spark, data).read(), read_table(spark, data, "sink_columns")
    )


def column_fit_report(spark: SparkSession, data: str) -> DataFrame:
    """Dry-run the load, checking each configured column against the values it would receive from the log."""
    return check_column_compatibility(
        message_log(spark, data).read(), read_table(spark, data, "sink_columns")
    )
