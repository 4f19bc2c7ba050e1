"""Schemaless JSON envelopes that hold a message's key, value and log position."""

from pyspark.sql import DataFrame

from millrace.functions import json_text
from millrace.operators.codec import decode
from millrace.schemas import Schema


def add_envelopes(messages: DataFrame) -> DataFrame:
    """Add key_kind, value_kind and envelope. The envelope is null if the key or the value is invalid JSON.

    The key and value are embedded verbatim to preserve numeric precision. A null key or value is omitted.
    """
    envelope_expr = """concat(
        '{', coalesce(concat('"key":', CAST(msg_key AS STRING), ','), ''),
        coalesce(concat('"value":', CAST(msg_value AS STRING), ','), ''),
        '"metadata":', to_json(named_struct('offset', log_offset, 'topic', topic, 'partition', log_partition)), '}')"""
    return messages.selectExpr(
        "*",
        f"{json_text.json_kind('msg_key')} AS key_kind",
        f"{json_text.json_kind('msg_value')} AS value_kind",
    ).selectExpr(
        "*",
        f"IF('invalid' IN (key_kind, value_kind), NULL, {envelope_expr}) AS envelope",
    )


def unwrap(df: DataFrame, schema: Schema, column: str = "envelope") -> DataFrame:
    """Decode each envelope's value into `record` and add a `status`: ok, bad_envelope, no_value or invalid."""
    parsed = df.selectExpr(
        "*", f"{json_text.parse_object_members(column, ['value'])} AS opened"
    ).selectExpr(
        "*", f"{json_text.member_text('opened.m0', column, 'value')} AS enclosed"
    )
    is_quoted = json_text.member_holds_quoted_object("enclosed", column, "value")
    status_expr = f"""CASE WHEN opened IS NULL THEN 'bad_envelope' WHEN enclosed IS NULL THEN 'no_value'
                      WHEN NOT valid OR {is_quoted} THEN 'invalid' ELSE 'ok' END"""
    return (
        decode(parsed, schema, "enclosed")
        .selectExpr(*df.columns, "record", f"{status_expr} AS status")
        .selectExpr(*df.columns, "status", "IF(status = 'ok', record, NULL) AS record")
    )
