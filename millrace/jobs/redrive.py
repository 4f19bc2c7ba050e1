"""Reprocess quarantined messages whose errors can be repaired automatically."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit

from millrace.functions import json_text
from millrace.operators.codec import decode
from millrace.runtime import materialize
from millrace.schemas import (
    EMPLOYEE_SCHEMA,
    POSITION_KEYS,
    POSITION_SCHEMA,
    Schema,
    as_struct,
)
from millrace.sinks.quarantine import QUARANTINE
from millrace.sinks.store import WriteMode, Store, Table


def redrive(
    store: Store, schema: Schema = EMPLOYEE_SCHEMA, charset: str = "gbk"
) -> Table:
    """Move repairable messages from the store's quarantine to its `redriven` table, and return that table.

    recode  decode the bytes using the legacy character set
    unwrap  extract the content of a JSON string
    split   explode a JSON array; elements that are still invalid replace the original message in the quarantine

    At most one repair applies to a message. Both tables are updated atomically, so a rerun is a no-op.
    """
    target = Table(
        "redriven", as_struct(f"{POSITION_SCHEMA}, item_no INT, repair STRING", schema)
    )
    quarantine = store.read(QUARANTINE)
    decoded = materialize(
        decode(
            _build_repair_candidates(quarantine.filter("item_no IS NULL"), charset),
            schema,
        )
    )
    resolved_positions = (
        decoded.filter("valid OR repair = 'split'").select(*POSITION_KEYS).distinct()
    )
    invalid_elements = decoded.filter("NOT valid AND repair = 'split'").select(
        *quarantine.columns
    )
    remaining = quarantine.join(
        resolved_positions, list(POSITION_KEYS), "left_anti"
    ).unionByName(invalid_elements)
    store.commit(
        {
            target: decoded.filter("valid").selectExpr(
                *POSITION_KEYS, "item_no", "repair", "record.*"
            ),
            replace(QUARANTINE, mode=WriteMode.REPLACE): remaining,
        }
    )
    return target


def _build_repair_candidates(messages: DataFrame, charset: str) -> DataFrame:
    metadata_columns = [*POSITION_KEYS, "log_time"]
    payload_expr = "CAST(msg_value AS STRING)"
    encoding_repairs = messages.filter("reason = 'bad_encoding'").select(
        *metadata_columns,
        lit("recode").alias("repair"),
        array(_decode_charset("msg_value", charset)).alias("texts"),
    )
    repair_expr = f"CASE {json_text.json_kind('msg_value')} WHEN 'string' THEN 'unwrap' WHEN 'array' THEN 'split' END"
    texts_expr = f"""CASE repair WHEN 'unwrap' THEN array({json_text.string_content(payload_expr)})
                            WHEN 'split' THEN {json_text.array_elements(payload_expr)} END"""
    json_repairs = (
        messages.filter("reason = 'not_object'")
        .selectExpr("*", f"{repair_expr} AS repair")
        .selectExpr(*metadata_columns, "repair", f"{texts_expr} AS texts")
    )
    return (
        encoding_repairs.unionByName(json_repairs)
        .selectExpr(*metadata_columns, "repair", "posexplode(texts) AS (item_no, text)")
        .selectExpr("* EXCEPT (text)", "CAST(text AS BINARY) AS msg_value")
    )


def _decode_charset(column: str, charset: str) -> Column:
    """Decode bytes to text, returning null if malformed. Spark's built-in `decode` supports only a few charsets."""

    def try_decode(value: bytes) -> str | None:
        try:
            return value.decode(charset)
        except UnicodeDecodeError:
            return None

    @arrow_udf("string")
    def decode_charset(values: pa.Array) -> pa.Array:
        return pa.array(
            [try_decode(value) for value in values.to_pylist()], pa.string()
        )

    return decode_charset(column)
