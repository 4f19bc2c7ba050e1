"""Reports that compare message payloads with the configured sink columns."""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline

from millrace.functions import json_text
from millrace.functions.sql import literal
from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.operators.mapping import SinkColumn, TopicMapping
from millrace.operators.messages import deduplicate_messages
from millrace.operators.offsets import bitmaps
from millrace.schemas import POSITION_KEYS

_VALUE_TEXT_EXPR = "CAST(msg_value AS STRING)"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def detect_schema_drift(messages: DataFrame, sink_columns: DataFrame) -> DataFrame:
    """Report every JSON path and type per topic, with its message count, first and last seen times and mapping status.

    Covers object payloads at any nesting depth. Messages are pre-aggregated by JSON skeleton, so Python only traverses
    the few distinct shapes that producers send.
    """
    message_shapes = messages.filter(json_text.is_object("msg_value")).selectExpr(
        *POSITION_KEYS, "log_time", f"{json_text.skeleton(_VALUE_TEXT_EXPR)} AS shape"
    )
    time_range_aggs = {"first_seen": "min(first_seen)", "last_seen": "max(last_seen)"}
    offset_bitmaps = bitmaps(
        message_shapes, "shape", first_seen="min(log_time)", last_seen="max(log_time)"
    )
    shape_stats = summarize(
        offset_bitmaps,
        ["topic", "shape"],
        message_count="sum(bit_count(offset_bits))",
        **time_range_aggs,
    )
    extract_paths_udf = arrow_udf(
        _extract_paths_batch, "ARRAY<STRUCT<json_path: STRING, json_type: STRING>>"
    )
    path_stats = summarize(
        shape_stats.select("*", inline(extract_paths_udf("shape"))),
        ["topic", "json_path", "json_type"],
        message_count="sum(message_count)",
        **time_range_aggs,
    )
    mapped_paths = sink_columns.selectExpr(
        "topic", "concat('/', field_name) AS json_path", "true AS is_mapped"
    )
    return lookup_join(path_stats, mapped_paths, ["topic", "json_path"]).fillna(
        {"is_mapped": False}
    )


def check_column_compatibility(
    messages: DataFrame, sink_columns: DataFrame
) -> DataFrame:
    """Report each sink column's absent, null and incompatible counts and maximum length in its topic's JSON objects."""
    mapping = TopicMapping.from_table(sink_columns)
    checks_expr = mapping.per_column(
        _build_column_check, "STRUCT<field_name: STRING, state: STRING, chars: BIGINT>"
    )
    json_objects = mapping.parse(
        messages.filter(col("topic").isin(*mapping.topics))
    ).filter("members IS NOT NULL")
    count_aggs = {
        f"{state}_count": f"count_if(state = '{state}')"
        for state in ("absent", "null", "unfit")
    }
    column_stats = summarize(
        deduplicate_messages(
            json_objects.selectExpr(*POSITION_KEYS, f"{checks_expr} AS checks")
        ).selectExpr("topic", "inline(checks)"),
        ["topic", "field_name"],
        object_count="count(*)",
        **count_aggs,
        longest_chars="max(chars)",
    )
    configured_fields = sink_columns.select("topic", "field_name")
    return lookup_join(
        configured_fields, column_stats, configured_fields.columns
    ).fillna(0, ["object_count", *count_aggs])


def _build_column_check(column: SinkColumn, member: str, value: str) -> str:
    name_literal = literal(column.name)
    length_expr = (
        f"CAST({f'char_length({value})' if column.is_text else 'NULL'} AS BIGINT)"
    )
    if column.is_text:
        incompatible_expr = (
            "false"
            if column.max_chars is None
            else f"{length_expr} > {column.max_chars}"
        )
    else:
        incompatible_expr = f"{value} IS NULL"
    state_expr = f"""CASE WHEN {member} IS NULL THEN IF({json_text.is_null_member(_VALUE_TEXT_EXPR, column.name)}, 'null', 'absent')
                     WHEN {incompatible_expr} THEN 'unfit' END"""
    return f"named_struct('field_name', {name_literal}, 'state', {state_expr}, 'chars', {length_expr})"


def _extract_paths_batch(shapes: pa.Array) -> pa.Array:
    path_type = pa.struct([("json_path", pa.string()), ("json_type", pa.string())])
    return pa.array(
        [list(_collect_paths(_parse_skeleton(shape))) for shape in shapes.to_pylist()],
        pa.list_(path_type),
    )


def _parse_skeleton(shape: str) -> dict:
    """Parse a JSON skeleton into nested containers iteratively, avoiding the recursion limit of `json.loads`."""
    root: list = []
    stack, key = [root], None
    for token in re.findall(r'"(?:[^"\\]|\\.)*":?|\w+|[^,]', shape):
        if token.endswith(":"):
            key = json.loads(token[:-1])
        elif token in "]}":
            stack.pop()
        else:
            value = {} if token == "{" else [] if token == "[" else json.loads(token)
            if isinstance(stack[-1], dict):
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            if token in "[{":
                stack.append(value)
    return root[0]


def _collect_paths(root: dict) -> set[tuple[bytes, str]]:
    paths, stack = set(), [("", root)]
    while stack:
        path, parent = stack.pop()
        for segment, value in (
            parent.items()
            if isinstance(parent, dict)
            else (("*", element) for element in parent)
        ):
            # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
            paths.add(
                (f"{path}/{segment}".encode(errors="replace"), _JSON_TYPES[type(value)])
            )
            if isinstance(value, dict | list):
                stack.append((f"{path}/{segment}", value))
    return paths
