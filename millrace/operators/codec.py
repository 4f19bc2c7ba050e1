"""Serialize typed records to JSON messages and back. Works on both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from millrace.functions import json_text
from millrace.functions.sql import identifier, literal, struct_of
from millrace.schemas import Schema, as_struct

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = f"""map('ignoreNullFields', 'true', 'timeZone', 'UTC',
    'timestampFormat', {literal(_TIME_FORMAT + "XXX")}, 'timestampNTZFormat', {literal(_TIME_FORMAT)})"""
_INTEGER_PATTERN = r"^-?[0-9]+\z"


def to_json_bytes(fields: Sequence[str]) -> str:
    """Return SQL that serializes columns as a compact UTF-8 JSON object, with keys sorted and nulls omitted."""
    return f"CAST(to_json({struct_of(*map(identifier, sorted(fields)))}, {_JSON_OPTIONS}) AS BINARY)"


def encode(records: DataFrame, key_fields: Sequence[str] = ()) -> DataFrame:
    """Encode each record as a message (msg_key, msg_value). The key is null unless `key_fields` is given."""
    key_expr = to_json_bytes(key_fields) if key_fields else "CAST(NULL AS BINARY)"
    return records.selectExpr(
        f"{key_expr} AS msg_key", f"{to_json_bytes(records.columns)} AS msg_value"
    )


def decode(messages: DataFrame, schema: Schema, column: str = "msg_value") -> DataFrame:
    """Parse each message's value as a record of the given schema. Invalid messages are kept and never raise.

    JSON members match fields by exact name, and the last occurrence of a duplicate name is used. Missing members
    become null and extra members are ignored. Four columns are added:

    record      the fields, as a struct
    valid       whether the value is a single JSON object whose members all convert to their field types
    reason      the rejection reason: null_value, bad_encoding, bad_json, not_object or bad_field
    field_name  the first field that fails conversion
    """
    fields = as_struct(schema).fields
    json_expr = f"CAST({column} AS STRING)"
    members = [f"members.m{index}" for index in range(len(fields))]
    values = [
        cast_member(member, json_expr, field) for member, field in zip(members, fields)
    ]
    struct_args = ", ".join(
        f"{literal(field.name)}, {value}" for field, value in zip(fields, values)
    )
    field_checks = [
        f"IF({member} IS NOT NULL AND {value} IS NULL, {literal(field.name)}, NULL)"
        for field, member, value in zip(fields, members, values)
        if not isinstance(field.dataType, StringType)
    ]
    first_invalid_field = (
        f"coalesce({', '.join([*field_checks, 'CAST(NULL AS STRING)'])})"
    )
    reason = rejection_reason(column)
    return (
        messages.selectExpr(
            "*",
            f"{json_text.parse_object_members(column, [field.name for field in fields])} AS members",
        )
        .selectExpr(
            "*",
            f"named_struct({struct_args}) AS record",
            f"{first_invalid_field} AS field_name",
        )
        .selectExpr(
            "* EXCEPT (members)",
            "members IS NOT NULL AND field_name IS NULL AS valid",
            f"{reason} AS reason",
        )
    )


def extract_nested_object(df: DataFrame, column: str, name: str) -> DataFrame:
    """Replace each JSON object in a string column with its member `name`, or null if that member is not an object."""
    is_quoted = json_text.member_holds_quoted_object("outer.m0", column, name)
    nested_expr = f"IF(startswith(outer.m0, '{{') AND NOT {is_quoted}, {json_text.member_text('outer.m0', column, name)}, NULL)"
    parsed = df.selectExpr(
        "*", f"{json_text.parse_object_members(column, [name])} AS outer"
    )
    return parsed.selectExpr(
        f"* EXCEPT ({column}, outer)", f"{nested_expr} AS {column}"
    )


def rejection_reason(column: str) -> str:
    """Return SQL for a value's rejection reason, null if valid. Requires the `members` and `field_name` columns."""
    text_expr = json_text.decode_utf8(column)
    return f"""CASE WHEN members IS NOT NULL THEN IF(field_name IS NULL, NULL, 'bad_field')
                    WHEN {column} IS NULL THEN 'null_value'
                    WHEN {text_expr} IS NULL THEN 'bad_encoding'
                    WHEN {json_text.is_json(text_expr)} THEN 'not_object'
                    ELSE 'bad_json' END"""


def cast_member(member: str, json_expr: str, field: StructField) -> str:
    """Return SQL that casts a parsed JSON member to its field's type, yielding null on failure."""
    type_sql = _type_sql(field.dataType)
    exact_text = json_text.member_text(member, json_expr, field.name)
    match field.dataType:
        case StringType():
            return exact_text
        case VarcharType(length=length):
            return f"IF(char_length({exact_text}) <= {length}, {exact_text}, NULL)"
        case IntegralType():
            return f"IF({member} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({member} AS {type_sql}), NULL)"
        case BooleanType():
            return f"CASE {member} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case BinaryType():
            return f"try_to_binary({member}, 'base64')"
        case DecimalType():
            return f"try_cast({exact_text} AS {type_sql})"
        case ArrayType() | MapType() | StructType():
            wrapped = f"""concat('{{"value":', {exact_text}, '}}')"""
            schema = f"value {type_sql}, broken STRING"
            parsed = json_text.parse(
                wrapped, schema, member, columnNameOfCorruptRecord="broken"
            )
            validated = f"transform(array({parsed}), parsed -> IF(parsed.broken IS NULL, parsed.value, NULL))[0]"
            return f"IF({json_text.is_json(member)}, {validated}, NULL)"
        case _:
            return f"try_cast({member} AS {type_sql})"


def _type_sql(data_type: DataType) -> str:
    match data_type:
        case StructType():
            fields = ", ".join(
                f"{identifier(field.name)}: {_type_sql(field.dataType)}"
                for field in data_type
            )
            return f"STRUCT<{fields}>"
        case ArrayType():
            return f"ARRAY<{_type_sql(data_type.elementType)}>"
        case MapType():
            return (
                f"MAP<{_type_sql(data_type.keyType)}, {_type_sql(data_type.valueType)}>"
            )
        case _:
            return data_type.simpleString()
