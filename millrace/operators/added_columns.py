"""Optional columns extracted from JSON members at any depth, for fields that producers add after a load has started."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from millrace.functions import json_text
from millrace.functions.sql import identifier
from millrace.operators.codec import extract_nested_object, cast_member


class AddedColumn(NamedTuple):
    """A column's name, its SQL type, and the JSON path to its value."""

    name: str
    sql_type: str
    path: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> AddedColumn:
        """From NAME:TYPE:PATH, such as site_floor:INT:site/floor."""
        name, sql_type, path = text.split(":", 2)
        return cls(name, sql_type, tuple(path.split("/")))


def to_struct_type(columns: Sequence[AddedColumn]) -> StructType:
    """Convert the column definitions to a StructType."""
    return StructType(
        [
            StructField(column.name, DataType.fromDDL(column.sql_type))
            for column in columns
        ]
    )


def extend_records(decoded: DataFrame, columns: Sequence[AddedColumn]) -> DataFrame:
    """Extract the columns from msg_value and append them to the `record` struct.

    A value is null if its path crosses a non-object, or if it is missing, null or invalid for the column type. Each
    parent object is parsed once for all of its columns.
    """
    by_parent = defaultdict(list)
    for column, field in zip(columns, to_struct_type(columns)):
        by_parent[column.path[:-1]].append(
            (column.name, StructField(column.path[-1], field.dataType))
        )
    for parent_path, fields in by_parent.items():
        df = decoded.selectExpr("*", f"{json_text.decode_utf8('msg_value')} AS parent")
        for name in parent_path:
            df = extract_nested_object(df, "parent", name)
        names = sorted({member.name for _, member in fields})
        value_exprs = ", ".join(
            f"{cast_member(f'members.m{names.index(member.name)}', 'parent', member)} AS {identifier(name)}"
            for name, member in fields
        )
        decoded = df.selectExpr(
            "*", f"{json_text.parse_object_members('parent', names)} AS members"
        ).selectExpr(
            "* EXCEPT (parent, members, record)",
            f"struct(record.*, {value_exprs}) AS record",
        )
    return decoded
