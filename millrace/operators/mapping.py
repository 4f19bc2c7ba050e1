"""Per-topic column mappings, applied to messages from all topics in a single parse."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField

from millrace.functions import json_text
from millrace.functions.sql import literal
from millrace.operators.codec import cast_member

_INTEGER_TYPES = {"INTEGER": IntegerType(), "BIGINT": LongType()}
_MAX_COLUMNS = 10_000
_TEXT = "CAST(msg_value AS STRING)"


class SinkColumn(NamedTuple):
    """A sink column populated from a JSON member. Types other than INTEGER and BIGINT are treated as strings."""

    name: str
    sql_type: str
    max_chars: int | None = None

    @property
    def is_text(self) -> bool:
        return self.sql_type not in _INTEGER_TYPES

    @property
    def field(self) -> StructField:
        return StructField(self.name, _INTEGER_TYPES.get(self.sql_type, StringType()))


@dataclass(frozen=True)
class TopicMapping:
    """The ordered sink columns of each mapped topic."""

    topics: Mapping[str, Sequence[SinkColumn]]

    @classmethod
    def from_table(cls, sink_columns: DataFrame) -> TopicMapping:
        """Load the configuration table. It is inlined into the query plan, so an oversized table is rejected."""
        rows = sink_columns.orderBy("topic", "field_no", "field_name").take(
            _MAX_COLUMNS + 1
        )
        if len(rows) > _MAX_COLUMNS:
            raise ValueError(
                f"One job can map at most {_MAX_COLUMNS} columns; split the topics between jobs."
            )
        topics = defaultdict(list)
        for row in rows:
            topics[row.topic].append(
                SinkColumn(row.field_name, row.sql_type, row.max_chars)
            )
        return cls(dict(topics))

    def parse(self, messages: DataFrame) -> DataFrame:
        """Add the `members` column used by `per_column`. It is null unless the value is a single JSON object."""
        return messages.selectExpr(
            "*",
            f"{json_text.parse_object_members('msg_value', self._names())} AS members",
        )

    def per_column(
        self, build_element: Callable[[SinkColumn, str, str], str], element_type: str
    ) -> str:
        """Return SQL for an array with one element per column of a message's topic, null for unmapped topics.

        `build_element` receives the column, SQL for its parsed member, and SQL for that member cast to the column type.
        """
        members = {
            name: f"members.m{index}" for index, name in enumerate(self._names())
        }

        def build_column_expr(column: SinkColumn) -> str:
            return build_element(
                column,
                members[column.name],
                cast_member(members[column.name], _TEXT, column.field),
            )

        topic_exprs = [
            f"IF(topic = {literal(topic)}, array({', '.join(map(build_column_expr, columns))}), NULL)"
            for topic, columns in self.topics.items()
        ]
        return f"coalesce({', '.join([*topic_exprs, f'CAST(NULL AS ARRAY<{element_type}>)'])})"

    def _names(self) -> list[str]:
        return sorted(
            {column.name for columns in self.topics.values() for column in columns}
        )
