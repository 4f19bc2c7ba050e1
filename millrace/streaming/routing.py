"""A single ingestion job that routes each topic to a table defined by configuration."""

import re
import zlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions.sql import identifier, literal
from millrace.operators.codec import rejection_reason
from millrace.operators.mapping import SinkColumn, TopicMapping
from millrace.schemas import POSITION_KEYS, as_struct
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sinks.store import Store, Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob


@dataclass(frozen=True)
class RouteTopics(StreamJob):
    """Load each mapped topic into its own typed table. All tables and the quarantine commit atomically."""

    mapping: TopicMapping

    def table(self, topic: str) -> Table:
        """Return the topic's table. Names that need sanitizing get a checksum suffix to avoid collisions."""
        name = re.sub(r"[^a-z0-9_]", "_", topic.lower())
        suffix = "" if name == topic else f"_{zlib.crc32(topic.encode()):08x}"
        return Table(
            f"topic_{name}{suffix}",
            as_struct("log_partition INT, log_offset BIGINT", self._columns(topic)),
        )

    def expand(self, df: DataFrame) -> DataFrame:
        values_expr = self.mapping.per_column(
            lambda column, member, value: f"CAST({value} AS STRING)", "STRING"
        )
        invalid_fields_expr = self.mapping.per_column(
            _build_invalid_field_expr, "STRING"
        )
        reason_expr = (
            f"IF(field_values IS NULL, 'unmapped', {rejection_reason('msg_value')})"
        )
        return (
            self.mapping.parse(df)
            .selectExpr(
                "*",
                f"{values_expr} AS field_values",
                f"get(array_compact({invalid_fields_expr}), 0) AS field_name",
            )
            .selectExpr(
                *POSITION_KEYS,
                "log_time",
                "field_values",
                "field_name",
                "msg_value",
                f"{reason_expr} AS reason",
            )
            .selectExpr(
                "* EXCEPT (msg_value)",
                "reason IS NULL AS valid",
                "nvl2(reason, msg_value, NULL) AS msg_value",
            )
        )

    def writes(self, batch: MicroBatch) -> Writes:
        def select_typed_rows(topic: str) -> DataFrame:
            columns = [
                f"CAST(field_values[{index}] AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
                for index, field in enumerate(self._columns(topic))
            ]
            return batch.rows.filter(f"valid AND topic = {literal(topic)}").selectExpr(
                "log_partition", "log_offset", *columns
            )

        return {
            **{
                self.table(topic): select_typed_rows(topic)
                for topic in self.mapping.topics
            },
            QUARANTINE: to_quarantine_rows(batch.rows),
        }

    def outcomes(self, store: Store) -> DataFrame:
        """Return each stored message's status (loaded, rejected or unmapped) and, if loaded, its values as strings."""

        def read_loaded_rows(topic: str) -> DataFrame:
            values_sql = ", ".join(
                f"CAST({identifier(name)} AS STRING)"
                for name in self._columns(topic).names
            )
            return store.read(self.table(topic)).selectExpr(
                f"{literal(topic)} AS topic",
                "log_partition",
                "log_offset",
                "'loaded'",
                f"array({values_sql})",
            )

        quarantined = store.read(QUARANTINE).selectExpr(
            *POSITION_KEYS,
            "IF(reason = 'unmapped', 'unmapped', 'rejected') AS status",
            "CAST(NULL AS ARRAY<STRING>) AS field_values",
        )
        return reduce(
            DataFrame.union, map(read_loaded_rows, self.mapping.topics), quarantined
        )

    def _columns(self, topic: str) -> StructType:
        """Build the schema of the topic's mapped columns.

        JSON keys are case-sensitive but column names are not, so colliding names get trailing underscores.
        """
        schema = StructType()
        used_names = {"log_partition", "log_offset"}
        for column in self.mapping.topics[topic]:
            name = column.name
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            schema.add(name, column.field.dataType)
        return schema


def _build_invalid_field_expr(column: SinkColumn, member: str, value: str) -> str:
    return (
        "NULL"
        if column.is_text
        else f"IF({member} IS NOT NULL AND {value} IS NULL, {literal(column.name)}, NULL)"
    )
