"""Backfill a topic into hourly partitions that can be reprocessed independently."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.time import HOUR, utc_hour_label
from millrace.operators.messages import deduplicate_messages, decode_for_load
from millrace.runtime import materialize
from millrace.schemas import (
    EMPLOYEE_SCHEMA,
    POSITION_KEYS,
    POSITION_SCHEMA,
    Schema,
    as_struct,
)
from millrace.sinks.folder import FolderStore
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sinks.store import MAIN_TABLE, WriteMode, Table


def _partition_by_hour(table: Table) -> Table:
    schema = as_struct(table.schema, "log_hour STRING")
    return replace(
        table,
        schema=schema,
        mode=WriteMode.REPLACE_PARTITIONS,
        partition_by=("log_hour",),
    )


@dataclass(frozen=True)
class HourlyBackfill:
    """Backfill the target and quarantine tables by UTC hour. Each run atomically replaces the partitions it writes."""

    store: FolderStore
    schema: Schema = EMPLOYEE_SCHEMA

    @property
    def target(self) -> Table:
        return _partition_by_hour(
            Table(
                MAIN_TABLE,
                as_struct(f"{POSITION_SCHEMA}, log_time TIMESTAMP", self.schema),
            )
        )

    @property
    def quarantine(self) -> Table:
        return _partition_by_hour(QUARANTINE)

    def run(
        self,
        messages: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> None:
        """Backfill the hours in [start, end), or all hours by default. The range filter is pushed down to the scan."""
        for bound in filter(None, (start, end)):
            if bound.tzinfo is None or bound.timestamp() % HOUR:
                raise ValueError(
                    f"A backfill starts and ends on a full UTC hour, given with its zone, not {bound}."
                )
        if start:
            messages = messages.filter(col("log_time") >= start)
        if end:
            messages = messages.filter(col("log_time") < end)
        decoded = materialize(
            decode_for_load(
                deduplicate_messages(messages.drop("msg_key", "time_type")), self.schema
            )
        )
        hour_expr = f"{utc_hour_label('log_time')} AS log_hour"
        self.store.commit(
            {
                self.target: decoded.filter("valid").selectExpr(
                    *POSITION_KEYS, "log_time", "record.*", hour_expr
                ),
                self.quarantine: to_quarantine_rows(decoded).selectExpr("*", hour_expr),
            }
        )
