"""Streaming as-of join of pay slips to employee records, allowing arbitrarily late data on either side."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.sql import struct_of
from millrace.functions.time import MINUTE
from millrace.operators.grouping import get_latest_per_key
from millrace.operators.joins import filter_by_keys
from millrace.operators.messages import decode_for_load
from millrace.operators.ordered import OrderSpec, join_totals_as_of
from millrace.runtime import materialize
from millrace.schemas import EMPLOYEE_SCHEMA, LOG_ORDER
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sinks.store import MAIN_TABLE, Store, Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob

PAY_SLIP_SCHEMA = "id BIGINT, period STRING, cents BIGINT"

_LOG_POSITION_SCHEMA = "log_partition INT, log_offset BIGINT, log_time TIMESTAMP"
_EMPLOYEE_DETAILS_SCHEMA = "name STRING, department STRING, salary INT"
_SLIP_COLUMNS = ("log_partition", "log_offset", "log_time", "id", "period", "cents")
_RECORD_ORDER = ("record_time", "record_partition", "record_offset")

EMPLOYEE_VERSIONS = Table(
    "employee_versions",
    f"id BIGINT, {_LOG_POSITION_SCHEMA}, {_EMPLOYEE_DETAILS_SCHEMA}",
    index="id",
)
ENRICHED_SLIPS = Table(
    MAIN_TABLE,
    f"{_LOG_POSITION_SCHEMA}, {PAY_SLIP_SCHEMA}, {_EMPLOYEE_DETAILS_SCHEMA}, record_time TIMESTAMP, record_partition INT, record_offset BIGINT",
    merge=lambda df: get_latest_per_key(
        df, ["log_offset", "log_partition"], _RECORD_ORDER
    ),
    merge_key="log_offset",
    index="id",
)


@dataclass(frozen=True)
class EnrichPaySlips(StreamJob):
    """Enrich each slip with the latest employee record at or before its timestamp, from one stream of both topics.

    Each batch joins new slips to all employee versions, and stored slips to new employee records, on id. A stored
    slip is rewritten only if a new record is a more recent match than its current one. Every record with an id is
    stored for future slips, but only those that share an id with a slip are sorted for the join.
    """

    slip_topic: str = "pay_slips"
    employee_topic: str = "employees"

    def prepare(self, messages: DataFrame) -> DataFrame:
        return super().prepare(
            messages.filter(col("topic").isin(self.slip_topic, self.employee_topic))
        )

    def writes(self, batch: MicroBatch) -> Writes:
        slip_messages = batch.keep(
            decode_for_load(
                batch.rows.filter(col("topic") == self.slip_topic), PAY_SLIP_SCHEMA
            )
        )
        employee_messages = batch.keep(
            decode_for_load(
                batch.rows.filter(col("topic") == self.employee_topic), EMPLOYEE_SCHEMA
            )
        )
        slips = materialize(
            slip_messages.filter("valid").select(*LOG_ORDER, "record.*")
        )
        employees = (
            employee_messages.filter("record.id IS NOT NULL")
            .select(*LOG_ORDER, "record.*")
            .to(EMPLOYEE_VERSIONS.struct)
        )

        versions = filter_by_keys(employees, slips, "id").union(
            batch.store.read_matching(EMPLOYEE_VERSIONS, slips, "id")
        )
        new_slips = _join_slips_as_of(slips, materialize(versions))
        stored_slips = materialize(
            batch.store.read_matching(ENRICHED_SLIPS, employees, "id")
        )
        previous_matches = stored_slips.selectExpr(
            *_SLIP_COLUMNS, f"{struct_of(*_RECORD_ORDER)} AS before"
        )
        rematched_slips = _join_slips_as_of(
            previous_matches, materialize(filter_by_keys(employees, stored_slips, "id"))
        )
        updated_slips = rematched_slips.filter(
            f"{struct_of(*_RECORD_ORDER)} > before"
        ).drop("before")
        return {
            ENRICHED_SLIPS: new_slips.unionByName(updated_slips),
            EMPLOYEE_VERSIONS: employees,
            QUARANTINE: to_quarantine_rows(slip_messages).union(
                to_quarantine_rows(employee_messages)
            ),
        }

    def slips(self, store: Store) -> DataFrame:
        """Return one row per slip, with the name, department, salary and timestamp of the matched employee record."""
        return store.read(ENRICHED_SLIPS).drop(*_RECORD_ORDER[1:])


def _join_slips_as_of(slips: DataFrame, employees: DataFrame) -> DataFrame:
    """Join each slip to the latest employee record at or before its log_time.

    Both inputs should be materialized: with cached inputs, Spark runs the join's shared shuffle once per reader.
    """
    order_exprs = (
        f"{column} AS {alias}" for column, alias in zip(LOG_ORDER, _RECORD_ORDER)
    )
    latest_record_agg = ("max", struct_of(*order_exprs, "name", "department", "salary"))
    matched = join_totals_as_of(
        slips,
        "log_time",
        employees,
        OrderSpec.by_time(["id"], "log_time", MINUTE),
        newest=latest_record_agg,
    )
    return matched.selectExpr("* EXCEPT (newest)", "newest.*")
