"""Streaming jobs that maintain current employee records and department totals."""

from pyspark.sql import DataFrame

from millrace.operators.codec import decode
from millrace.operators.grouping import add_up, get_latest_per_key, summarize
from millrace.operators.joins import filter_by_keys, salted_lookup_join
from millrace.operators.messages import decode_valid_records
from millrace.runtime import make_unique_path
from millrace.schemas import (
    EMPLOYEE_SCHEMA,
    EMPLOYEE_FIELDS,
    LOG_ORDER,
    POSITION_KEYS,
    POSITION_SCHEMA,
)
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sinks.store import MAIN_TABLE, WriteMode, Store, Table, Writes
from millrace.streaming.ingest import Ingest
from millrace.streaming.job import MicroBatch, StreamJob

_LOG_POSITION_SCHEMA = "log_partition INT, log_offset BIGINT, log_time TIMESTAMP"


def _get_latest_per_id(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, ["id"], LOG_ORDER)


def _merge_window_totals(rows: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})"
        for name in ("record_count", "salary_sum", "age_sum", "age_count")
    }
    return summarize(
        rows, ["window_start", "department"], salary_max="max(salary_max)", **sum_exprs
    )


LATEST_RECORDS = Table(
    MAIN_TABLE,
    f"{EMPLOYEE_SCHEMA}, {_LOG_POSITION_SCHEMA}",
    merge=_get_latest_per_id,
    merge_key="id",
)
DEPARTMENT_ASSIGNMENTS = Table(
    "placements",
    f"id BIGINT, salary INT, department STRING, {_LOG_POSITION_SCHEMA}",
    merge=_get_latest_per_id,
    merge_key="id",
)
DEPARTMENT_TOTALS = Table(
    "department_totals",
    "department STRING, headcount BIGINT, paid_count BIGINT, salary_sum BIGINT",
    WriteMode.REPLACE,
)
WINDOW_TOTALS = Table(
    "window_totals",
    "window_start TIMESTAMP, department STRING, record_count BIGINT, salary_sum BIGINT, salary_max INT, "
    "age_sum BIGINT, age_count BIGINT",
    merge=_merge_window_totals,
    merge_key="window_start",
)
CLASSIFICATIONS = Table(
    "verdicts", f"{POSITION_SCHEMA}, id BIGINT, target_rows BIGINT, verdict STRING"
)


class UpsertLatest(StreamJob):
    """Upsert the latest record per id in log order, so older, late-arriving messages have no effect."""

    def expand(self, rows: DataFrame) -> DataFrame:
        valid_expr = "(valid AND record.id IS NOT NULL)"
        return decode(rows, EMPLOYEE_SCHEMA).selectExpr(
            *POSITION_KEYS,
            "log_time",
            "record",
            "field_name",
            f"IF({valid_expr}, NULL, coalesce(reason, 'no_id')) AS reason",
            f"IF({valid_expr}, NULL, msg_value) AS msg_value",
            f"{valid_expr} AS valid",
        )

    def writes(self, batch: MicroBatch) -> Writes:
        records = batch.rows.filter("valid").selectExpr("record.*", *LOG_ORDER)
        return {
            LATEST_RECORDS: _get_latest_per_id(records),
            QUARANTINE: to_quarantine_rows(batch.rows),
        }


class LiveDepartmentTotals(StreamJob):
    """Incrementally maintain headcount and payroll per department.

    Each batch retracts its ids' previous contributions and adds their current ones. Other ids are not re-aggregated.
    """

    repeats_are_harmless = True

    def prepare(self, messages: DataFrame) -> DataFrame:
        valid_rows = decode(messages, EMPLOYEE_SCHEMA).filter(
            "valid AND record.id IS NOT NULL"
        )
        return valid_rows.selectExpr(
            "record.id", "record.salary", "record.department", *LOG_ORDER
        )

    def writes(self, batch: MicroBatch) -> Writes:
        def to_deltas(assignments: DataFrame, sign: int) -> DataFrame:
            return assignments.selectExpr(
                "department",
                f"{sign}L AS headcount",
                f"nvl2(salary, {sign}L, 0) AS paid_count",
                f"{sign}L * coalesce(salary, 0) AS salary_sum",
            )

        incoming = batch.keep(_get_latest_per_id(batch.rows))
        previous = batch.keep(
            batch.store.read_matching(DEPARTMENT_ASSIGNMENTS, incoming)
        )
        current = _get_latest_per_id(incoming.unionByName(previous))
        totals_with_deltas = (
            batch.store.read(DEPARTMENT_TOTALS)
            .unionByName(to_deltas(previous, -1))
            .unionByName(to_deltas(current, 1))
        )
        return {
            DEPARTMENT_ASSIGNMENTS: incoming,
            DEPARTMENT_TOTALS: add_up(totals_with_deltas, ["department"]).filter(
                "headcount > 0"
            ),
        }


class IngestWithTotals(Ingest):
    """Load detail rows and update their aggregates per window and department in the same commit."""

    def writes(self, batch: MicroBatch) -> Writes:
        row_metrics = batch.rows.filter("valid").selectExpr(
            "window_start",
            "record.department",
            "1 AS record_count",
            "record.salary AS salary_sum",
            "record.salary AS salary_max",
            "record.age AS age_sum",
            "nvl2(record.age, 1, 0) AS age_count",
        )
        return {
            **super().writes(batch),
            WINDOW_TOTALS: _merge_window_totals(row_metrics),
        }

    def totals(self, store: Store) -> DataFrame:
        """Return the aggregates, with age_mean in place of the stored age_sum and age_count."""
        return store.read(WINDOW_TOTALS).selectExpr(
            "* EXCEPT (age_sum, age_count)",
            "try_divide(age_sum, age_count) AS age_mean",
        )


class ClassifyIncoming(StreamJob):
    """Compare each valid record with a static table and classify it as no_id, new, same or changed."""

    def __init__(self, existing: DataFrame) -> None:
        # Deduplicate the table once and sort it by id, so each batch can skip data outside its own id ranges.
        record_counts = summarize(
            existing.filter("id IS NOT NULL"), EMPLOYEE_FIELDS, copies="count(*)"
        )
        lookup_path = make_unique_path(existing.sparkSession, "records-by-id")
        record_counts.orderBy(*EMPLOYEE_FIELDS).write.parquet(lookup_path)
        self._records = existing.sparkSession.read.schema(record_counts.schema).parquet(
            lookup_path
        )

    def expand(self, rows: DataFrame) -> DataFrame:
        return decode_valid_records(rows, EMPLOYEE_SCHEMA)

    def writes(self, batch: MicroBatch) -> Writes:
        target_records = batch.keep(filter_by_keys(self._records, batch.rows, "id"))
        joined = salted_lookup_join(batch.rows, target_records, EMPLOYEE_FIELDS).select(
            *POSITION_KEYS, "id", "copies"
        )
        classification_expr = """CASE WHEN id IS NULL THEN 'no_id' WHEN id_rows IS NULL THEN 'new'
                          WHEN copies IS NULL THEN 'changed' ELSE 'same' END"""
        with_id_counts = salted_lookup_join(
            batch.keep(joined),
            summarize(target_records, ["id"], id_rows="sum(copies)"),
            ["id"],
        )
        return {
            CLASSIFICATIONS: with_id_counts.selectExpr(
                "*",
                "coalesce(id_rows, 0) AS target_rows",
                f"{classification_expr} AS verdict",
            )
        }
