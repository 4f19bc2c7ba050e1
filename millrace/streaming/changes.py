"""Change data capture (CDC): build and apply a keyed changelog that replaces or deletes rows by id."""

from pyspark.sql import DataFrame

from millrace.functions.sql import struct_of
from millrace.operators.codec import decode, to_json_bytes
from millrace.operators.grouping import add_up, summarize
from millrace.operators.joins import salted_lookup_join
from millrace.runtime import materialize
from millrace.schemas import EMPLOYEE_SCHEMA, EMPLOYEE_FIELDS, POSITION_KEYS
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sinks.store import MAIN_TABLE, Batch, Store, Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob


def _get_latest_changes(rows: DataFrame) -> DataFrame:
    latest_per_id = summarize(
        rows, ["id"], changed_at="max(changed_at)", existed="bool_or(existed)"
    )
    return salted_lookup_join(
        rows.drop("existed"), latest_per_id, ["id", "changed_at"], "inner"
    )


# Deletes are kept as tombstones so that an older, late-arriving change cannot restore a deleted id.
CHANGED_TABLE = Table(
    MAIN_TABLE,
    f"{EMPLOYEE_SCHEMA}, changed_at TIMESTAMP, deleted BOOLEAN, existed BOOLEAN",
    merge=_get_latest_changes,
)


def build_change_messages(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """For each id whose existing rows differ from its deduplicated feed records, emit those records, or a tombstone if it has none."""
    combined = existing.selectExpr(*EMPLOYEE_FIELDS, "1 AS stored", "0 AS fed").union(
        feed.selectExpr(*EMPLOYEE_FIELDS, "0", "1")
    )
    record_counts = materialize(
        add_up(combined.filter("id IS NOT NULL"), EMPLOYEE_FIELDS)
    )
    id_flags = summarize(
        record_counts,
        ["id"],
        differs="bool_or(stored != least(fed, 1))",
        stays="bool_or(fed > 0)",
    )
    changed_ids = materialize(id_flags.filter("differs"))
    key_expr = f"{to_json_bytes(['id'])} AS msg_key"
    upserts = salted_lookup_join(
        record_counts.filter("fed > 0"), changed_ids, ["id"], "left_semi"
    )
    tombstones = changed_ids.filter("NOT stays").selectExpr(key_expr, "NULL")
    return upserts.selectExpr(
        key_expr, f"{to_json_bytes(EMPLOYEE_FIELDS)} AS msg_value"
    ).union(tombstones)


class ApplyChanges(StreamJob):
    """Keep the records from the latest change for each id. A null value (tombstone) deletes the id.

    Messages sharing a key and log_time, as written by a single publish, form one change even if they span batches.
    """

    def adopt(self, store: Store, existing: DataFrame) -> None:
        """Bootstrap the target with a one-time copy of an existing table."""
        rows = existing.selectExpr(
            "*", "timestamp(NULL) AS changed_at", "false AS deleted", "true AS existed"
        )
        store.commit({CHANGED_TABLE: rows}, Batch("adopt_table", 0))

    def prepare(self, messages: DataFrame) -> DataFrame:
        keyed = decode(messages, "id BIGINT", "msg_key")
        return keyed.selectExpr(
            *POSITION_KEYS, "log_time", "msg_value", "record.id AS key_id"
        )

    def expand(self, rows: DataFrame) -> DataFrame:
        reason_expr = "CASE WHEN key_id IS NULL THEN 'no_id' WHEN msg_value IS NOT NULL THEN reason END"
        record_expr = struct_of(
            "key_id AS id", *(f"record.{field}" for field in EMPLOYEE_FIELDS[1:])
        )
        return decode(rows, EMPLOYEE_SCHEMA).selectExpr(
            *POSITION_KEYS,
            "log_time",
            "field_name",
            f"{record_expr} AS record",
            "msg_value IS NULL AS deleted",
            f"{reason_expr} AS reason",
            f"{reason_expr} IS NULL AS valid",
            f"nvl2({reason_expr}, msg_value, NULL) AS msg_value",
        )

    def writes(self, batch: MicroBatch) -> Writes:
        valid_rows = batch.rows.filter("valid")
        changes = valid_rows.selectExpr(
            "record.*", "log_time AS changed_at", "deleted", "false AS existed"
        )
        return {
            CHANGED_TABLE: _get_latest_changes(changes),
            QUARANTINE: to_quarantine_rows(batch.rows),
        }

    def table(self, store: Store) -> DataFrame:
        """Return the current rows with their merge_action: kept, replaced or inserted."""
        action_expr = "CASE WHEN changed_at IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted' END"
        return (
            store.read(CHANGED_TABLE)
            .filter("NOT deleted")
            .selectExpr(*EMPLOYEE_FIELDS, f"{action_expr} AS merge_action")
        )
