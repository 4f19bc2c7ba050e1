"""The main ingestion job: assign a log's JSON messages to tumbling windows and load them into a table exactly once."""

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from millrace.functions.sql import identifier, struct_of
from millrace.functions.time import WINDOW_SECONDS
from millrace.operators.added_columns import AddedColumn, to_struct_type
from millrace.operators.grouping import add_up, get_latest_per_key, summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.messages import decode_for_load
from millrace.operators.reader_groups import GROUP_PARTITION
from millrace.operators.windows import assign_windows
from millrace.runtime import materialize
from millrace.schemas import (
    EMPLOYEE_SCHEMA,
    GROUP_OFFSET_SCHEMA,
    PARTITION_KEYS,
    POSITION_KEYS,
    POSITION_SCHEMA,
    Schema,
    as_struct,
)
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sinks.store import MAIN_TABLE, Batch, WriteMode, Store, Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob

_METADATA_SCHEMA = f"{POSITION_SCHEMA}, log_time TIMESTAMP, window_start TIMESTAMP"
_RELEASE_PREFIX = "release-"
_MAX_LOGGED_WINDOWS = 20

_logger = logging.getLogger(__name__)

WINDOW_REPORTS = Table(
    "window_reports",
    "commit_no BIGINT, window_start TIMESTAMP, loaded_count BIGINT, rejected_count BIGINT",
)
# Keep the highest offset rather than the most recent: a batch may contain only late messages with lower offsets.
OFFSETS = Table(
    "offsets",
    GROUP_OFFSET_SCHEMA,
    merge=lambda rows: get_latest_per_key(rows, GROUP_PARTITION, ["next_offset"]),
)
LAST_LOADED_OFFSETS = Table(
    "loaded_up_to",
    "topic STRING, log_partition INT, last_offset BIGINT",
    merge=lambda rows: summarize(rows, PARTITION_KEYS, last_offset="max(last_offset)"),
)
HALTED_PARTITIONS = Table(
    "halts", "topic STRING, log_partition INT, halt_offset BIGINT", WriteMode.REPLACE
)


@dataclass(frozen=True)
class Ingest(StreamJob):
    """Insert valid records into the target table and quarantine invalid messages.

    The same commit appends per-window counts to the `window_reports` table. Rows are tagged with their window rather
    than buffered until it closes, so no row is dropped as late or delayed, and no window has to fit in a single task.

    lineage     also store each row's log position, window and batch
    wall_clock  assign windows by the time each message reached the log instead of its log_time
    group_id    consumer group under which to save progress in the `offsets` table
    added       extra columns, which never cause a message to fail validation
    """

    schema: Schema = EMPLOYEE_SCHEMA
    lineage: bool = False
    window_seconds: float = WINDOW_SECONDS
    wall_clock: bool = False
    group_id: str | None = None
    added: tuple[AddedColumn, ...] = ()

    @property
    def record(self) -> StructType:
        return as_struct(self.schema, to_struct_type(self.added))

    @property
    def target(self) -> Table:
        lineage_schemas = (
            [f"{_METADATA_SCHEMA}, query_id STRING, batch_id BIGINT"]
            if self.lineage
            else []
        )
        return Table(MAIN_TABLE, as_struct(self.record, *lineage_schemas))

    def prepare(self, messages: DataFrame) -> DataFrame:
        windowed = assign_windows(
            messages,
            self.window_seconds,
            "arrived_at" if self.wall_clock else "log_time",
        )
        return windowed.select(*POSITION_KEYS, "log_time", "msg_value", "window_start")

    def expand(self, rows: DataFrame) -> DataFrame:
        return decode_for_load(rows, self.schema, self.added)

    def writes(self, batch: MicroBatch) -> Writes:
        return self._load(batch.rows, batch.name, batch.store)

    def _load(self, rows: DataFrame, batch_id: Batch, store: Store) -> Writes:
        window_counts = summarize(
            rows,
            ["window_start"],
            loaded_count="count_if(valid)",
            rejected_count="count_if(NOT valid)",
        )
        lineage_cols = [
            *POSITION_KEYS,
            "log_time",
            "window_start",
            *(lit(v).alias(k) for k, v in batch_id._asdict().items()),
        ]
        writes = {
            self.target: rows.filter("valid").select(
                "record.*", *(lineage_cols if self.lineage else [])
            ),
            QUARANTINE: to_quarantine_rows(rows),
            WINDOW_REPORTS: window_counts.withColumn(
                "commit_no", lit(store.next_commit)
            ),
        }
        if self.group_id is not None:
            next_offsets = summarize(
                rows,
                PARTITION_KEYS,
                next_offset="max(log_offset) + 1",
                committed_at="current_timestamp()",
            )
            writes[OFFSETS] = next_offsets.withColumn("group_id", lit(self.group_id))
        return writes


def build_progress_report(store: Store) -> DataFrame:
    """Return each window's total loaded and rejected counts, and the first and last commits that contributed to it."""
    return summarize(
        store.read(WINDOW_REPORTS),
        ["window_start"],
        loaded_count="sum(loaded_count)",
        rejected_count="sum(rejected_count)",
        first_commit="min(commit_no)",
        last_commit="max(commit_no)",
    )


def log_commit(writes: Writes) -> None:
    """Commit listener that logs totals and per-window counts, limited to the latest windows for large backlogs."""
    reports = writes[WINDOW_REPORTS]
    totals = reports.selectExpr(
        "max(commit_no)", "sum(loaded_count)", "sum(rejected_count)", "count(*)"
    ).first()
    _logger.info("Commit %d loaded %d and rejected %d messages in %d windows.", *totals)
    for report in (
        reports.orderBy(desc("window_start"))
        .limit(_MAX_LOGGED_WINDOWS)
        .toArrow()
        .to_pylist()[::-1]
    ):
        _logger.info(
            "Window %(window_start)s: %(loaded_count)d loaded, %(rejected_count)d rejected.",
            report,
        )


class PartitionHalted(RuntimeError):
    """Raised when strict ingestion has halted a partition at an invalid message."""

    def __init__(self, topic: str, partition: int, offset: int) -> None:
        super().__init__(
            f"Invalid message in topic {topic}, partition {partition}, at offset {offset}."
        )
        self.topic = topic
        self.partition = partition
        self.offset = offset


@dataclass(frozen=True)
class StrictIngest(Ingest):
    """Halt each partition at its first invalid message while the other partitions continue loading.

    That message and all later ones are saved in the `blocked` table, so they are not lost to log retention during an
    investigation. If an invalid message arrives below an offset that is already loaded, the job fails rather than
    report an incorrect halt offset.
    """

    needs_offset_order = True

    @property
    def blocked(self) -> Table:
        return Table(
            "blocked",
            as_struct(
                f"{_METADATA_SCHEMA}, reason STRING, field_name STRING, msg_value BINARY",
                self.record,
            ),
        )

    def writes(self, batch: MicroBatch) -> Writes:
        invalid_offsets = batch.rows.filter("NOT valid").selectExpr(
            *PARTITION_KEYS, "log_offset AS halt_offset"
        )
        halt_offsets = materialize(
            summarize(
                invalid_offsets.unionByName(batch.store.read(HALTED_PARTITIONS)),
                PARTITION_KEYS,
                halt_offset="min(halt_offset)",
            )
        )
        halts_with_progress = lookup_join(
            halt_offsets, batch.store.read(LAST_LOADED_OFFSETS), PARTITION_KEYS
        )
        halt_count, null_offset_count, out_of_order = halts_with_progress.selectExpr(
            "count(*)",
            "count_if(halt_offset IS NULL)",
            "min(struct(*)) FILTER (WHERE halt_offset < last_offset)",
        ).first()
        if out_of_order:
            raise ValueError(
                f"Partition {out_of_order.log_partition} delivered offset {out_of_order.halt_offset} after {out_of_order.last_offset}."
            )
        rows = lookup_join(
            batch.rows, broadcast_if_small(halt_offsets, halt_count), PARTITION_KEYS
        )
        rows_to_load = rows.filter("halt_offset IS NULL OR log_offset < halt_offset")
        invalid_rows = batch.rows.filter("NOT valid AND log_offset IS NOT NULL")
        writes = self._load(rows_to_load, batch.name, batch.store)
        return {
            **writes,
            # Invalid messages are blocked rather than quarantined, unless they have no offset to halt at.
            QUARANTINE: (
                writes[QUARANTINE] if null_offset_count else writes[QUARANTINE].limit(0)
            ),
            LAST_LOADED_OFFSETS: summarize(
                rows_to_load, PARTITION_KEYS, last_offset="max(log_offset)"
            ),
            self.blocked: _build_blocked_rows(
                rows.filter("valid AND log_offset >= halt_offset"), invalid_rows
            ),
            HALTED_PARTITIONS: halt_offsets,
        }

    def check(self, store: Store) -> None:
        """Raise `PartitionHalted` for the first halted partition, if any."""
        if (
            halted_partition := store.read(HALTED_PARTITIONS)
            .orderBy(*PARTITION_KEYS)
            .first()
        ):
            raise PartitionHalted(*halted_partition)

    def release(self, store: Store) -> None:
        """Unblock all partitions, loading valid blocked messages and quarantining the rest. The job must be stopped."""
        if store.read(HALTED_PARTITIONS).isEmpty():
            return
        record_expr = struct_of(*map(identifier, self.record.names))
        blocked_rows = store.read(self.blocked)
        batch_id = Batch(f"{_RELEASE_PREFIX}{uuid.uuid4()}", 0)
        writes = self._load(
            blocked_rows.selectExpr(
                "*", "reason IS NULL AS valid", f"{record_expr} AS record"
            ),
            batch_id,
            store,
        )
        truncate_writes = {
            replace(self.blocked, mode=WriteMode.REPLACE): blocked_rows.limit(0),
            HALTED_PARTITIONS: store.read(HALTED_PARTITIONS).limit(0),
        }
        store.commit({**writes, **truncate_writes}, batch_id)

    def outcomes(self, store: Store) -> DataFrame:
        """Return each stored message's position, outcome (loaded, released or quarantined) and record. Requires `lineage`."""
        outcome_expr = f"IF(startswith(query_id, '{_RELEASE_PREFIX}'), 'released', 'loaded') AS outcome"
        loaded = store.read(self.target).selectExpr(
            *POSITION_KEYS, outcome_expr, *map(identifier, self.record.names)
        )
        quarantined = store.read(QUARANTINE).selectExpr(
            *POSITION_KEYS, "'quarantined' AS outcome"
        )
        return loaded.unionByName(quarantined, allowMissingColumns=True)

    def report(self, store: Store) -> DataFrame:
        """Return each partition's halt offset and its loaded, blocked and invalid counts. Requires `lineage`."""
        loaded_counts = summarize(
            store.read(self.target), PARTITION_KEYS, rows_loaded="count(*)"
        )
        blocked_counts = summarize(
            store.read(self.blocked),
            PARTITION_KEYS,
            blocked_count="count(*)",
            invalid_count="count(reason)",
        )
        counts = add_up(
            loaded_counts.unionByName(blocked_counts, allowMissingColumns=True),
            PARTITION_KEYS,
        ).fillna(0)
        return lookup_join(counts, store.read(HALTED_PARTITIONS), PARTITION_KEYS)


def _build_blocked_rows(valid_rows: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Return valid records followed by invalid messages, so file statistics let `release` scan each group separately."""
    records = valid_rows.select(*POSITION_KEYS, "log_time", "window_start", "record.*")
    return records.unionByName(
        invalid_rows.drop("record", "valid"), allowMissingColumns=True
    )
