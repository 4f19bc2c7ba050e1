"""Consumer group offset management: resolve start offsets and handle expired ones."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.operators.grouping import summarize
from millrace.operators.reader_groups import resolve_start_offsets
from millrace.runtime import materialize
from millrace.schemas import PARTITION_KEYS
from millrace.sinks.store import Batch, Store, Table
from millrace.sources.log import Log
from millrace.streaming.ingest import OFFSETS

START_OFFSETS = Table(
    "start_offsets",
    "topic STRING, log_partition INT, start_offset BIGINT",
    merge=lambda rows: summarize(
        rows, PARTITION_KEYS, start_offset="max(start_offset)"
    ),
)
OFFSET_RESETS = Table(
    "resets",
    "topic STRING, log_partition INT, saved_offset BIGINT, start_offset BIGINT",
)

_INITIAL_OFFSETS_BATCH = Batch("start_offsets", 0)
_logger = logging.getLogger(__name__)


class OffsetsExpired(RuntimeError):
    """Raised when messages expired before the consumer group read them."""


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer group that loads a topic into a store. Its job must save offsets there, as `Ingest(group_id=...)` does."""

    log: Log
    topic: str
    group_id: str
    store: Store

    def resume(
        self, checkpoint: str, exported: DataFrame | None = None, reset: bool = True
    ) -> tuple[DataFrame, str]:
        """Return the stream and checkpoint location to resume from, without reading message values.

        The first run starts from the `exported` offsets if given, or from the group's offsets committed to the log,
        falling back to the end offsets. These start offsets are persisted in the store: end offsets keep advancing, so
        resolving them again after losing a checkpoint would skip messages. Partitions that were empty or unknown on
        the first run are read from the beginning.

        On every start, any partition whose next message has expired is reset to its end offset and recorded in the
        `resets` table. If `reset` is False, `OffsetsExpired` is raised instead.
        """
        self.store.refresh()
        is_first_run = not self.store.has(_INITIAL_OFFSETS_BATCH)
        if is_first_run:
            saved_offsets = (
                self.log.saved_offsets(self.topic, self.group_id)
                if exported is None
                else exported
            )
        else:
            saved_offsets = self._reached()
        resolved_offsets = materialize(
            resolve_start_offsets(
                self.log.extents(self.topic), saved_offsets, self.group_id
            )
        )
        expired = resolved_offsets.filter("start_rule = 'expired'")
        expiry_warnings = [
            f"Offset {row.saved_offset} of topic {row.topic}, partition {row.log_partition}, has expired; "
            f"the partition ends at {row.start_offset}."
            for row in expired.collect()
        ]
        if expiry_warnings and not reset:
            raise OffsetsExpired(" ".join(expiry_warnings))
        writes = (
            {START_OFFSETS: resolved_offsets}
            if is_first_run
            else {START_OFFSETS: expired} if expiry_warnings else {}
        )
        if expiry_warnings:
            writes[OFFSET_RESETS] = expired
        if writes:
            self.store.commit(writes, _INITIAL_OFFSETS_BATCH if is_first_run else None)
            self.save()
        for warning in expiry_warnings:
            _logger.warning("%s Reading goes on from there.", warning)

        if not self.log.is_broker:
            return (
                self.log.stream(self.topic, self.store.read(START_OFFSETS)),
                checkpoint,
            )
        # A broker source only honors start offsets with a new checkpoint, and requires an offset for every partition.
        offset_expr = "IF(start_rule = 'missing', first_offset, start_offset)"
        start_offsets = (
            resolved_offsets
            if is_first_run
            else resolved_offsets.selectExpr(
                *PARTITION_KEYS, f"{offset_expr} AS start_offset"
            )
        )
        reset_count = self.store.read(OFFSET_RESETS).count()
        return self.log.stream(self.topic, start_offsets), (
            f"{checkpoint}/after-reset-{reset_count}" if reset_count else checkpoint
        )

    def save(self) -> None:
        """Copy the store's committed offsets to the log, for monitoring and so another consumer can take over."""
        self.log.save_offsets(self.group_id, self._reached())

    def _reached(self) -> DataFrame:
        stored_offsets = (
            self.store.read(OFFSETS)
            .select(*PARTITION_KEYS, "next_offset")
            .union(self.store.read(START_OFFSETS))
        )
        max_offsets = summarize(
            stored_offsets,
            PARTITION_KEYS,
            next_offset="max(next_offset)",
            committed_at="current_timestamp()",
        )
        return max_offsets.withColumn("group_id", lit(self.group_id))
