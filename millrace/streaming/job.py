"""The loop shared by all streaming jobs: read a micro-batch, drop already processed messages and commit atomically."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions.time import COMMIT_SECONDS
from millrace.operators.messages import deduplicate_messages
from millrace.operators.offsets import bitmaps
from millrace.runtime import cached
from millrace.schemas import POSITION_KEYS
from millrace.sinks.store import Batch, Store, Writes
from millrace.streaming.seen import SEEN_OFFSETS, filter_unseen_messages
from millrace.streaming.sorting import sorted_parts

MAX_ROWS_PER_COMMIT = 20_000_000

Listener = Callable[[Writes], None]

_logger = logging.getLogger(__name__)

# Applied to the query's private session. Coalesce a cached batch's partitions by size so that small batches write few
# files, while keeping enough partitions to use all cores for decoding.
_BATCH_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


@dataclass(frozen=True)
class Commits:
    """Controls how each micro-batch is committed.

    sorted_rows  sort the micro-batch by offset and commit at most this many rows at a time. This gives file-backed logs
                 offset ordering, provided each trigger reads all pending files. After a crash, committed chunks are skipped.
    then         listeners called after each commit with its writes
    """

    sorted_rows: int | None = None
    then: Sequence[Listener] = ()


@dataclass(frozen=True)
class MicroBatch:
    """The new rows from one trigger, and the state of the store before they are committed."""

    name: Batch
    rows: DataFrame
    store: Store
    scope: ExitStack

    def keep(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several writes until the batch completes."""
        return self.scope.enter_context(cached(rows))


class StreamJob(ABC):
    """Base class for streaming jobs. Subclasses define how messages are transformed and written to their tables.

    Each message reaches `writes` exactly once, even if it is late or redelivered. Jobs must not share a store.
    """

    repeats_are_harmless: ClassVar[bool] = False
    """Whether the job's writes are idempotent, so it can skip deduplication and tracking of processed offsets."""

    needs_offset_order: ClassVar[bool] = False
    """Whether the job requires batches to arrive in offset order, apart from redelivered messages."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform the stream before the deduplication shuffle. Keep the log position and as few other columns as possible."""
        return messages.select(*POSITION_KEYS, "log_time", "msg_value")

    def expand(self, rows: DataFrame) -> DataFrame:
        """Transform rows after deduplication. Use for work that would not shrink the shuffle, such as decoding full records."""
        return rows

    @abstractmethod
    def writes(self, batch: MicroBatch) -> Writes:
        """Return the table writes for a non-empty batch of new rows."""

    def check(self, store: Store) -> None:
        """Raise if the job's stored state requires manual intervention. Does nothing by default."""

    def start(
        self,
        messages: DataFrame,
        store: Store,
        checkpoint: str,
        trigger_seconds: float = COMMIT_SECONDS,
        commit_policy: Commits = Commits(),
    ) -> StreamingQuery:
        """Start a query that runs on a processing-time trigger until stopped."""
        trigger_interval = f"{round(trigger_seconds * 1000)} milliseconds"
        return (
            self._writer(messages, store, checkpoint, commit_policy)
            .trigger(processingTime=trigger_interval)
            .start()
        )

    def catch_up(
        self,
        messages: DataFrame,
        store: Store,
        checkpoint: str,
        commit_policy: Commits = Commits(),
    ) -> StreamingQuery:
        """Process all messages that have arrived since the checkpoint, then stop."""
        query = (
            self._writer(messages, store, checkpoint, commit_policy)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def apply(
        self,
        rows: DataFrame,
        store: Store,
        batch_id: Batch,
        listeners: Sequence[Listener] = (),
    ) -> None:
        """Commit the new rows in a prepared batch, or skip the commit if there are none."""
        with ExitStack() as batch_scope:
            with ExitStack() as input_scope:
                cache_input = MicroBatch(batch_id, rows, store, input_scope).keep
                if not self.repeats_are_harmless:
                    rows = (
                        filter_unseen_messages(cache_input(rows), store)
                        if store.holds(SEEN_OFFSETS)
                        else deduplicate_messages(rows)
                    )
                rows = batch_scope.enter_context(cached(self.expand(rows)))
                if not rows.count():
                    return
            writes = dict(self.writes(MicroBatch(batch_id, rows, store, batch_scope)))
            if not self.repeats_are_harmless:
                writes[SEEN_OFFSETS] = bitmaps(rows)
            # Deduplicate by log position, not batch ID: a checkpoint restored from backup reuses IDs for different messages.
            store.commit(writes, None if store.has(batch_id) else batch_id)
            for listener in listeners:
                listener(writes)

    def _writer(
        self, messages: DataFrame, store: Store, checkpoint: str, commit_policy: Commits
    ) -> DataStreamWriter:
        def process_batch(rows: DataFrame, epoch_id: int) -> None:
            spark = rows.sparkSession
            for key, value in _BATCH_SETTINGS.items():
                spark.conf.set(key, value)
            batch_id = Batch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), epoch_id
            )
            with (
                sorted_parts(rows, commit_policy.sorted_rows)
                if commit_policy.sorted_rows
                else nullcontext([rows])
            ) as chunks:
                for chunk in chunks:
                    self.apply(chunk, store, batch_id, commit_policy.then)

        store.refresh()
        for staging_location in store.abandoned():
            _logger.warning(
                "%s holds rows that an earlier writer staged and never published.",
                staging_location,
            )
        return (
            self.prepare(messages)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
        )
