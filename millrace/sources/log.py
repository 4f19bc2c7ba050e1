"""File-backed message logs. Every log returns rows matching `schemas.MESSAGE_SCHEMA`."""

from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.sql import literal
from millrace.operators.grouping import add_up, summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.offsets import MAX_OFFSET, extents, build_range_predicate
from millrace.operators.ordered import OrderSpec, add_running_totals
from millrace.operators.reader_groups import last_commits
from millrace.runtime import materialize
from millrace.schemas import GROUP_OFFSET_SCHEMA, MESSAGE_SCHEMA, PARTITION_KEYS
from millrace.sinks.folder import FolderStore
from millrace.sinks.store import Table
from millrace.sources.tables import BATCH_BYTES, stream_parquet

_MESSAGES = Table("messages", MESSAGE_SCHEMA)
_PARTITION_LENGTHS = Table(
    "lengths",
    "topic STRING, log_partition INT, length BIGINT",
    merge=partial(add_up, keys=PARTITION_KEYS),
)
_LOG_START_OFFSETS = Table(
    "floors",
    "topic STRING, log_partition INT, start_offset BIGINT",
    merge=lambda rows: summarize(
        rows, PARTITION_KEYS, start_offset="max(start_offset)"
    ),
)
_SAVED_OFFSETS = Table("offsets", GROUP_OFFSET_SCHEMA, merge=last_commits)


class Log(Protocol):
    """A partitioned message log that can be read for one topic or all topics."""

    is_broker: ClassVar[bool]
    """Whether streams deliver each partition in offset order and resume from checkpointed offsets."""

    def read(self, topic: str | None = None) -> DataFrame:
        """Return the messages currently in the log."""

    def stream(
        self, topic: str | None = None, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Return a stream of messages, with an arrived_at column recording when each reached the log.

        `start_offsets` sets a start_offset per partition. Unlisted partitions start at their earliest offset.
        """

    def extents(self, topic: str) -> DataFrame:
        """Return each partition's first_offset and end_offset without reading message values."""

    def saved_offsets(self, topic: str, group_id: str) -> DataFrame:
        """Return a consumer group's committed offsets as rows matching `schemas.GROUP_OFFSET_SCHEMA`."""

    def save_offsets(self, group_id: str, offsets: DataFrame) -> None:
        """Commit a consumer group's offsets."""


@dataclass(frozen=True)
class ParquetLog:
    """A read-only log backed by an externally written Parquet file, directory or glob pattern."""

    spark: SparkSession
    path: str
    batch_bytes: int | None = BATCH_BYTES

    is_broker: ClassVar[bool] = False

    def read(self, topic: str | None = None) -> DataFrame:
        return _filter_by_topic(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topic
        )

    def stream(
        self, topic: str | None = None, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        file_stream = stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, self.batch_bytes
        )
        return _filter_from_offsets(
            _filter_by_topic(
                file_stream.selectExpr(
                    "*", "_metadata.file_modification_time AS arrived_at"
                ),
                topic,
            ),
            start_offsets,
        )

    def extents(self, topic: str) -> DataFrame:
        return extents(self.read(topic))

    def saved_offsets(self, topic: str, group_id: str) -> DataFrame:
        return self.spark.createDataFrame([], GROUP_OFFSET_SCHEMA).limit(0)

    def save_offsets(self, group_id: str, offsets: DataFrame) -> None:
        """Do nothing. An external writer owns the files, so a group's offsets are saved only in its own store."""


@dataclass(frozen=True)
class FolderLog:
    """A writable log in a shared directory. Supports only one publisher at a time."""

    spark: SparkSession
    root: str
    partitions: int = 8
    batch_bytes: int | None = BATCH_BYTES

    is_broker: ClassVar[bool] = False

    def read(self, topic: str | None = None) -> DataFrame:
        store = FolderStore(self.spark, self.root)
        return _filter_from_offsets(
            _filter_by_topic(store.read(_MESSAGES), topic),
            store.read(_LOG_START_OFFSETS) if store.holds(_LOG_START_OFFSETS) else None,
        )

    def stream(
        self, topic: str | None = None, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        store = FolderStore(self.spark, self.root)
        messages = ParquetLog(
            self.spark, store.pattern(_MESSAGES), self.batch_bytes
        ).stream(topic, start_offsets)
        return _filter_from_offsets(
            messages,
            store.read(_LOG_START_OFFSETS) if store.holds(_LOG_START_OFFSETS) else None,
        )

    def extents(self, topic: str) -> DataFrame:
        store = FolderStore(self.spark, self.root)
        return lookup_join(
            _filter_by_topic(store.read(_PARTITION_LENGTHS), topic),
            store.read(_LOG_START_OFFSETS),
            PARTITION_KEYS,
        ).selectExpr(
            *PARTITION_KEYS,
            "coalesce(start_offset, 0) AS first_offset",
            "length AS end_offset",
        )

    def saved_offsets(self, topic: str, group_id: str) -> DataFrame:
        return _filter_by_topic(self._group_store(group_id).read(_SAVED_OFFSETS), topic)

    def save_offsets(self, group_id: str, offsets: DataFrame) -> None:
        self._group_store(group_id).commit({_SAVED_OFFSETS: offsets})

    def mirror(self, messages: DataFrame) -> None:
        """Atomically append messages from another log, preserving their topics, partitions and offsets."""
        store = FolderStore(self.spark, self.root)
        length_deltas = lookup_join(
            extents(messages), store.read(_PARTITION_LENGTHS), PARTITION_KEYS
        ).selectExpr(
            *PARTITION_KEYS, "greatest(end_offset - coalesce(length, 0), 0) AS length"
        )
        store.commit({_MESSAGES: messages, _PARTITION_LENGTHS: length_deltas})

    def expire(self, start_offsets: DataFrame) -> None:
        """Expire messages below each given partition's start_offset. Running streams see the change only after a restart."""
        FolderStore(self.spark, self.root).commit({_LOG_START_OFFSETS: start_offsets})

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Atomically append messages (msg_key, msg_value), keeping each partition's offsets contiguous.

        Keyed messages are hash-partitioned and unkeyed messages are assigned round-robin. Payloads are not shuffled:
        each task sorts its messages into one run per log partition, and cumulative run sizes give each run's start offset.
        """
        store = FolderStore(self.spark, self.root)
        run_keys = [*PARTITION_KEYS, "task_no"]
        partition_expr = f"CAST(pmod(nvl2(msg_key, xxhash64(msg_key), send_no), {self.partitions}) AS INT)"
        partitioned = materialize(
            messages.select("msg_key", "msg_value")
            .selectExpr(
                "*", "monotonically_increasing_id() + spark_partition_id() AS send_no"
            )
            .selectExpr(
                "*", f"{literal(topic)} AS topic", f"{partition_expr} AS log_partition"
            )
            .sortWithinPartitions("log_partition", "send_no")
            .selectExpr(
                "*",
                "spark_partition_id() AS task_no",
                "monotonically_increasing_id() AS row_no",
            )
        )
        run_stats = materialize(
            summarize(partitioned, run_keys, first_row="min(row_no)", size="count(*)")
        )
        cumulative_sizes = add_running_totals(
            run_stats, OrderSpec(PARTITION_KEYS, ["task_no"]), earlier=("sum", "size")
        )
        offset_shifts = lookup_join(
            cumulative_sizes, store.read(_PARTITION_LENGTHS), PARTITION_KEYS
        ).selectExpr(
            *run_keys, "coalesce(length, 0) + coalesce(earlier, 0) - first_row AS shift"
        )
        new_messages = lookup_join(
            partitioned, broadcast_if_small(offset_shifts, run_stats.count()), run_keys
        ).selectExpr(
            "*",
            "row_no + shift AS log_offset",
            "current_timestamp() AS log_time",
            "1 AS time_type",
        )
        store.commit(
            {
                _MESSAGES: new_messages,
                _PARTITION_LENGTHS: summarize(
                    run_stats, PARTITION_KEYS, length="sum(size)"
                ),
            }
        )

    def _group_store(self, group_id: str) -> FolderStore:
        """Return the group's dedicated store, which avoids write races with the publisher and other groups."""
        return FolderStore(self.spark, f"{self.root}/groups/{group_id.encode().hex()}")


def _filter_from_offsets(
    messages: DataFrame, start_offsets: DataFrame | None
) -> DataFrame:
    """Drop messages below each given partition's start_offset. A coarse pre-filter lets the scan skip earlier data."""
    if start_offsets is None:
        return messages
    offset_ranges = start_offsets.selectExpr(
        *PARTITION_KEYS, "start_offset AS low", f"{MAX_OFFSET}L AS high"
    ).collect()
    for topic, topic_ranges in groupby(sorted(offset_ranges), attrgetter("topic")):
        topic_ranges = list(topic_ranges)
        partition_bounds = [
            -(2**31) - 1,
            *(row.log_partition for row in topic_ranges),
            2**31,
        ]
        unlisted_predicates = [
            f"log_partition BETWEEN {a + 1} AND {b - 1}"
            for a, b in pairwise(partition_bounds)
            if b > a + 1
        ]
        messages = messages.filter(
            " OR ".join(
                [
                    f"topic != {literal(topic)}",
                    *unlisted_predicates,
                    build_range_predicate(topic_ranges, "log_offset"),
                ]
            )
        )
    joined = lookup_join(
        messages,
        broadcast_if_small(
            start_offsets.select(*PARTITION_KEYS, "start_offset"), len(offset_ranges)
        ),
        PARTITION_KEYS,
    )
    return joined.filter("start_offset IS NULL OR log_offset >= start_offset").drop(
        "start_offset"
    )


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.filter(col("topic") == topic)
