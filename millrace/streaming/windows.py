"""Tumbling-window streaming jobs with three late-data policies: accept, route to a side table, or drop."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.types import ArrayType

from millrace.functions.sql import identifier, struct_of
from millrace.functions.time import COMMIT_SECONDS, WINDOW_SECONDS, add_seconds
from millrace.operators.codec import decode
from millrace.operators.grouping import add_up, summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.offsets import bitmaps
from millrace.operators.ordered import OrderSpec, add_running_totals
from millrace.operators.windows import assign_windows, collect_pages, merge_pages
from millrace.schemas import (
    EMPLOYEE_SCHEMA,
    PARTITION_KEYS,
    POSITION_KEYS,
    POSITION_SCHEMA,
    Schema,
    as_struct,
)
from millrace.sinks.store import WriteMode, Store, Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_WINDOW_MERGE_OPTIONS = {
    "merge": partial(add_up, keys=["window_start"]),
    "merge_key": "window_start",
}

WINDOW_COUNTS = Table(
    "window_counts",
    "window_start TIMESTAMP, message_count BIGINT",
    **_WINDOW_MERGE_OPTIONS,
)
CUTOFF_COUNTS = Table(
    "cutoff_counts",
    "window_start TIMESTAMP, on_time_count BIGINT, late_count BIGINT",
    **_WINDOW_MERGE_OPTIONS,
)
LATE_MESSAGES = Table(
    "late_messages",
    f"{POSITION_SCHEMA}, log_time TIMESTAMP, msg_key BINARY, msg_value BINARY",
)
PROGRESS = Table(
    "progress",
    "topic STRING, log_partition INT, last_offset BIGINT, newest TIMESTAMP",
    WriteMode.REPLACE,
)


@dataclass(frozen=True)
class CountWindows(StreamJob):
    """Count messages per window. Windows never close: later batches add to the stored counts."""

    window_seconds: float = WINDOW_SECONDS

    def prepare(self, messages: DataFrame) -> DataFrame:
        return assign_windows(messages, self.window_seconds).select(
            *POSITION_KEYS, "window_start"
        )

    def writes(self, batch: MicroBatch) -> Writes:
        return {
            WINDOW_COUNTS: summarize(
                batch.rows, ["window_start"], message_count="count(*)"
            )
        }

    def counts(self, store: Store) -> DataFrame:
        """Return the start, end and message count of each non-empty window."""
        window_end = add_seconds("window_start", self.window_seconds)
        return store.read(WINDOW_COUNTS).selectExpr(
            "window_start", f"{window_end} AS window_end", "message_count"
        )


@dataclass(frozen=True)
class CollectWindows(StreamJob):
    """Collect each window's valid records into pages of bounded size. Late records are appended as a new page."""

    schema: Schema = EMPLOYEE_SCHEMA
    window_seconds: float = WINDOW_SECONDS

    @property
    def pages(self) -> Table:
        item_schema = as_struct(
            "log_time TIMESTAMP, log_partition INT, log_offset BIGINT", self.schema
        )
        return Table(
            "window_pages",
            as_struct("window_start TIMESTAMP").add("items", ArrayType(item_schema)),
        )

    def expand(self, df: DataFrame) -> DataFrame:
        return (
            decode(df, self.schema)
            .filter("valid")
            .selectExpr(*POSITION_KEYS, "log_time", "record")
        )

    def writes(self, batch: MicroBatch) -> Writes:
        return {
            self.pages: collect_pages(
                assign_windows(batch.rows, self.window_seconds), ["record.*"]
            )
        }

    def lists(self, store: Store) -> DataFrame:
        """Return one row per window with record_count and the records in arrival order, each with its log position."""
        field_names = ["log_partition", "log_offset", *as_struct(self.schema).names]
        record_expr = struct_of(
            *(f"item.{identifier(name)} AS {identifier(name)}" for name in field_names)
        )
        return merge_pages(store.read(self.pages)).selectExpr(
            "window_start",
            "CAST(size(items) AS BIGINT) AS record_count",
            f"transform(items, item -> {record_expr}) AS records",
        )


@dataclass(frozen=True)
class CountWindowsWithCutoff(StreamJob):
    """Count on-time and late messages per window, and write the late ones to a side table.

    A window closes for a partition once that partition delivers a message at least `grace_seconds` past the window end.
    Spark's watermark advances only between batches; this one advances per offset, so batching does not affect results.
    Each partition must arrive in offset order, apart from duplicates; otherwise the job fails.
    """

    window_seconds: float = WINDOW_SECONDS
    grace_seconds: float = COMMIT_SECONDS

    needs_offset_order = True

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*POSITION_KEYS, "log_time", "msg_key", "msg_value")

    def writes(self, batch: MicroBatch) -> Writes:
        progress = batch.store.read(PROGRESS)
        log_times = batch.rows.select(*POSITION_KEYS, "log_time")
        with_max_time = add_running_totals(
            log_times,
            OrderSpec.by_number(PARTITION_KEYS, "log_offset"),
            newest_in_batch=("max", "log_time"),
        )
        closes_at = add_seconds(
            "window_start", self.window_seconds + self.grace_seconds
        )
        is_late = f"""IF(log_offset < last_offset,
            raise_error(concat('Partition ', log_partition, ' delivered offset ', log_offset, ' after ', last_offset)),
            coalesce(greatest(newest, newest_in_batch) >= {closes_at}, false))"""
        classified = assign_windows(
            lookup_join(with_max_time, progress, PARTITION_KEYS), self.window_seconds
        )
        classified = batch.keep(
            classified.selectExpr(
                *POSITION_KEYS, "window_start", f"{is_late} AS is_late"
            )
        )
        late_positions = broadcast_if_small(
            classified.filter("is_late").select(*POSITION_KEYS)
        )
        combined_progress = progress.union(log_times)
        return {
            CUTOFF_COUNTS: summarize(
                classified,
                ["window_start"],
                on_time_count="count_if(NOT is_late)",
                late_count="count_if(is_late)",
            ),
            LATE_MESSAGES: lookup_join(
                batch.rows, late_positions, POSITION_KEYS, "left_semi"
            ),
            PROGRESS: summarize(
                combined_progress,
                PARTITION_KEYS,
                last_offset="max(last_offset)",
                newest="max(newest)",
            ),
        }

    def counts(self, store: Store) -> DataFrame:
        """Return on_time_count and late_count for each non-empty window."""
        return store.read(CUTOFF_COUNTS)


def count_closed_windows(
    messages: DataFrame,
    window_seconds: float = WINDOW_SECONDS,
    delay_seconds: float = COMMIT_SECONDS,
) -> DataFrame:
    """Return an append-mode stream with one final count per window, for consumers that cannot handle updates.

    A window is emitted once the latest message is `delay_seconds` past its end. Open windows are held in Spark's state
    store and restored from the checkpoint; the watermark bounds that state and drops late messages.
    """
    watermarked = messages.withWatermark("log_time", f"{delay_seconds} seconds")
    # Bitmaps deduplicate redelivered messages with far less state than `dropDuplicates` would keep.
    blocks = bitmaps(
        watermarked.withColumn(
            "window", window("log_time", f"{window_seconds} seconds")
        ),
        "window",
    )
    counts = summarize(blocks, ["window"], message_count="sum(bit_count(offset_bits))")
    return counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "message_count"
    )


def run_closed_window_counts(
    counts: DataFrame, output_path: str, checkpoint: str
) -> DataFrame:
    """Run a `count_closed_windows` stream to the end of the log with off-heap RocksDB state, and return all output."""
    spark = counts.sparkSession
    previous_provider = spark.conf.get(_STATE_PROVIDER_SETTING)
    spark.conf.set(_STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
    try:
        query = counts.writeStream.trigger(availableNow=True).start(
            output_path, "parquet", checkpointLocation=checkpoint
        )
    finally:
        spark.conf.set(_STATE_PROVIDER_SETTING, previous_provider)
    query.awaitTermination()
    return spark.read.schema(counts.schema).parquet(output_path)


def with_dropped_counts(
    closed_windows: DataFrame,
    messages: DataFrame,
    window_seconds: float = WINDOW_SECONDS,
    delay_seconds: float = COMMIT_SECONDS,
) -> DataFrame:
    """Add dropped_count, the number of messages dropped by the watermark, by reconciling against the source log.

    A window whose messages were all dropped was never emitted, and gets a row with a message_count of 0.
    """
    (max_time_ms,) = messages.selectExpr("unix_millis(max(log_time))").first()
    window_end = add_seconds("window_start", window_seconds)
    is_closed = f"{add_seconds(window_end, delay_seconds)} <= timestamp_millis({max_time_ms or 0}L)"
    blocks = bitmaps(
        assign_windows(messages, window_seconds).filter(is_closed), "window_start"
    )
    logged_counts = summarize(
        blocks, ["window_start"], logged_count="sum(bit_count(offset_bits))"
    )
    return lookup_join(
        logged_counts, closed_windows.drop("window_end"), ["window_start"]
    ).selectExpr(
        "window_start",
        f"{window_end} AS window_end",
        "coalesce(message_count, 0) AS message_count",
        "logged_count - coalesce(message_count, 0) AS dropped_count",
    )
