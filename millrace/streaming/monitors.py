"""Streaming jobs that monitor throughput, invalid message rates and loader acknowledgement latency."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.time import (
    COMMIT_TIMEOUT_SECONDS,
    MINUTE,
    WINDOW_SECONDS,
    floor_time,
    seconds_to_micros,
    micros_between,
)
from millrace.operators.codec import decode
from millrace.operators.grouping import add_up, summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.offsets import MAX_OFFSET, build_range_predicate
from millrace.operators.ordered import OrderSpec, add_running_totals
from millrace.schemas import (
    EMPLOYEE_SCHEMA,
    PARTITION_KEYS,
    POSITION_KEYS,
    POSITION_SCHEMA,
    Schema,
)
from millrace.sinks.store import Store, Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob

VALUE_BYTES_EXPR = "CAST(coalesce(octet_length(msg_value), 0) AS BIGINT) AS value_bytes"

TRAFFIC = Table(
    "traffic",
    "topic STRING, step_start TIMESTAMP, message_count BIGINT, value_bytes BIGINT",
    merge=partial(add_up, keys=["topic", "step_start"]),
    merge_key="step_start",
)
REJECT_RATES = Table(
    "reject_rates",
    "topic STRING, minute_start TIMESTAMP, message_count BIGINT, invalid_count BIGINT",
    merge=partial(add_up, keys=["topic", "minute_start"]),
    merge_key="minute_start",
)
ACKNOWLEDGEMENTS = Table(
    "acknowledgements",
    f"{POSITION_SCHEMA}, committed_at TIMESTAMP",
    merge=lambda df: summarize(df, POSITION_KEYS, committed_at="min(committed_at)"),
    index="log_offset",
)
LAST_ACKNOWLEDGED_OFFSETS = Table(
    "acknowledged_up_to",
    "topic STRING, log_partition INT, last_offset BIGINT",
    merge=lambda df: summarize(df, PARTITION_KEYS, last_offset="max(last_offset)"),
)
AWAITED_MESSAGES = Table(
    "waited", f"{POSITION_SCHEMA}, log_time TIMESTAMP", index="log_offset"
)
OVERDUE_MESSAGES = Table("overdue", f"{POSITION_SCHEMA}, log_time TIMESTAMP")


@dataclass(frozen=True)
class SlidingThroughput(StreamJob):
    """Count messages and bytes per topic over a sliding window.

    Windows are summed from stored per-step totals, which avoids copying each message into every window it belongs to.
    """

    step_seconds: float = WINDOW_SECONDS
    steps_per_span: int = 12

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.selectExpr(
            *POSITION_KEYS,
            f"{floor_time('log_time', self.step_seconds)} AS step_start",
            VALUE_BYTES_EXPR,
        )

    def writes(self, batch: MicroBatch) -> Writes:
        step_totals = summarize(
            batch.rows,
            ["topic", "step_start"],
            message_count="count(*)",
            value_bytes="sum(value_bytes)",
        )
        return {TRAFFIC: step_totals}

    def spans(self, store: Store) -> DataFrame:
        """Return one row per topic and non-empty sliding window."""
        span_start = f"timestamp_micros(unix_micros(step_start) - steps_back * {seconds_to_micros(self.step_seconds)})"
        exploded_steps = (
            store.read(TRAFFIC)
            .selectExpr(
                "*", f"explode(sequence(0, {self.steps_per_span - 1})) AS steps_back"
            )
            .selectExpr(
                "topic", f"{span_start} AS span_start", "message_count", "value_bytes"
            )
        )
        rate_expr = f"message_count / {self.step_seconds * self.steps_per_span}D AS messages_per_second"
        return add_up(exploded_steps, ["topic", "span_start"]).selectExpr(
            "*", rate_expr
        )


@dataclass(frozen=True)
class RejectRateAlerts(StreamJob):
    """Count invalid messages per minute, and alert when a minute with enough messages exceeds `max_invalid_percent`."""

    schema: Schema = EMPLOYEE_SCHEMA
    min_messages: int = 20
    max_invalid_percent: float = 5

    def prepare(self, messages: DataFrame) -> DataFrame:
        minute_expr = f"{floor_time('log_time', MINUTE)} AS minute_start"
        return decode(messages, self.schema).selectExpr(
            *POSITION_KEYS, minute_expr, "valid"
        )

    def writes(self, batch: MicroBatch) -> Writes:
        aggregates = {
            "message_count": "count(*)",
            "invalid_count": "count_if(NOT valid)",
        }
        return {
            REJECT_RATES: summarize(batch.rows, ["topic", "minute_start"], **aggregates)
        }

    def minutes(self, store: Store) -> DataFrame:
        """Return per-minute counts with is_alert and incident_start, the first minute in a run of consecutive alerts."""
        exceeds_threshold = (
            f"100 * invalid_count > {self.max_invalid_percent} * message_count"
        )
        is_alert = f"message_count >= {self.min_messages} AND {exceeds_threshold}"
        starts_incident = f"is_alert AND NOT {micros_between('last_alert', 'minute_start')} <=> {seconds_to_micros(MINUTE)}"
        # A topic has one row per minute regardless of volume (about 500,000 a year), so a single task can sort them.
        order = OrderSpec(["topic"], ["minute_start"])
        minutes = store.read(REJECT_RATES).selectExpr("*", f"{is_alert} AS is_alert")
        minutes = add_running_totals(
            minutes, order, last_alert=("max", "IF(is_alert, minute_start, NULL)")
        )
        minutes = add_running_totals(
            minutes,
            order,
            inclusive=True,
            opened=("max", f"IF({starts_incident}, minute_start, NULL)"),
        )
        return minutes.selectExpr(
            "* EXCEPT (last_alert, opened)",
            "IF(is_alert, opened, NULL) AS incident_start",
        )


@dataclass(frozen=True)
class DeadlineMisses(StreamJob):
    """Find messages that a consumer group has not acknowledged, or acknowledged only after the deadline.

    Additional commits can only make an acknowledgement earlier, so on-time messages need no state. A pending message
    is written once, and reread only by the batch whose commits cover its offset. `misses` rechecks overdue messages
    against every commit received. The two streams may therefore interleave in any order.
    """

    group_id: str
    deadline_seconds: float = COMMIT_TIMEOUT_SECONDS

    repeats_are_harmless = True

    def events(self, messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
        """Union messages and commits into the job's input, keying each commit by the last offset it acknowledges."""
        commits = group_offsets.filter(
            (col("group_id") == self.group_id) & col("next_offset").isNotNull()
        )
        commit_events = commits.selectExpr(
            *PARTITION_KEYS, "next_offset - 1 AS log_offset", "committed_at"
        )
        return messages.unionByName(commit_events, allowMissingColumns=True)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*POSITION_KEYS, "log_time", "committed_at")

    def writes(self, batch: MicroBatch) -> Writes:
        store = batch.store
        commits = batch.rows.filter("committed_at IS NOT NULL")
        acked_offsets = summarize(
            commits, PARTITION_KEYS, last_offset="max(log_offset)"
        )
        events = batch.rows
        if store.holds(ACKNOWLEDGEMENTS):
            events = events.unionByName(
                batch.keep(self._newly_acknowledged(store, acked_offsets)),
                allowMissingColumns=True,
            )
            messages = events.filter("log_time IS NOT NULL")
            offset_ranges = summarize(
                messages,
                ["log_partition"],
                low="min(log_offset)",
                high=f"{MAX_OFFSET}L",
            ).collect()
            stored_acks = store.read(ACKNOWLEDGEMENTS).filter(
                build_range_predicate(offset_ranges, "log_offset")
            )
            events = events.unionByName(stored_acks, allowMissingColumns=True)
        missed = batch.keep(self._missed(events))
        return {
            ACKNOWLEDGEMENTS: ACKNOWLEDGEMENTS.merge(commits),
            LAST_ACKNOWLEDGED_OFFSETS: acked_offsets,
            AWAITED_MESSAGES: missed.filter("acknowledged_at IS NULL"),
            OVERDUE_MESSAGES: missed.filter("acknowledged_at IS NOT NULL"),
        }

    def misses(self, store: Store) -> DataFrame:
        """Return each missed message's position, log_time and acknowledged_at (null if unacknowledged)."""
        awaited = lookup_join(
            store.read(AWAITED_MESSAGES),
            broadcast_if_small(store.read(LAST_ACKNOWLEDGED_OFFSETS)),
            PARTITION_KEYS,
        )
        pending = awaited.filter(
            "last_offset IS NULL OR log_offset > last_offset"
        ).drop("last_offset")
        candidates = pending.union(store.read(OVERDUE_MESSAGES))
        return self._missed(
            candidates.unionByName(
                store.read(ACKNOWLEDGEMENTS), allowMissingColumns=True
            )
        )

    def _newly_acknowledged(self, store: Store, acked_offsets: DataFrame) -> DataFrame:
        """Return the stored messages between each partition's previous and current acknowledged offsets."""
        ranges_df = lookup_join(
            acked_offsets.withColumnRenamed("last_offset", "high"),
            store.read(LAST_ACKNOWLEDGED_OFFSETS),
            PARTITION_KEYS,
        )
        ranges_df = ranges_df.selectExpr(
            "log_partition", "topic", "coalesce(last_offset + 1, 0) AS low", "high"
        )
        offset_ranges = ranges_df.collect()
        candidates = store.read(AWAITED_MESSAGES).filter(
            build_range_predicate(offset_ranges, "log_offset")
        )
        joined = lookup_join(
            candidates,
            broadcast_if_small(ranges_df, len(offset_ranges)),
            PARTITION_KEYS,
            "inner",
        )
        return joined.filter("log_offset BETWEEN low AND high").drop("low", "high")

    def _missed(self, events: DataFrame) -> DataFrame:
        offsets = summarize(
            events,
            POSITION_KEYS,
            log_time="min(log_time)",
            committed_at="min(committed_at)",
        )
        descending_order = OrderSpec.by_number(PARTITION_KEYS, "log_offset").reversed()
        with_ack_times = add_running_totals(
            offsets,
            descending_order,
            inclusive=True,
            acknowledged_at=("min", "committed_at"),
        )
        is_on_time = f"{micros_between('log_time', 'acknowledged_at')} <= {seconds_to_micros(self.deadline_seconds)}"
        return with_ack_times.filter(
            f"log_time IS NOT NULL AND ({is_on_time}) IS NOT TRUE"
        ).drop("committed_at")
