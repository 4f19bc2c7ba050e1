"""Log health reports: partition statistics, offset gaps, idle intervals and message lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.time import (
    DAY,
    MINUTE,
    WINDOW_SECONDS,
    add_seconds,
    floor_time,
    seconds_to_micros,
    micros_between,
)
from millrace.operators.grouping import summarize
from millrace.operators.messages import deduplicate_messages
from millrace.operators.offsets import bitmaps, count_between
from millrace.operators.ordered import OrderSpec, add_running_totals
from millrace.operators.windows import assign_windows
from millrace.runtime import materialize
from millrace.schemas import PARTITION_KEYS, POSITION_KEYS

WAIT_SECONDS = (0, 5, 10, 30, 100, 600, 3600)

_OFFSET_ORDER = OrderSpec.by_number(PARTITION_KEYS, "log_offset")


def partition_health(messages: DataFrame) -> DataFrame:
    """Report each partition's offset range, volume, redeliveries and skew (message count over the topic mean)."""
    message_stats = summarize(
        messages,
        POSITION_KEYS,
        deliveries="count(*)",
        size="max(coalesce(octet_length(msg_value), 0))",
    )
    partition_stats = summarize(
        message_stats,
        PARTITION_KEYS,
        message_count="count(*)",
        redelivered_rows="sum(deliveries - 1)",
        first_offset="min(log_offset)",
        last_offset="max(log_offset)",
        missing_offsets="max(log_offset) - min(log_offset) - (count(*) - 1)",
        value_bytes="sum(size)",
    )
    return partition_stats.selectExpr(
        "*", "message_count / avg(message_count) OVER (PARTITION BY topic) AS skew"
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps, with the timestamps of the messages before and after each gap."""
    with_previous = add_running_totals(
        _get_message_times(messages),
        _OFFSET_ORDER,
        offset_before=("max", "log_offset"),
        time_before=("last", "log_time"),
    )
    return with_previous.filter("log_offset - 1 > offset_before").selectExpr(
        *PARTITION_KEYS,
        "offset_before + 1 AS first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - 1 - offset_before AS missing_count",
        "time_before",
        "log_time AS time_after",
    )


def find_idle_intervals(
    messages: DataFrame, window_seconds: float = WINDOW_SECONDS
) -> DataFrame:
    """Find runs of empty windows between two non-empty windows, per topic."""
    active_windows = (
        assign_windows(messages, window_seconds)
        .select("topic", "window_start")
        .distinct()
    )
    window_end_expr = add_seconds("window_start", window_seconds)
    empty_windows_expr = f"{micros_between('idle_start', 'window_start')} DIV {seconds_to_micros(window_seconds)}"
    return (
        add_running_totals(
            active_windows,
            OrderSpec.by_time(["topic"], "window_start", DAY),
            idle_start=("max", window_end_expr),
        )
        .filter("idle_start < window_start")
        .selectExpr(
            "topic",
            "idle_start",
            "window_start AS idle_end",
            f"{empty_windows_expr} AS empty_windows",
        )
    )


def compute_lateness_loss_curve(
    messages: DataFrame,
    thresholds: Sequence[int] = WAIT_SECONDS,
    window_seconds: float = WINDOW_SECONDS,
) -> DataFrame:
    """Count late messages and affected windows per topic and lateness threshold (in seconds).

    A message is late if it lags its partition's running maximum timestamp by more than the threshold.
    """
    with_max_time = assign_windows(
        add_running_totals(
            _get_message_times(messages), _OFFSET_ORDER, newest=("max", "log_time")
        ),
        window_seconds,
    )
    lateness_expr = micros_between("log_time", "newest")
    late_count_entries = ", ".join(
        f"{threshold}, count_if({lateness_expr} > {seconds_to_micros(threshold)})"
        for threshold in thresholds
    )
    window_stats = summarize(
        with_max_time,
        ["topic", "window_start"],
        messages="count(*)",
        late_by_wait=f"map({late_count_entries})",
    )
    return summarize(
        window_stats.selectExpr(
            "topic", "messages", "explode(late_by_wait) AS (wait_seconds, late)"
        ),
        ["topic", "wait_seconds"],
        message_count="sum(messages)",
        late_count="sum(late)",
        late_share="sum(late) / sum(messages)",
        windows_affected="count_if(late > 0)",
    )


def find_offsets_for_times(messages: DataFrame) -> DataFrame:
    """Find the seek offset for each partition and minute, and count the older messages that would also be read.

    Covers every minute in which the topic has messages. All messages from that minute onward are at or above the
    seek offset, so `older_count` is the total at or above that offset minus the count from that minute onward.
    """
    minute_expr = f"{floor_time('log_time', MINUTE)} AS minute_start"
    minute_stats = materialize(
        summarize(
            bitmaps(
                messages, minute_expr, low="min(log_offset)", high="max(log_offset)"
            ),
            [*PARTITION_KEYS, "minute_start"],
            messages="sum(bit_count(offset_bits))",
            low="min(low)",
            high="max(high)",
        )
    )
    # Collect minutes into one array per day to keep the join small, since topic is the only join key.
    minutes_by_day = summarize(
        minute_stats,
        ["topic", f"{floor_time('minute_start', DAY)} AS day"],
        minutes="collect_set(minute_start)",
    )
    time_index = (
        summarize(minute_stats, PARTITION_KEYS, end_offset="max(high) + 1")
        .join(minutes_by_day, "topic")
        .repartition(*PARTITION_KEYS)
        .selectExpr(*PARTITION_KEYS, "end_offset", "explode(minutes) AS minute_start")
        .join(minute_stats, [*PARTITION_KEYS, "minute_start"], "left")
    )
    # Each log partition has one row per minute regardless of volume, so a single task can sort it.
    minute_desc_order = OrderSpec(PARTITION_KEYS, ["minute_start"], descending=True)
    running_totals = add_running_totals(
        time_index,
        minute_desc_order,
        inclusive=True,
        lowest=("min", "low"),
        newer=("sum", "messages"),
    )
    seek_offset_expr = "coalesce(lowest, end_offset) AS seek_offset"
    seek_offsets = materialize(
        running_totals.selectExpr(
            *PARTITION_KEYS,
            "minute_start",
            "end_offset",
            "coalesce(newer, 0) AS newer",
            seek_offset_expr,
        )
    )
    return count_between(
        seek_offsets, "seek_offset", "end_offset", messages, "to_read"
    ).selectExpr(
        *PARTITION_KEYS, "minute_start", "seek_offset", "to_read - newer AS older_count"
    )


def _get_message_times(messages: DataFrame) -> DataFrame:
    return deduplicate_messages(messages.select(*POSITION_KEYS, "log_time"))
