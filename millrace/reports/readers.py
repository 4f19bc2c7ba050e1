"""Consumer group reports: backlog, retention, lag and offset rewinds."""

from pyspark.sql import DataFrame

from millrace.functions.time import MINUTE, micros_between
from millrace.operators.grouping import summarize
from millrace.operators.hot_keys import apply_ordered_by_key
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import count_between, extents
from millrace.operators.ordered import OrderSpec, add_running_totals, join_totals_as_of
from millrace.operators.reader_groups import (
    GROUP_PARTITION,
    get_effective_commits,
    get_start_offsets,
)
from millrace.operators.thresholds import find_first_crossing
from millrace.runtime import materialize
from millrace.schemas import PARTITION_KEYS


def compute_backlogs(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Compute the start offset, backlog and messages skipped by a reset to latest, per group and partition."""
    reset_condition = "start_rule IN ('missing', 'expired')"
    start_offsets = materialize(get_start_offsets(messages, group_offsets))
    unread_counts = count_between(
        start_offsets,
        f"IF({reset_condition}, first_offset, start_offset)",
        "end_offset",
        messages,
        "unread",
    )
    return unread_counts.selectExpr(
        *GROUP_PARTITION,
        "saved_offset",
        "end_offset",
        "start_rule",
        "start_offset",
        f"IF({reset_condition}, 0, unread) AS backlog_count",
        f"IF({reset_condition}, unread, 0) AS skipped_count",
    )


def compute_retention_floors(
    messages: DataFrame, group_offsets: DataFrame
) -> DataFrame:
    """Find the lowest offset each partition must retain for its consumer groups, and identify the slowest group.

    Only groups whose committed offset is still in the log are considered. If a partition has no such group, no
    messages are known to be consumed, so none are reported as trimmable.
    """
    in_range_offsets = get_start_offsets(messages, group_offsets).filter(
        "start_rule = 'saved'"
    )
    slowest_groups = summarize(
        in_range_offsets,
        PARTITION_KEYS,
        reader_count="count(*)",
        slowest="min(struct(start_offset, group_id))",
    )
    retention_floors = lookup_join(
        extents(messages), slowest_groups, PARTITION_KEYS
    ).selectExpr(
        *PARTITION_KEYS,
        "first_offset",
        "coalesce(slowest.start_offset, first_offset) AS keep_from_offset",
        "coalesce(reader_count, 0) AS reader_count",
        "slowest.group_id AS slowest_group",
    )
    return count_between(
        materialize(retention_floors),
        "first_offset",
        "keep_from_offset",
        messages,
        "trimmable_count",
    )


def compute_lag_history(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Compute consumer lag at each commit, as offsets behind the log end and as the age of the next message."""
    time_order = OrderSpec.by_time(PARTITION_KEYS, "log_time", MINUTE)
    offset_desc_order = OrderSpec.by_number(PARTITION_KEYS, "log_offset").reversed()
    commits = materialize(get_effective_commits(group_offsets))
    commits = join_totals_as_of(
        commits,
        "committed_at",
        messages,
        time_order,
        end_offset=("max", "log_offset + 1"),
    )
    commits = materialize(commits)
    commits = join_totals_as_of(
        commits,
        "next_offset",
        messages,
        offset_desc_order,
        next_time=("last", "log_time"),
    )
    return commits.selectExpr(
        *GROUP_PARTITION,
        "committed_at",
        "next_offset",
        "end_offset",
        "end_offset - least(next_offset, end_offset) AS lag_offsets",
        f"greatest({micros_between('next_time', 'committed_at')}, 0) AS lag_micros",
    )


def find_offset_rewinds(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset, with the replayed message count and when it regained that offset."""
    rewinds = materialize(
        apply_ordered_by_key(
            get_effective_commits(group_offsets),
            GROUP_PARTITION,
            ["committed_at"],
            _find_rewind_commits,
        )
    )
    return count_between(
        rewinds, "next_offset", "previous_offset", messages, "replayed_count"
    ).select(
        *GROUP_PARTITION,
        "committed_at",
        "previous_offset",
        "next_offset",
        "replayed_count",
        "caught_up_at",
    )


def _find_rewind_commits(commits: DataFrame, order: OrderSpec) -> DataFrame:
    flagged_commits = add_running_totals(
        commits, order, before=("last", "next_offset")
    ).selectExpr(
        "* EXCEPT (before)", "IF(next_offset < before, before, NULL) AS previous_offset"
    )
    rewinds = find_first_crossing(
        order.settled(flagged_commits), order, "next_offset", "previous_offset"
    )
    return rewinds.withColumnRenamed("reached_at", "caught_up_at")
