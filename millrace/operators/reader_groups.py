"""Committed offsets and start offset resolution for reader groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.operators.grouping import get_latest_per_key, summarize
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import extents
from millrace.schemas import PARTITION_KEYS

GROUP_PARTITION = ("group_id", *PARTITION_KEYS)


def get_effective_commits(group_offsets: DataFrame) -> DataFrame:
    """Return commits with a non-null offset, keeping the highest offset per group, partition and commit time."""
    non_null_commits = group_offsets.filter("next_offset IS NOT NULL")
    return summarize(
        non_null_commits,
        [*GROUP_PARTITION, "committed_at"],
        next_offset="max(next_offset)",
    )


def last_commits(group_offsets: DataFrame) -> DataFrame:
    """Return the latest commit with a non-null offset for each group and partition."""
    return get_latest_per_key(
        group_offsets.filter("next_offset IS NOT NULL"),
        GROUP_PARTITION,
        ["committed_at", "next_offset"],
    )


def get_start_offsets(
    messages: DataFrame, group_offsets: DataFrame, group_id: str | None = None
) -> DataFrame:
    """Return each group's start offset per partition: the committed offset if in range, otherwise the end offset.

    With `group_id`, covers that group in every partition. Otherwise covers each group in the topics it has ever
    committed to. start_rule records which case applies: saved, missing, expired or ahead.
    """
    return resolve_start_offsets(extents(messages), group_offsets, group_id)


def resolve_start_offsets(
    partitions: DataFrame, group_offsets: DataFrame, group_id: str | None = None
) -> DataFrame:
    """Resolve start offsets like `get_start_offsets`, given only each partition's first_offset and end_offset."""
    if group_id is None:
        subscriptions = partitions.join(
            group_offsets.select("group_id", "topic").distinct(), "topic"
        )
    else:
        subscriptions = partitions.withColumn("group_id", lit(group_id))
    committed_offsets = last_commits(group_offsets).selectExpr(
        *GROUP_PARTITION, "next_offset AS saved_offset"
    )
    rule_expr = """CASE WHEN saved_offset IS NULL THEN 'missing' WHEN saved_offset < first_offset THEN 'expired'
                   WHEN saved_offset > end_offset THEN 'ahead' ELSE 'saved' END"""
    return (
        lookup_join(subscriptions, committed_offsets, GROUP_PARTITION)
        .selectExpr("*", f"{rule_expr} AS start_rule")
        .selectExpr(
            "*", "IF(start_rule = 'saved', saved_offset, end_offset) AS start_offset"
        )
    )
