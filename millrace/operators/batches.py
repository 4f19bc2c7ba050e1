"""Operators on loader batch metadata: planned offset ranges, the commit ledger, and transaction events."""

from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import extents
from millrace.schemas import ATTEMPT_KEYS, BATCH_KEYS, PARTITION_KEYS


def with_commit_time(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the committed_at of each row's batch, or null if the batch is not in the ledger."""
    return lookup_join(df, ledger.select(*BATCH_KEYS, "committed_at"), BATCH_KEYS)


def expired_ranges(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Return non-empty ranges that start before their partition's earliest retained offset, or whose partition is empty."""
    joined = lookup_join(
        ranges.filter("from_offset < until_offset"), extents(messages), PARTITION_KEYS
    )
    return joined.filter("first_offset IS NULL OR from_offset < first_offset").select(
        *ranges.columns
    )


def attempts(txn_events: DataFrame) -> DataFrame:
    """Aggregate events into one row per transaction attempt. Exact duplicate events are counted once."""
    # Only duplicate writes affect the result, so other events and their long error messages skip the deduplication shuffle.
    is_write = "phase = 'write'"
    events = (
        txn_events.filter(is_write)
        .distinct()
        .union(txn_events.filter(f"NOT {is_write}"))
    )
    return summarize(
        events,
        ATTEMPT_KEYS,
        started_at="min(event_time)",
        ended_at="max(event_time)",
        begin_time="min(event_time) FILTER (WHERE phase = 'begin')",
        commit_time="min(event_time) FILTER (WHERE phase = 'commit')",
        prepared="bool_or(phase = 'precommit')",
        aborted="bool_or(phase = 'abort')",
        rows_written=f"coalesce(sum(row_count) FILTER (WHERE {is_write}), 0)",
    )
