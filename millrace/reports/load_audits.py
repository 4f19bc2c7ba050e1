"""Exactly-once audits of past loads by content, row count and offset coverage, plus commit latency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.time import MINUTE, floor_time, micros_between
from millrace.operators.batches import expired_ranges, with_commit_time
from millrace.operators.codec import decode
from millrace.operators.grouping import add_up, summarize
from millrace.operators.intervals import split_ranges_by_block, add_min_covering_value
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.messages import deduplicate_messages, decode_valid_records
from millrace.operators.offsets import count_between
from millrace.operators.ordered import OrderSpec, number_runs, add_running_totals
from millrace.operators.ranks import values_at_ranks
from millrace.operators.reader_groups import last_commits
from millrace.runtime import materialize
from millrace.schemas import (
    BATCH_KEYS,
    EMPLOYEE_SCHEMA,
    PARTITION_KEYS,
    POSITION_KEYS,
    Schema,
)

_DELAY_BUCKET_BITS = 20


def reconcile(
    messages: DataFrame, group_offsets: DataFrame, group_id: str, target: DataFrame
) -> DataFrame:
    """Return records whose counts differ between the target and the messages consumed by the group.

    `finding` describes the record's state in the target: missing, unexplained, too_few or too_many.
    """
    committed_offsets = last_commits(
        group_offsets.filter(col("group_id") == group_id)
    ).select(*PARTITION_KEYS, "next_offset")
    consumed_messages = lookup_join(
        messages, broadcast_if_small(materialize(committed_offsets)), PARTITION_KEYS
    ).filter("log_offset < next_offset")
    expected = decode_valid_records(
        deduplicate_messages(consumed_messages), target.schema
    )
    combined = expected.selectExpr(
        *target.columns, "1 AS log_count", "0 AS target_count"
    ).union(target.selectExpr("*", "0", "1"))
    finding_expr = """CASE WHEN target_count = 0 THEN 'missing' WHEN log_count = 0 THEN 'unexplained'
                      WHEN target_count < log_count THEN 'too_few' ELSE 'too_many' END"""
    return (
        add_up(combined, target.columns)
        .filter("log_count != target_count")
        .selectExpr("*", f"{finding_expr} AS finding")
    )


def audit_ledger_counts(
    messages: DataFrame,
    batch_ranges: DataFrame,
    ledger: DataFrame,
    schema: Schema = EMPLOYEE_SCHEMA,
) -> DataFrame:
    """Compare each batch's ledger row count with the number of valid messages in its offset ranges.

    `verdict` is the first match in this order: unplanned, uncommitted, expired, short, over, ok.
    """
    valid_messages = decode(messages, schema).filter("valid")
    batch_metrics = (
        count_between(
            batch_ranges.drop("planned_at"),
            "from_offset",
            "until_offset",
            valid_messages,
            "expected_rows",
        )
        .select(*BATCH_KEYS, "expected_rows")
        .unionByName(
            ledger.selectExpr(*BATCH_KEYS, "row_count AS ledger_rows"),
            allowMissingColumns=True,
        )
        .unionByName(
            expired_ranges(batch_ranges, messages).selectExpr(
                *BATCH_KEYS, "1 AS expired"
            ),
            allowMissingColumns=True,
        )
    )
    verdict_expr = """CASE WHEN expected_rows IS NULL THEN 'unplanned' WHEN ledger_rows IS NULL THEN 'uncommitted'
                      WHEN expired > 0 THEN 'expired' WHEN ledger_rows < expected_rows THEN 'short'
                      WHEN ledger_rows > expected_rows THEN 'over' ELSE 'ok' END"""
    return add_up(batch_metrics, BATCH_KEYS).selectExpr(
        *BATCH_KEYS, "ledger_rows", "expected_rows", f"{verdict_expr} AS verdict"
    )


def audit_coverage(
    messages: DataFrame, batch_ranges: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Split each partition into runs of consecutive messages covered by the same number of committed batches.

    `finding` is once, doubled, lost, or pending (an unloaded run at the end of the partition). A sweep-line pass adds
    one at each range start and subtracts one at each range end, which avoids a range join against the messages.
    """
    range_boundaries = _committed(batch_ranges, ledger).selectExpr(
        *PARTITION_KEYS,
        "stack(2, from_offset, 1, until_offset, -1) AS (log_offset, step)",
        "false AS is_message",
    )
    sweep_points = summarize(
        range_boundaries.union(messages.selectExpr(*POSITION_KEYS, "0", "true")),
        POSITION_KEYS,
        step="sum(step)",
        is_message="bool_or(is_message)",
    )
    coverage = add_running_totals(
        materialize(sweep_points),
        OrderSpec.by_number(PARTITION_KEYS, "log_offset"),
        inclusive=True,
        times_loaded=("sum", "step"),
        changed_at=("max", "IF(step != 0, log_offset, NULL)"),
    )
    segments = summarize(
        coverage.filter("is_message"),
        [*PARTITION_KEYS, "changed_at", "times_loaded"],
        first_offset="min(log_offset)",
        last_offset="max(log_offset)",
        message_count="count(*)",
    )
    # Merge segments with the same load count into one run when there are no messages between them.
    segments = materialize(segments)
    runs = summarize(
        number_runs(
            segments,
            OrderSpec.by_number(PARTITION_KEYS, "first_offset", slice_bits=20),
            "times_loaded",
        ),
        [*PARTITION_KEYS, "run_no"],
        first_offset="min(first_offset)",
        last_offset="max(last_offset)",
        message_count="sum(message_count)",
        times_loaded="max(times_loaded)",
    )
    finding_expr = """CASE WHEN times_loaded = 1 THEN 'once' WHEN times_loaded > 1 THEN 'doubled'
                      WHEN last_offset = final_offset THEN 'pending' ELSE 'lost' END"""
    return lookup_join(
        runs,
        summarize(segments, PARTITION_KEYS, final_offset="max(last_offset)"),
        PARTITION_KEYS,
    ).selectExpr("* EXCEPT (run_no, final_offset)", f"{finding_expr} AS finding")


def commit_latency(
    messages: DataFrame, batch_ranges: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute the exact p50, p99 and maximum latency from message timestamp to first commit, per minute."""
    message_times = deduplicate_messages(messages.select(*POSITION_KEYS, "log_time"))
    range_blocks = split_ranges_by_block(
        messages, _committed(batch_ranges, ledger), "committed_at"
    )
    latencies = materialize(
        add_min_covering_value(message_times, range_blocks, "visible_at").selectExpr(
            f"{floor_time('log_time', MINUTE)} AS minute_start",
            f"{micros_between('log_time', 'visible_at')} AS delay",
        )
    )
    group_keys = ["minute_start"]
    percentile_ranks = {
        f"p{percentile}_micros": f"({percentile} * n + 99) DIV 100"
        for percentile in (50, 99)
    }
    minute_stats = summarize(
        latencies,
        group_keys,
        message_count="count(*)",
        committed_count="count(delay)",
        max_micros="max(delay)",
    )
    return lookup_join(
        minute_stats,
        values_at_ranks(
            latencies, group_keys, "delay", _DELAY_BUCKET_BITS, **percentile_ranks
        ),
        group_keys,
    ).select(
        *group_keys, "message_count", "committed_count", *percentile_ranks, "max_micros"
    )


def _committed(batch_ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    return with_commit_time(
        batch_ranges.filter("from_offset < until_offset"), ledger
    ).filter("committed_at IS NOT NULL")
