"""Outcome and outage reports for the loaders' database transactions."""

from pyspark.sql import DataFrame

from millrace.functions.time import (
    COMMIT_TIMEOUT_SECONDS,
    seconds_to_micros,
    micros_between,
)
from millrace.operators.batches import attempts, with_commit_time
from millrace.operators.grouping import summarize
from millrace.operators.hot_keys import apply_ordered_by_key
from millrace.operators.ordered import OrderSpec, add_running_totals
from millrace.schemas import ATTEMPT_KEYS


def outcomes(
    txn_events: DataFrame,
    ledger: DataFrame,
    timeout_seconds: float = COMMIT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Classify each attempt as committed, aborted, in_doubt or abandoned, and flag timeouts and missing events."""
    outcome_expr = """CASE WHEN commit_time IS NOT NULL THEN 'committed' WHEN aborted THEN 'aborted'
                      WHEN prepared THEN 'in_doubt' ELSE 'abandoned' END"""
    return with_commit_time(attempts(txn_events), ledger).selectExpr(
        *ATTEMPT_KEYS,
        "started_at",
        "ended_at",
        "rows_written",
        f"{outcome_expr} AS outcome",
        f"{micros_between('started_at', 'ended_at')} > {seconds_to_micros(timeout_seconds)} AS timed_out",
        "begin_time IS NULL OR (commit_time IS NOT NULL AND NOT prepared) AS events_missing",
        "committed_at IS NOT NULL AS batch_in_ledger",
    )


def find_outages(txn_events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find each loader's runs of consecutive failures, with the recovery time and count of batches never committed."""
    txn_attempts = with_commit_time(attempts(txn_events), ledger).selectExpr(
        *ATTEMPT_KEYS, "started_at", "commit_time", "committed_at IS NULL AS is_lost"
    )
    return apply_ordered_by_key(
        txn_attempts, ["query_id"], ["batch_id", "attempt"], _group_consecutive_failures
    )


def _group_consecutive_failures(tried: DataFrame, order: OrderSpec) -> DataFrame:
    """Group consecutive failed attempts into outages (gaps and islands).

    A run of failures and the success that ends it share the same count of prior successes, which is the grouping key.
    """
    failed_filter = "FILTER (WHERE commit_time IS NULL)"
    runs = summarize(
        add_running_totals(
            tried, order, successes=("sum", "nvl2(commit_time, 1, NULL)")
        ),
        ["query_id", "successes"],
        opening=f"min(struct(batch_id, attempt)) {failed_filter}",
        failed_count=f"count(*) {failed_filter}",
        started_at=f"min(started_at) {failed_filter}",
        recovered_at="min(commit_time)",
        lost_batches="count(DISTINCT IF(commit_time IS NULL AND is_lost, batch_id, NULL))",
    )
    return runs.filter("failed_count > 0").selectExpr(
        "query_id",
        "opening.batch_id AS first_batch_id",
        "opening.attempt AS first_attempt",
        "failed_count",
        "started_at",
        "recovered_at",
        "lost_batches",
    )
