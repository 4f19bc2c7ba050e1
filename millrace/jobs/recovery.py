"""Recover batches left uncommitted by crashed loaders. Recovered rows and their ledger entries commit atomically."""

from pyspark.sql import DataFrame

from millrace.functions.sql import struct_of
from millrace.operators.batches import attempts, expired_ranges, with_commit_time
from millrace.operators.grouping import summarize
from millrace.operators.intervals import split_ranges_by_block, add_min_covering_value
from millrace.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from millrace.operators.messages import deduplicate_messages, decode_valid_records
from millrace.operators.offsets import BLOCK_KEYS, with_offset_block
from millrace.runtime import materialize
from millrace.schemas import (
    ATTEMPT_KEYS,
    BATCH_KEYS,
    EMPLOYEE_SCHEMA,
    EMPLOYEE_FIELDS,
    LEDGER_ENTRY_SCHEMA,
    POSITION_KEYS,
    POSITION_SCHEMA,
)
from millrace.sinks.store import MAIN_TABLE, Batch, Store, Table

_BATCH_SCHEMA = "query_id STRING, batch_id BIGINT"

LEDGER = Table("ledger", LEDGER_ENTRY_SCHEMA)
REPLAYED = Table(MAIN_TABLE, f"{POSITION_SCHEMA}, {_BATCH_SCHEMA}, {EMPLOYEE_SCHEMA}")
EXPIRED_BATCHES = Table("expired_batches", f"{_BATCH_SCHEMA}, expired_ranges BIGINT")
RECOVERED = Table(
    MAIN_TABLE, f"{POSITION_SCHEMA}, {_BATCH_SCHEMA}, attempt INT, {EMPLOYEE_SCHEMA}"
)
DISCARDED = Table(
    "discarded_attempts",
    f"{_BATCH_SCHEMA}, attempt INT, staged_count BIGINT, reason STRING",
)
PUBLISHED = Table("published_attempts", f"{_BATCH_SCHEMA}, attempt INT")


def adopt_ledger(store: Store, ledger: DataFrame) -> None:
    """Idempotently copy the loaders' ledger into the store. The recovery jobs read and append to this copy."""
    store.commit({LEDGER: ledger}, Batch("adopt_ledger", 0))


def replay_uncommitted(store: Store, messages: DataFrame, ranges: DataFrame) -> None:
    """Load valid messages covered only by uncommitted batches, assigning each to the earliest batch that planned it.

    Every uncommitted batch gets a ledger entry, even if it has no rows. Batches that start before the log's earliest
    retained offset cannot be fully replayed, and remain in `expired_batches` as a record of the data loss.
    """
    ranges = with_commit_time(ranges, store.read(LEDGER))
    # Committed batches sort first, so one lookup determines both whether a message is loaded and which batch owns it.
    claim_expr = (
        "struct(committed_at IS NULL AS uncommitted, planned_at, query_id, batch_id)"
    )
    block_ranges = materialize(
        split_ranges_by_block(messages, ranges, claim_expr).filter(
            "exists(covers, part -> part.value.uncommitted)"
        )
    )
    # Few blocks have an uncommitted batch, so filter to those first to avoid shuffling the other blocks' payloads.
    candidates = lookup_join(
        with_offset_block(messages),
        broadcast_if_small(block_ranges.select(*BLOCK_KEYS)),
        BLOCK_KEYS,
        "left_semi",
    )
    pending_messages = add_min_covering_value(
        deduplicate_messages(candidates.drop("offset_block")), block_ranges, "claim"
    ).filter("claim.uncommitted")
    replayed_rows = materialize(
        decode_valid_records(
            pending_messages, EMPLOYEE_SCHEMA, "claim.query_id", "claim.batch_id"
        )
    )
    uncommitted_ranges = ranges.filter("committed_at IS NULL")
    store.commit(
        {
            REPLAYED: replayed_rows,
            LEDGER: _build_ledger_entries(uncommitted_ranges, replayed_rows),
            EXPIRED_BATCHES: summarize(
                expired_ranges(uncommitted_ranges, messages),
                BATCH_KEYS,
                expired_ranges="count(*)",
            ),
        }
    )


def recover_prepared(
    store: Store, staged_rows: DataFrame, txn_events: DataFrame
) -> None:
    """Commit the latest prepared, non-aborted attempt of each batch missing from the ledger.

    A message staged by several batches is published under the first of them. The other batches still get a ledger
    entry, even with no rows, so a rerun is a no-op. All other staged attempts are recorded with a reason in
    `discarded_attempts`. Each attempt is evaluated only once, so a rerun leaves that table unchanged.
    """
    ledger = store.read(LEDGER)
    attempt_states = materialize(
        attempts(txn_events).select(*ATTEMPT_KEYS, "prepared", "aborted")
    )
    latest_prepared = summarize(
        attempt_states.filter("prepared AND NOT aborted"),
        BATCH_KEYS,
        chosen="max(attempt)",
    )
    staged_attempts = summarize(
        staged_rows,
        ATTEMPT_KEYS,
        staged_count=f"count(DISTINCT {', '.join(POSITION_KEYS)})",
    )
    staged_attempts = lookup_join(
        staged_attempts,
        store.read(DISCARDED).select(*ATTEMPT_KEYS).union(store.read(PUBLISHED)),
        ATTEMPT_KEYS,
        "left_anti",
    )
    reason_expr = """CASE WHEN committed_at IS NOT NULL THEN 'batch_committed' WHEN aborted THEN 'aborted'
                     WHEN prepared IS NOT TRUE THEN 'not_prepared' WHEN attempt < chosen THEN 'superseded' END"""
    classified_attempts = lookup_join(
        lookup_join(
            with_commit_time(staged_attempts, ledger), latest_prepared, BATCH_KEYS
        ),
        attempt_states,
        ATTEMPT_KEYS,
    )
    classified_attempts = materialize(
        classified_attempts.selectExpr(
            *ATTEMPT_KEYS, "staged_count", f"{reason_expr} AS reason"
        )
    )
    recoverable_attempts = classified_attempts.filter("reason IS NULL").select(
        *ATTEMPT_KEYS
    )

    first_claim_expr = f"min_by({struct_of(*ATTEMPT_KEYS, *EMPLOYEE_FIELDS)}, {struct_of(*BATCH_KEYS)})"
    prepared_rows = salted_lookup_join(
        staged_rows, recoverable_attempts, ATTEMPT_KEYS, "left_semi"
    )
    deduplicated = summarize(prepared_rows, POSITION_KEYS[::-1], claim=first_claim_expr)
    recovered_rows = materialize(deduplicated.selectExpr(*POSITION_KEYS, "claim.*"))
    store.commit(
        {
            RECOVERED: recovered_rows,
            LEDGER: _build_ledger_entries(recoverable_attempts, recovered_rows),
            PUBLISHED: recoverable_attempts,
            DISCARDED: classified_attempts.filter("reason IS NOT NULL"),
        }
    )


def _build_ledger_entries(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Build one ledger entry per batch with its row count, which may be zero."""
    combined = rows.unionByName(batches.select(*BATCH_KEYS), allowMissingColumns=True)
    return summarize(
        combined,
        BATCH_KEYS,
        row_count="count(log_offset)",
        committed_at="current_timestamp()",
    )
