"""Tests for the ingest job across restarts, crashes and lost checkpoints. Malformed payloads are synthetic."""

import shutil
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs.upgrade import fill_added_columns
from millrace.operators.added_columns import AddedColumn
from millrace.sinks.quarantine import QUARANTINE
from millrace.streaming.ingest import (
    Ingest,
    StrictIngest,
    log_commit,
    build_progress_report,
)
from millrace.streaming.job import Commits
from tests.support import at, bag, message

JOB = Ingest("id BIGINT")
MALFORMED_JSON = b'{"id":'


def ids(store, job=JOB):
    return sorted(row.id for row in store.read(job.target).collect())


def get_quarantined_offsets(store):
    return sorted(row.log_offset for row in store.read(QUARANTINE).collect())


def test_deduplicates_across_many_partitions(log, folder_store, checkpoint):
    rows = [
        message(partition % 7 * 1000, {"id": partition}, partition)
        for partition in range(100)
    ]
    JOB.catch_up(log.deliver(*rows[:90]).stream(), folder_store, checkpoint)
    JOB.catch_up(log.deliver(*rows).stream(), folder_store, checkpoint)
    assert ids(folder_store) == list(range(100))


def test_resumed_job_reads_only_new_messages(log, folder_store, checkpoint):
    def run_and_count_input_rows():
        query = JOB.catch_up(log.source.stream(), folder_store, checkpoint)
        return sum(progress.numInputRows for progress in query.recentProgress)

    log.deliver(message(0, {"id": 0}), message(1, {"id": 1}))
    assert (run_and_count_input_rows(), run_and_count_input_rows()) == (2, 0)
    log.deliver(message(2, {"id": 2}))
    assert run_and_count_input_rows() == 1


def test_batch_loads_after_cache_eviction(spark, log, folder_store, checkpoint):
    class CacheClearingIngest(Ingest):
        def writes(self, batch):
            spark.catalog.clearCache()
            return super().writes(batch)

    for offsets in ([0, 1, 1], [1, 2, 2]):
        messages_df = log.deliver(
            *(message(offset, {"id": offset}) for offset in offsets)
        ).stream()
        CacheClearingIngest("id BIGINT").catch_up(messages_df, folder_store, checkpoint)
    assert ids(folder_store) == [0, 1, 2]


def test_release_distinguishes_null_empty_and_duplicate_messages(
    log, folder_store, checkpoint
):
    job = StrictIngest("id BIGINT", lineage=True)
    payloads = [{}, None, {}, b"", {"id": 1}, {"id": 1}]
    null_position_rows = [
        message(0, None, None),
        message(1, {"id": 2}, None),
        message(None, MALFORMED_JSON, 1),
    ]
    job.catch_up(
        log.deliver(
            *[*map(message, range(6), payloads), *null_position_rows] * 2
        ).stream(),
        folder_store,
        checkpoint,
    )
    job.release(folder_store)
    expected_accepted = [
        (0, "loaded", None),
        (2, "released", None),
        (4, "released", 1),
        (5, "released", 1),
        (1, "released", 2),
    ]
    expected_quarantined = [
        (1, "null_value", None),
        (3, "bad_json", b""),
        (0, "null_value", None),
        (None, "bad_json", MALFORMED_JSON),
    ]
    outcomes_df = job.outcomes(folder_store).select("log_offset", "outcome", "id")
    assert bag(outcomes_df.filter("outcome != 'quarantined'")) == bag(expected_accepted)
    assert bag(
        folder_store.read(QUARANTINE).select("log_offset", "reason", "msg_value")
    ) == bag(expected_quarantined)


def test_strict_ingest_fails_on_malformed_message_below_loaded_offset(
    log, folder_store, checkpoint
):
    job = StrictIngest("id BIGINT")
    job.catch_up(
        log.deliver(*(message(offset, {}) for offset in (0, 2, 3))).stream(),
        folder_store,
        checkpoint,
    )
    with pytest.raises(StreamingQueryException, match="delivered offset 1 after 3"):
        job.catch_up(
            log.deliver(message(1, MALFORMED_JSON)).stream(), folder_store, checkpoint
        )


def test_crash_between_sorted_commits_preserves_earlier_commits(
    log, folder_store, checkpoint
):
    def crash(writes):
        raise RuntimeError("planned crash")

    for offsets in ([5, 0, 3], [2, 4, 1]):
        log.deliver(*(message(offset, {"id": offset}) for offset in offsets))
    with pytest.raises(StreamingQueryException, match="planned crash"):
        JOB.catch_up(log.source.stream(), folder_store, checkpoint, Commits(3, [crash]))
    assert ids(folder_store) == [0, 1, 2]
    JOB.catch_up(log.source.stream(), folder_store, checkpoint, Commits(3))
    assert (ids(folder_store), folder_store.next_commit) == (list(range(6)), 2)


def test_added_columns_are_backfilled_once_and_never_reject_messages(
    log, folder_store, checkpoint
):
    sites = [
        {"code": 7, "floor": "02"},
        {"code": "a", "floor": 1.5},
        '{"code":"quoted"}',
        [1],
        None,
    ]
    payloads = [
        *({"id": record_id, "site": site} for record_id, site in enumerate(sites)),
        {"id": 5, "site.code": "flat"},
    ]
    expected = [
        (0, "7", 2),
        (1, "a", None),
        *((record_id, None, None) for record_id in range(2, 6)),
    ]
    old_job = Ingest("id BIGINT", lineage=True)
    new_job = replace(
        old_job,
        added=tuple(
            map(AddedColumn.parse, ["code:STRING:site/code", "floor:INT:site/floor"])
        ),
    )
    old_job.catch_up(
        log.deliver(*map(message, range(6), payloads)).stream(),
        folder_store,
        checkpoint,
    )
    new_job.catch_up(
        log.deliver(*map(message, range(6, 12), payloads)).stream(),
        folder_store,
        checkpoint,
    )
    for _ in range(2):
        fill_added_columns(
            new_job, folder_store, log.source.read().filter("log_offset < 6")
        )
    assert bag(folder_store.read(new_job.target).select("id", "code", "floor")) == bag(
        expected * 2
    )
    assert folder_store.next_commit == 3


def test_steady_arrivals_span_adjacent_windows_within_one_commit(
    log, folder_store, checkpoint, caplog
):
    caplog.set_level("INFO", "millrace")
    job = Ingest("id BIGINT", window_seconds=1, wall_clock=True)
    query = job.start(
        log.source.stream(), folder_store, checkpoint, 2, Commits(then=[log_commit])
    )
    try:
        for offset in range(20):
            log.deliver(message(offset, {"id": offset}))
            time.sleep(0.2)
        deadline = time.time() + 120
        while len(ids(folder_store)) < 20 and time.time() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    arrivals_per_second = Counter(
        int(file.stat().st_mtime) for file in log.folder.iterdir()
    )
    counts_df = build_progress_report(folder_store).selectExpr(
        "unix_seconds(window_start)", "loaded_count"
    )
    assert dict(counts_df.collect()) == arrivals_per_second
    assert len(arrivals_per_second) > folder_store.next_commit
    assert "Commit 0 loaded" in caplog.text and caplog.text.count("0 rejected.") >= len(
        arrivals_per_second
    )
