"""Tests that streaming jobs restarted between batches produce the same result as a batch query over the full log."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.operators import joins
from millrace.plans import employees_sql, loading_sql, monitors_sql, windows_sql
from millrace.schemas import EMPLOYEE_SCHEMA, GROUP_OFFSET_SCHEMA
from millrace.sinks.quarantine import QUARANTINE
from millrace.sources.tables import read_table, stream_parquet
from millrace.streaming.archive import ARCHIVE, Archive
from millrace.streaming.changes import ApplyChanges
from millrace.streaming.employees import (
    DEPARTMENT_TOTALS,
    CLASSIFICATIONS,
    ClassifyIncoming,
    LiveDepartmentTotals,
)
from millrace.streaming.ingest import StrictIngest
from millrace.streaming.job import Commits
from millrace.streaming.monitors import (
    DeadlineMisses,
    RejectRateAlerts,
    SlidingThroughput,
)
from millrace.streaming.pay_slips import EnrichPaySlips
from millrace.streaming.sessions import DropRetries, KeySessions
from millrace.streaming.windows import (
    LATE_MESSAGES,
    CollectWindows,
    CountWindows,
    CountWindowsWithCutoff,
    run_closed_window_counts,
    count_closed_windows,
    with_dropped_counts,
)
from tests import awkward_tables
from tests.support import make_arrow_table, at, bag, make_df, message, run_sql

TABLES = awkward_tables.build()
OUT_OF_ORDER_BATCHES = [TABLES["message_log"][start::3] for start in range(3)]


@pytest.fixture
def resume(log, folder_store, checkpoint, monkeypatch):
    # With three batches, this merges the second into the first on write and merges the third on read.
    monkeypatch.setattr("millrace.sinks.folder._FOLD_EVERY", 2)

    def run(job, topic=None, batches=OUT_OF_ORDER_BATCHES, store=folder_store):
        for rows in batches:
            job.catch_up(log.deliver(*rows).stream(topic), store, checkpoint)
        return store

    return run


@pytest.fixture
def assert_whole(awkward_data):
    def compare(result_df, sql):
        expected = run_sql(awkward_data, sql)
        assert bag(result_df.select(*expected.column_names)) == bag(expected)

    return compare


@pytest.mark.parametrize(
    "job, topic, result, sql",
    [
        (
            CountWindows(),
            "employees",
            CountWindows.counts,
            windows_sql.WINDOW_COUNTS_SQL,
        ),
        (
            CollectWindows(),
            "employees",
            CollectWindows.lists,
            windows_sql.WINDOW_COLLECT_SQL,
        ),
        (
            RejectRateAlerts(),
            "employees",
            RejectRateAlerts.minutes,
            monitors_sql.REJECT_RATE_ALERTS_SQL,
        ),
        (
            SlidingThroughput(),
            None,
            SlidingThroughput.spans,
            monitors_sql.SLIDING_THROUGHPUT_SQL,
        ),
        (
            DropRetries(),
            None,
            DropRetries.originals,
            monitors_sql.DROP_PRODUCER_RETRIES_SQL,
        ),
    ],
    ids=["counts", "lists", "alerts", "throughput", "retries"],
)
def test_result_matches_sql_with_late_and_duplicate_messages(
    resume, assert_whole, job, topic, result, sql
):
    assert_whole(result(job, resume(job, topic)), sql)


def test_late_message_merges_two_sessions(resume, assert_whole):
    job = KeySessions()
    assert_whole(resume(job).read(job.sessions), monitors_sql.KEY_SESSIONS_SQL)


def test_archive_is_partitioned_by_topic_and_day(resume, assert_whole, tmp_path):
    assert_whole(resume(Archive()).read(ARCHIVE), loading_sql.ARCHIVE_RAW_LOG_SQL)
    assert list(
        tmp_path.glob(
            "store/*/table=archive/topic=employees/log_day=2024-02-29/*.parquet"
        )
    )


def test_each_message_is_classified_once(spark, awkward_data, resume, assert_whole):
    job = ClassifyIncoming(read_table(spark, awkward_data, "employee_target"))
    assert_whole(
        resume(job, "employees").read(CLASSIFICATIONS),
        employees_sql.CLASSIFY_INCOMING_SQL,
    )


def test_totals_update_when_employees_change_department(resume, assert_whole):
    store = resume(
        LiveDepartmentTotals(),
        "employees",
        [*OUT_OF_ORDER_BATCHES, OUT_OF_ORDER_BATCHES[0]],
    )
    assert_whole(
        store.read(DEPARTMENT_TOTALS), employees_sql.LIVE_DEPARTMENT_TOTALS_SQL
    )


def test_partition_watermarks_persist_across_restarts(resume, assert_whole):
    job = CountWindowsWithCutoff()
    rows = TABLES["message_log"]
    first_batch = [
        row for row in rows if row[4] < awkward_tables.FIRST_OFFSETS[row[2:4]] + 40
    ]
    store = resume(job, "employees", [first_batch, rows])
    assert_whole(job.counts(store), windows_sql.WINDOW_COUNTS_WITH_CUTOFF_SQL)
    assert store.read(LATE_MESSAGES).count() == sum(
        row.late_count for row in job.counts(store).collect()
    )


@pytest.mark.parametrize(
    "job, result, sql",
    [
        (
            CountWindowsWithCutoff(),
            CountWindowsWithCutoff.counts,
            windows_sql.WINDOW_COUNTS_WITH_CUTOFF_SQL,
        ),
        (
            StrictIngest(lineage=True),
            StrictIngest.report,
            loading_sql.INGEST_FAIL_FAST_SQL,
        ),
    ],
    ids=["cutoff", "strict"],
)
def test_unordered_multi_file_log_is_processed_in_offset_order(
    log, folder_store, assert_whole, job, result, sql
):
    for start in range(20):
        log.deliver(*TABLES["message_log"][start::20])
    job.catch_up(
        log.source.stream("employees"),
        folder_store,
        f"{log.folder}-checkpoint",
        Commits(sorted_rows=170),
    )
    assert folder_store.next_commit == 3
    assert_whole(result(job, folder_store), sql)


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_loads_pay_slips_with_null_duplicate_or_unmatched_ids(
    resume, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    job = EnrichPaySlips()
    employees = [(None, "nobody"), (1, "old"), (1, None), (2, "kept"), (4, "unpaid")]
    records = [
        message(offset, {"id": employee_id, "name": name})
        for offset, (employee_id, name) in enumerate(employees)
    ]
    pay_slips = [
        message(offset, {"id": employee_id}, topic="pay_slips")
        for offset, employee_id in enumerate([None, 1, 2, 2, 3])
    ]
    store = resume(
        job,
        batches=[
            [*records, *pay_slips, message(9, None, topic="pay_slips"), message(9, b"")]
            * 2
        ],
    )
    expected = [
        (None, None, None),
        (1, None, at(0)),
        (2, "kept", at(0)),
        (2, "kept", at(0)),
        (3, None, None),
    ]
    assert bag(job.slips(store).select("id", "name", "record_time")) == bag(expected)
    assert store.read(QUARANTINE).count() == 2


def test_cdc_result_is_independent_of_batching(spark, resume, folder_store):
    def make_change_event(offset, seconds, employee_id, name):
        return message(
            offset,
            name and {"id": employee_id, "name": name},
            seconds=seconds,
            key=b'{"id":%d}' % employee_id,
        )

    job = ApplyChanges()
    existing_rows = [(1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a"), (None, "a")]
    job.adopt(
        folder_store,
        make_df(spark, [(*row, *[None] * 4) for row in existing_rows], EMPLOYEE_SCHEMA),
    )
    first_batch = [
        make_change_event(0, 1, 1, "x"),
        make_change_event(3, 2, 2, None),
        make_change_event(4, 1, 4, "new"),
        message(9, {"id": 3}),
    ]
    resume(
        job,
        batches=[
            first_batch,
            [
                make_change_event(1, 1, 1, "y"),
                make_change_event(2, 1, 2, "outdated"),
                *first_batch,
            ],
        ],
    )
    expected = [
        (1, "x", "replaced"),
        (1, "y", "replaced"),
        (3, "a", "kept"),
        (4, "new", "inserted"),
    ]
    expected += [(None, "a", "kept")] * 2
    assert bag(job.table(folder_store).select("id", "name", "merge_action")) == bag(
        expected
    )
    assert bag(folder_store.read(QUARANTINE).select("log_offset", "reason")) == bag(
        [(9, "no_id")]
    )


def test_cutoff_job_fails_on_out_of_order_offsets(resume):
    with pytest.raises(StreamingQueryException, match="delivered offset 1 after 2"):
        resume(CountWindowsWithCutoff(), batches=[[message(2, {})], [message(1, {})]])


def test_handles_interleaved_messages_and_offset_commits(
    spark, log, folder_store, checkpoint, assert_whole, tmp_path
):
    job = DeadlineMisses("employee_loader")
    commits_dir = tmp_path / "commits"
    commits_dir.mkdir()
    events_df = job.events(
        log.source.stream("employees"),
        stream_parquet(spark, str(commits_dir), GROUP_OFFSET_SCHEMA),
    )
    for index, rows in enumerate([*OUT_OF_ORDER_BATCHES, []]):
        log.deliver(*rows)
        pq.write_table(
            make_arrow_table(TABLES["group_offsets"][index::4], GROUP_OFFSET_SCHEMA),
            commits_dir / f"{index}.parquet",
        )
        job.catch_up(events_df, folder_store, checkpoint)
    assert_whole(job.misses(folder_store), monitors_sql.COMMIT_DEADLINE_MISSES_SQL)


def test_restores_open_windows_from_checkpoint_and_reports_dropped_rows(
    log, checkpoint, tmp_path
):
    def deliver_and_count_closed_windows(*event_times):
        counts_df = count_closed_windows(
            log.deliver(
                *(message(time + 9, {}, seconds=time) for time in event_times)
            ).stream()
        )
        closed_df = run_closed_window_counts(
            counts_df, str(tmp_path / "closed"), checkpoint
        )
        return bag(with_dropped_counts(closed_df, log.source.read()).drop("window_end"))

    assert deliver_and_count_closed_windows(0, 1, 1, 16) == bag([(at(0), 2, 0)])
    assert deliver_and_count_closed_windows(-1, 2, 16, 17, 30) == bag(
        [(at(-5), 0, 1), (at(0), 2, 1), (at(15), 2, 0)]
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
