"""Tests for batch job side outputs and idempotency. Malformed payloads are synthetic."""

import pytest

from millrace.jobs.backfill import HourlyBackfill
from millrace.jobs.compaction import compact
from millrace.jobs.rebuild import (
    RESUMING_JOB,
    UNUSABLE_ENVELOPES,
    rebuild_target,
    read_rebuilt_rows,
)
from millrace.jobs.recovery import (
    DISCARDED,
    EXPIRED_BATCHES,
    LEDGER,
    RECOVERED,
    REPLAYED,
    adopt_ledger,
    recover_prepared,
    replay_uncommitted,
)
from millrace.jobs.redrive import redrive
from millrace.jobs.table_upkeep import CONFLICTS, MERGED, merge_feed
from millrace.operators.codec import decode
from millrace.plans.recovery import redrive_quarantined
from millrace.schemas import EMPLOYEE_SCHEMA, LEDGER_ENTRY_SCHEMA, MESSAGE_SCHEMA
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sources.tables import SCHEMAS, read_table
from tests.support import (
    at,
    bag,
    reference_decode,
    make_df,
    message,
    reference_parse_record,
    run_sql,
    parse_strict_json,
)


def make_employee_row(employee_id, name):
    return employee_id, name, None, None, None, None


def test_replay_updates_ledger_and_reports_expired_batches(spark, folder_store):
    messages_df = make_df(
        spark,
        [message(offset, {"id": offset}) for offset in range(10, 16)],
        MESSAGE_SCHEMA,
    )
    offset_ranges = {0: (2, 8), 1: (10, 12), 2: (9, 14), 3: (13, 15), 4: (40, 50)}
    rows = [
        ("q", batch_id, "employees", 0, *bounds, at(batch_id))
        for batch_id, bounds in offset_ranges.items()
    ]
    for _ in range(2):
        adopt_ledger(
            folder_store, make_df(spark, [("q", 1, 2, at(9))], LEDGER_ENTRY_SCHEMA)
        )
        replay_uncommitted(
            folder_store, messages_df, make_df(spark, rows, SCHEMAS["batch_ranges"])
        )
        assert bag(folder_store.read(REPLAYED).select("id", "batch_id")) == bag(
            [(12, 2), (13, 2), (14, 3)]
        )
        assert bag(folder_store.read(LEDGER).select("batch_id", "row_count")) == bag(
            enumerate([0, 2, 2, 1, 0])
        )
        assert bag(folder_store.read(EXPIRED_BATCHES)) == bag(
            [("q", 0, 1), ("q", 2, 1)]
        )


def test_recover_prepared_is_idempotent(spark, folder_store):
    phases = {
        (0, 1): ["precommit"],
        (1, 1): ["precommit"],
        (1, 2): ["precommit"],
        (1, 3): ["precommit", "abort"],
    }
    phases |= {(2, 1): ["precommit"], (3, 1): ["begin"]}
    events = [
        ("q", *attempt, phase, at(0), None, None)
        for attempt, names in phases.items()
        for phase in names
    ]
    staged_rows = [
        ("q", *attempt, "employees", 0, 5, *make_employee_row(1, str(attempt)))
        for attempt in phases
    ]
    input_dfs = make_df(spark, staged_rows * 2, SCHEMAS["staged_rows"]), make_df(
        spark, events, SCHEMAS["txn_events"]
    )
    adopt_ledger(
        folder_store, make_df(spark, [("q", 0, 1, at(0))], LEDGER_ENTRY_SCHEMA)
    )

    expected_discarded = [
        (0, 1, "batch_committed"),
        (1, 1, "superseded"),
        (1, 3, "aborted"),
        (3, 1, "not_prepared"),
    ]
    for _ in range(2):
        recover_prepared(folder_store, *input_dfs)
        assert bag(
            folder_store.read(DISCARDED).select("batch_id", "attempt", "reason")
        ) == bag(expected_discarded)
    assert bag(folder_store.read(RECOVERED).select("name")) == bag([("(1, 2)",)])
    assert bag(folder_store.read(LEDGER).select("batch_id", "row_count")) == bag(
        [(0, 1), (1, 1), (2, 0)]
    )


def test_ingest_resumes_after_rebuild_without_duplicates(
    spark, log, folder_store, checkpoint
):
    envelope = '{"value":{"name":"spooled"},"metadata":{"topic":"employees","partition":0,"offset":%d}}'
    spooled_df = make_df(
        spark,
        [(1, at(0), [envelope % 1, envelope % 2, "{"])],
        SCHEMAS["spooled_windows"],
    )
    staged_rows = [
        ("q", 0, 1, "employees", 0, offset, *make_employee_row(1, "staged"))
        for offset in (0, 1)
    ]
    messages_df = log.deliver(message(2, {"name": "logged"}), message(3, b"{")).read()
    for _ in range(2):
        rebuild_target(
            folder_store,
            "employees",
            messages_df,
            spooled_df,
            make_df(spark, staged_rows, SCHEMAS["staged_rows"]),
        )
    RESUMING_JOB.catch_up(
        log.deliver(message(0, {}), message(4, {"name": "new"})).stream(),
        folder_store,
        checkpoint,
    )
    expected = [
        (0, "staged", "staged"),
        (1, "spool", "spooled"),
        (2, "log", "logged"),
        (4, "log", "new"),
    ]
    assert bag(
        read_rebuilt_rows(folder_store).select("log_offset", "source", "name")
    ) == bag(expected)
    assert bag(folder_store.read(QUARANTINE).select("log_offset")) == bag([(3,)])
    assert bag(folder_store.read(UNUSABLE_ENVELOPES)) == bag(
        [(1, 2, "bad_envelope", "{")]
    )


def test_backfill_overwrites_only_requested_hour_partition(spark, folder_store):
    backfill = HourlyBackfill(folder_store, "id BIGINT")
    malformed = message(9, b"{", seconds=3600)
    backfill.run(
        make_df(
            spark,
            [malformed, *(message(n, {"id": 1}, seconds=n * 3600) for n in range(3))],
            MESSAGE_SCHEMA,
        )
    )
    assert folder_store.read(backfill.quarantine).count() == 1
    corrected_df = make_df(
        spark,
        [message(n, {"id": 2}, seconds=n * 3600) for n in range(3)],
        MESSAGE_SCHEMA,
    )
    backfill.run(corrected_df, at(3600), at(7200))
    expected = [("2024-03-01T00", 1), ("2024-03-01T01", 2), ("2024-03-01T02", 1)]
    assert bag(folder_store.read(backfill.target).select("log_hour", "id")) == bag(
        expected
    )
    assert folder_store.read(backfill.quarantine).count() == 0
    (superseded_path,) = folder_store.superseded(backfill.target)
    assert superseded_path.endswith(
        "commit=000000000/table=records/log_hour=2024-03-01T01"
    )
    with pytest.raises(ValueError, match="full UTC hour"):
        backfill.run(corrected_df, at(1800))


def reference_repairs(value):
    reason = reference_decode(value)[0]
    if reason == "bad_encoding":
        try:
            return [("recode", reference_decode(value.decode("gbk").encode())[2])]
        except UnicodeDecodeError:
            return []
    content = parse_strict_json(value) if reason == "not_object" else None
    if isinstance(content, list):
        return [("split", reference_parse_record(element)[2]) for element in content]
    return (
        [("unwrap", reference_decode(content.encode())[2])]
        if isinstance(content, str)
        else []
    )


@pytest.mark.parametrize("tables", ["awkward_data", "sample_data"])
def test_redrive_matches_reference_repairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT DISTINCT log_partition, log_offset, msg_value FROM message_log WHERE topic = 'employees'"
    expected = [
        (partition, offset, item_no, repair, *record)
        for partition, offset, value in bag(run_sql(data_dir, sql))
        for item_no, (repair, record) in enumerate(reference_repairs(value))
        if record
    ]
    assert expected and bag(redrive_quarantined(spark, data_dir)) == bag(expected)


def test_redrive_leaves_unrepairable_messages_in_quarantine(spark, folder_store):
    array = b'[{"name":1.50},"{\\"id\\":2}",[{}],null]'
    values = [array, b'"[{}]"', '["技"]'.encode("gbk"), b"\xff", b"[]", None]
    messages_df = make_df(
        spark,
        [message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )
    folder_store.commit(
        {QUARANTINE: to_quarantine_rows(decode(messages_df, EMPLOYEE_SCHEMA))}
    )
    unrepairable = [(0, 1, b'"{\\"id\\":2}"'), (0, 2, b"[{}]"), (0, 3, b"null")]
    unrepairable += [
        (offset, None, value) for offset, value in enumerate(values) if offset
    ]
    for _ in range(2):
        assert bag(
            folder_store.read(redrive(folder_store)).select("item_no", "name")
        ) == bag([(0, "1.50")])
        assert bag(
            folder_store.read(QUARANTINE).select("log_offset", "item_no", "msg_value")
        ) == bag(unrepairable)


def test_redrive_splits_array_with_deeply_nested_elements(spark, folder_store):
    nested = "[" * 1100 + '1.50,"a \\" b"' + "]" * 1100
    array = f'[{{"id":1,"name":{nested}}}, "{{}}", {nested}, {{"id":2}}]'.encode()
    folder_store.commit(
        {
            QUARANTINE: to_quarantine_rows(
                decode(
                    make_df(spark, [message(0, array)], MESSAGE_SCHEMA), EMPLOYEE_SCHEMA
                )
            )
        }
    )
    repaired_df = folder_store.read(redrive(folder_store)).select(
        "item_no", "id", "name"
    )
    assert bag(repaired_df) == bag([(0, 1, nested), (3, 2, None)])
    assert bag(folder_store.read(QUARANTINE).select("item_no", "msg_value")) == bag(
        [(1, b'"{}"'), (2, nested.encode())]
    )


def test_compaction_is_idempotent(spark, awkward_data):
    compacted_df = compact(read_table(spark, awkward_data, "message_log")).drop(
        "superseded_count"
    )
    assert bag(compact(compacted_df).select(*compacted_df.columns)) == bag(compacted_df)


def test_merge_isolates_conflicts_and_is_idempotent(spark, folder_store):
    target_df = make_df(
        spark,
        [
            make_employee_row(1, "a"),
            make_employee_row(1, "b"),
            make_employee_row(2, "a"),
            make_employee_row(None, "a"),
        ],
        EMPLOYEE_SCHEMA,
    )
    conflicts = [make_employee_row(2, "b"), make_employee_row(2, "B")]
    feed_df = make_df(
        spark,
        [
            make_employee_row(1, "c"),
            make_employee_row(1, "c"),
            make_employee_row(3, None),
            *conflicts,
        ],
        EMPLOYEE_SCHEMA,
    )
    for _ in range(2):
        merge_feed(folder_store, target_df, feed_df)
        target_df = folder_store.read(MERGED).drop("merge_action")
        assert bag(target_df) == bag(
            [
                make_employee_row(1, "c"),
                make_employee_row(2, "a"),
                make_employee_row(3, None),
                make_employee_row(None, "a"),
            ]
        )
        assert bag(folder_store.read(CONFLICTS)) == bag(conflicts)
