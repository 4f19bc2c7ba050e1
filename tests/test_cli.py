"""CLI tests, run in-process against the test Spark session. Malformed payloads are synthetic."""

import pytest

from millrace.cli import main
from millrace.jobs.backfill import HourlyBackfill
from millrace.sources.generator import generate_employees
from millrace.streaming.ingest import Ingest
from millrace.streaming.windows import CountWindows
from tests.support import bag, message


def run(command):
    main(command.split())


def test_strict_ingest_fails_until_released(log, folder_store, checkpoint):
    log.deliver(
        message(4, {"id": 4}, 2), message(5, b'[{"id":5}]', 2), message(6, {"id": 6}, 2)
    )
    target_arg = f"--target {folder_store.root}"
    ingest_cmd = f"ingest --parquet-log {log.folder} --topic employees {target_arg} --checkpoint {checkpoint} --strict"
    for mode in ("--commit-seconds 0.5", "--catch-up"):
        with pytest.raises(
            SystemExit, match="topic employees, partition 2, at offset 5"
        ):
            run(f"{ingest_cmd} {mode}")
    run(f"release {target_arg}")
    run(f"{ingest_cmd} --catch-up")
    folder_store.refresh()
    assert bag(folder_store.read(Ingest().target).select("id")) == bag([(4,), (6,)])


def test_progress_is_reported_and_fill_adds_columns(
    spark, log, folder_store, checkpoint, caplog, capsys
):
    log.deliver(message(0, {"site": {"floor": 3}}), message(1, None))
    options = f"--parquet-log {log.folder} --topic employees --target {folder_store.root} --lineage"
    run(f"ingest {options} --checkpoint {checkpoint} --catch-up")
    run(f"progress --target {folder_store.root}")
    assert "Commit 0 loaded 1 and rejected 1 messages in 1 windows." in caplog.text
    assert "|1|1|0|0|" in capsys.readouterr().out.replace(" ", "")
    run(f"fill {options} --add level:INT:site/floor")
    folder_store.refresh()
    assert bag(
        spark.read.parquet(*folder_store.folders(Ingest().target)).select("level")
    ) == bag([(3,)])


def test_routed_messages_can_be_redriven(
    spark, awkward_data, log, folder_store, checkpoint
):
    log.deliver(message(0, {"id": 1}), message(1, [{"id": 2}]))
    target_arg = f"--target {folder_store.root}"
    mapping_arg = f"--mapping {awkward_data}/sink_columns.parquet"
    run(
        f"route --parquet-log {log.folder} {mapping_arg} {target_arg} --checkpoint {checkpoint} --catch-up"
    )
    run(f"redrive {target_arg}")
    for table, expected_id in (("topic_employees", 1), ("redriven", 2)):
        assert bag(
            spark.read.parquet(f"{folder_store.root}/*/table={table}").select("id")
        ) == bag([(expected_id,)])


def test_published_table_can_be_counted_and_backfilled(
    spark, folder_store, tmp_path, checkpoint
):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    log_args = f"--log {tmp_path}/log --topic numbers"
    run(f"publish {log_args} --input {tmp_path}/input --key id")
    run(
        f"stream window-counts {log_args} --target {folder_store.root} --checkpoint {checkpoint} --catch-up"
    )
    run(f"backfill {log_args} --target {folder_store.root} --start 2020-01-01T00:00")
    folder_store.refresh()
    assert CountWindows().counts(folder_store).first().message_count == 5
    assert folder_store.read(HourlyBackfill(folder_store).target).count() == 5


def test_insert_with_once_option_is_idempotent(spark, folder_store, tmp_path):
    generate_employees(spark, 7).write.parquet(str(tmp_path / "input"))
    for _ in range(2):
        run(
            f"insert --input {tmp_path}/input --target {folder_store.root} --once march"
        )
    folder_store.refresh()
    assert folder_store.read(Ingest().target).count() == 7


def test_run_writes_plan_output(spark, awkward_data, tmp_path):
    run(f"run partition_health --data {awkward_data} --output {tmp_path}/health")
    assert spark.read.parquet(f"{tmp_path}/health").count() == 7
