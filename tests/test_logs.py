"""Tests for record generation and publishing."""

import json
import re
from collections import Counter, defaultdict

from millrace.operators.codec import encode
from millrace.plans.publishing import produce_employees, publish_feed
from millrace.schemas import EMPLOYEE_FIELDS, MESSAGE_SCHEMA
from millrace.sources.generator import AGES, DEPARTMENTS, SALARIES, generate_employees
from millrace.sources.kafka import KafkaLog, as_messages
from millrace.sources.log import FolderLog
from tests.support import bag, make_df, message, run_sql


def payload_of(record):
    fields = {
        name: value for name, value in sorted(record.items()) if value is not None
    }
    json_text = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\\\|\\u(00..)",
        lambda match: f"\\u{match[1].upper()}" if match[1] else match[0],
        json_text,
    )


def assert_offsets_are_contiguous(rows):
    offsets_by_partition = defaultdict(list)
    for row in rows:
        offsets_by_partition[row.topic, row.log_partition].append(row.log_offset)
    assert len(offsets_by_partition) > 1
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_generated_records_depend_on_seed_but_not_row_count(spark):
    baseline = bag(generate_employees(spark, 50))
    assert baseline == bag(generate_employees(spark, 5000).filter("id <= 50"))
    assert baseline != bag(generate_employees(spark, 50, seed=1))


def test_generated_values_are_uniform_and_independent(spark):
    columns = generate_employees(spark, 60_000).toArrow().to_pydict()
    assert columns["id"] == list(range(1, 60_001))
    assert (set(columns["age"]), set(columns["salary"])) == (set(AGES), set(SALARIES))
    assert set(columns["department"]) == set(DEPARTMENTS)
    for samples in (columns["salary"], zip(columns["age"], columns["department"])):
        counts = Counter(samples).values()
        expected_count = 60_000 / len(counts)
        assert sum(
            (count - expected_count) ** 2 / expected_count for count in counts
        ) < 1.4 * len(counts)


def test_produced_payloads_match_source_records(spark, awkward_data):
    rows = produce_employees(spark, awkward_data).collect()
    assert sorted(row.id for row in rows) == list(
        range(1, len(run_sql(awkward_data, "FROM employee_feed")) + 1)
    )
    for row in rows:
        assert (row.name, row.password) == (f"user{row.id}", f"password{row.id}")
        assert row.payload == payload_of({name: row[name] for name in EMPLOYEE_FIELDS})


def test_publishes_one_unkeyed_message_per_feed_row(spark, awkward_data):
    rows = publish_feed(spark, awkward_data).collect()
    feed_records = run_sql(awkward_data, "FROM employee_feed").to_pylist()
    assert Counter(row.payload for row in rows) == Counter(
        map(payload_of, feed_records)
    )
    assert not any(row.has_key for row in rows)
    assert_offsets_are_contiguous(rows)


def test_repeated_publishes_keep_offsets_contiguous_and_key_partitioning_stable(
    spark, tmp_path
):
    log = FolderLog(spark, str(tmp_path), partitions=3)
    records_df = spark.range(90, numPartitions=4).selectExpr("id", "id % 7 AS team")
    log.publish(encode(records_df, ["team"]), "a")
    log.publish(encode(records_df), "b")
    log.publish(encode(records_df, ["team"]), "a")
    assert_offsets_are_contiguous(log.read().collect())
    assert (log.read("a").count(), log.read("b").count()) == (180, 90)
    assert log.read("a").select("msg_key", "log_partition").distinct().count() == 7


def test_converts_kafka_rows_and_starting_offsets(spark):
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    assert (
        as_messages(make_df(spark, [message(1, {})], kafka_schema)).schema
        == make_df(spark, [], MESSAGE_SCHEMA).schema
    )

    log = KafkaLog(spark, "broker.invalid:9092", {"maxOffsetsPerTrigger": "5"})
    start_offsets_df = make_df(
        spark,
        [("t", 0, 2**33), ("t", 1, 0)],
        "topic STRING, log_partition INT, start_offset BIGINT",
    )
    options = log.source_options("t", start_offsets_df)
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 2**33, "1": 0}}
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("t", "5")
    assert log.source_options(None)["startingOffsets"] == "earliest"
