"""Tests for consumer group starting offsets, offset commits, and offset resets when unread messages expire."""

import json
from collections import namedtuple
from dataclasses import replace
from types import SimpleNamespace

import pytest

from millrace.schemas import GROUP_OFFSET_SCHEMA, MESSAGE_SCHEMA
from millrace.sinks.folder import FolderStore
from millrace.sources.kafka import MAX_MESSAGES_PER_BATCH, KafkaLog
from millrace.sources.log import FolderLog
from millrace.streaming.groups import (
    OFFSET_RESETS,
    START_OFFSETS,
    OffsetsExpired,
    ConsumerGroup,
)
from millrace.streaming.ingest import OFFSETS, Ingest
from millrace.streaming.job import Commits
from tests.event_log import recorded
from tests.support import at, bag, make_df, message, settings

JOB = Ingest("id BIGINT", group_id="g")


def ingest_and_read_ids(log, store, checkpoint, **options):
    group = ConsumerGroup(log, "employees", "g", store)
    stream_df, checkpoint = group.resume(checkpoint, **options)
    JOB.catch_up(
        stream_df, store, checkpoint, Commits(then=[lambda writes: group.save()])
    )
    return sorted(row.id for row in store.read(JOB.target).collect())


def numbered(*record_ids):
    """Build one message per ID, where ID = partition * 100 + offset (211 is partition 2, offset 11)."""
    return [
        message(record_id % 100, {"id": record_id}, record_id // 100)
        for record_id in record_ids
    ]


def test_group_starts_from_committed_offsets_or_falls_back_to_latest(
    spark, log, folder_store, checkpoint
):
    offsets_df = make_df(
        spark,
        [("g", "employees", 0, 11, at(0)), ("g", "employees", 1, 3, at(0))],
        GROUP_OFFSET_SCHEMA,
    )
    log.deliver(*numbered(10, 11, 110, 111, 210, 211))
    ConsumerGroup(log.source, "employees", "g", folder_store).resume(
        checkpoint, offsets_df
    )

    log.deliver(*numbered(212, 300), message(12, None))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}), recorded(
        spark
    ) as metrics:
        assert ingest_and_read_ids(
            log.source, folder_store, checkpoint, exported=offsets_df
        ) == [11, 212, 300]
    assert bag(
        folder_store.read(OFFSETS).select("log_partition", "next_offset")
    ) == bag([(0, 13), (2, 13), (3, 1)])
    assert bag(folder_store.read(OFFSET_RESETS)) == bag([("employees", 1, 3, 12)])
    scans = [
        node["metadata"]
        for node in metrics.nodes()
        if str(log.folder) in node["metadata"].get("Location", "")
    ]
    pushed_filters = [
        scan["PushedFilters"] for scan in scans if "msg_value" in scan["ReadSchema"]
    ]
    assert pushed_filters and all(
        "GreaterThanOrEqual(log_offset,11)" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize("batch_bytes", [1, None])
def test_committed_offset_never_decreases(log, folder_store, checkpoint, batch_bytes):
    log.deliver(*numbered(10, 11, 14))
    JOB.catch_up(
        replace(log.deliver(*numbered(12)), batch_bytes=batch_bytes).stream(),
        folder_store,
        checkpoint,
    )
    assert bag(folder_store.read(OFFSETS).select("next_offset")) == bag([(15,)])


def test_resets_only_partitions_with_expired_unread_messages(
    spark, folder_store, checkpoint, tmp_path, caplog
):
    log = FolderLog(spark, str(tmp_path / "log"))
    log.mirror(make_df(spark, numbered(5, 105), MESSAGE_SCHEMA))
    assert ingest_and_read_ids(log, folder_store, checkpoint) == []
    log.mirror(make_df(spark, numbered(8, 9, 108, 109, 200), MESSAGE_SCHEMA))
    log.expire(
        make_df(spark, [("employees", 0, 6), ("employees", 1, 9)], START_OFFSETS.schema)
    )
    with pytest.raises(
        OffsetsExpired, match="Offset 6 of topic employees, partition 1"
    ):
        ingest_and_read_ids(log, folder_store, checkpoint, reset=False)
    assert ingest_and_read_ids(log, folder_store, checkpoint) == [8, 9, 200]
    assert (
        bag(folder_store.read(OFFSET_RESETS)) == bag([("employees", 1, 6, 10)])
        and "ends at 10" in caplog.text
    )

    log.mirror(make_df(spark, numbered(110), MESSAGE_SCHEMA))
    new_store = FolderStore(spark, str(tmp_path / "successor"))
    assert ingest_and_read_ids(log, new_store, str(tmp_path / "its-checkpoint")) == [
        110
    ]


class Partition(namedtuple("Partition", "topic number")):
    def partition(self):
        return self.number


class FakeKafkaClient:
    """Fake Kafka client that holds each partition's beginning and end offsets and one group's committed offsets."""

    def __init__(self, offset_ranges, committed_offsets):
        self.extents = offset_ranges
        self.saved = committed_offsets

    def client_class(self, name):
        classes = {
            "TopicPartition": Partition,
            "OffsetAndMetadata": int,
            "KafkaConsumer": lambda properties: SimpleNamespace(
                partitionsFor=lambda topic: [
                    Partition(topic, partition) for partition in self.extents
                ],
                beginningOffsets=lambda partitions: {
                    tp: self.extents[tp.number][0] for tp in partitions
                },
                endOffsets=lambda partitions: {
                    tp: self.extents[tp.number][1] for tp in partitions
                },
                committed=lambda partitions: {
                    tp: self._committed(tp.number) for tp in partitions
                },
                commitSync=lambda offsets: self.saved.update(
                    {tp.number: offset for tp, offset in offsets.items()}
                ),
                close=lambda: None,
            ),
        }
        return classes[name.rpartition(".")[2]]

    def _committed(self, partition):
        return (
            SimpleNamespace(offset=lambda: self.saved[partition])
            if partition in self.saved
            else None
        )


def test_kafka_group_starts_from_broker_offsets_without_reading_messages(
    spark, folder_store, monkeypatch
):
    client = FakeKafkaClient({0: (5, 50), 1: (5, 60), 2: (7, 7)}, {0: 20})
    monkeypatch.setattr(KafkaLog, "_class", staticmethod(client.client_class))
    monkeypatch.setattr(KafkaLog, "stream", KafkaLog.source_options)
    group = ConsumerGroup(
        KafkaLog(spark, "broker.invalid:9092"), "t", "g", folder_store
    )

    options, checkpoint = group.resume("folder")
    assert (json.loads(options["startingOffsets"]), checkpoint) == (
        {"t": {"0": 20, "1": 60, "2": 7}},
        "folder",
    )
    assert options["maxOffsetsPerTrigger"] == str(MAX_MESSAGES_PER_BATCH)

    client.extents |= {0: (30, 90), 3: (2, 9)}
    options, checkpoint = group.resume("folder")
    assert json.loads(options["startingOffsets"]) == {
        "t": {"0": 90, "1": 60, "2": 7, "3": 2}
    }
    assert (checkpoint, client.saved) == ("folder/after-reset-1", {0: 90, 1: 60, 2: 7})
