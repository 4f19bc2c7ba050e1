"""A message log backed by Apache Kafka. Requires Spark's `spark-sql-kafka-0-10` package."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import ClassVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from millrace.schemas import GROUP_OFFSET_SCHEMA, PARTITION_KEYS

MAX_MESSAGES_PER_BATCH = 10_000_000
"""The maximum number of messages per trigger. Any backlog is deferred to later triggers."""


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka log, configured with comma-separated bootstrap servers and extra Spark source and sink options."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    is_broker: ClassVar[bool] = True

    def read(self, topic: str | None = None) -> DataFrame:
        return as_messages(
            self.spark.read.format("kafka").options(**self.source_options(topic)).load()
        )

    def stream(
        self, topic: str | None = None, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages. `arrived_at` is the broker timestamp with `LogAppendTime`, otherwise the producer's."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.source_options(topic, start_offsets))
            .load()
        )
        return as_messages(records).selectExpr("*", "log_time AS arrived_at")

    def extents(self, topic: str) -> DataFrame:
        """Fetch each partition's first and end offsets from the brokers. They are equal for an empty partition."""
        with self._consumer() as consumer:
            partitions = self._partitions(consumer, topic)
            first_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            rows = [
                (topic, tp.partition(), first_offsets[tp], end_offsets[tp])
                for tp in partitions
            ]
        return self.spark.createDataFrame(
            rows, "topic STRING, log_partition INT, first_offset LONG, end_offset LONG"
        )

    def saved_offsets(self, topic: str, group_id: str) -> DataFrame:
        with self._consumer(group_id) as consumer:
            committed = consumer.committed(set(self._partitions(consumer, topic)))
            now = datetime.now(timezone.utc)
            rows = [
                (group_id, topic, tp.partition(), meta.offset(), now)
                for tp, meta in committed.items()
                if meta is not None
            ]
        return self.spark.createDataFrame(rows, GROUP_OFFSET_SCHEMA)

    def save_offsets(self, group_id: str, offsets: DataFrame) -> None:
        partition_cls = self._class("common.TopicPartition")
        offset_cls = self._class("clients.consumer.OffsetAndMetadata")
        next_offsets = {
            partition_cls(row.topic, row.log_partition): offset_cls(row.next_offset)
            for row in offsets.collect()
        }
        with self._consumer(group_id) as consumer:
            consumer.commitSync(next_offsets)

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Send messages (msg_key, msg_value) and wait for broker acknowledgment. Task retries may send duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": topic,
            **self.options,
        }
        messages.selectExpr("msg_key AS key", "msg_value AS value").write.format(
            "kafka"
        ).options(**options).save()

    def source_options(
        self, topic: str | None, start_offsets: DataFrame | None = None
    ) -> dict[str, str]:
        """Return the source options for reading `topic`, or all non-internal topics if it is None.

        Reading begins at `start_offsets`, or at the earliest offsets by default. Spark's Kafka source rejects
        starting offsets that omit any of the topic's partitions.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            # Allow a skewed Kafka partition to be split across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
            **(
                {"subscribePattern": "(?!__).*"}
                if topic is None
                else {"subscribe": topic}
            ),
            "startingOffsets": (
                "earliest"
                if start_offsets is None
                else _format_starting_offsets(start_offsets)
            ),
            **self.options,
        }

    @contextmanager
    def _consumer(self, group_id: str | None = None) -> Iterator[JavaObject]:
        """Open a consumer for fetching and committing offsets only. It never joins the group or polls for messages."""
        options = self.source_options(None)
        settings = {
            name.removeprefix("kafka."): value
            for name, value in options.items()
            if name.startswith("kafka.")
        }
        deserializer = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
        settings |= {
            "key.deserializer": deserializer,
            "value.deserializer": deserializer,
            "enable.auto.commit": "false",
        }
        settings |= {"group.id": group_id} if group_id else {}
        with closing(
            self._class("clients.consumer.KafkaConsumer")(settings)
        ) as consumer:
            yield consumer

    def _partitions(self, consumer: JavaObject, topic: str) -> list[JavaObject]:
        return [
            self._class("common.TopicPartition")(topic, info.partition())
            for info in consumer.partitionsFor(topic)
        ]

    def _class(self, name: str) -> type:
        return getattr(self.spark._jvm, f"org.apache.kafka.{name}")


def as_messages(records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match `schemas.MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "topic",
        "partition AS log_partition",
        "offset AS log_offset",
        "timestamp AS log_time",
        "timestampType AS time_type",
    )


def _format_starting_offsets(start_offsets: DataFrame) -> str:
    """Build the `startingOffsets` option. Collects one offset per partition, as the source itself tracks per batch."""
    offsets: dict[str, dict[int, int]] = defaultdict(dict)
    for topic, partition, offset in start_offsets.select(
        *PARTITION_KEYS, "start_offset"
    ).collect():
        offsets[topic][partition] = offset
    return json.dumps(offsets, sort_keys=True) if offsets else "earliest"
