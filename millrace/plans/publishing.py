"""Plans that publish messages to logs and replicate tables through them."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.compaction import COMPACTED_LOG, compact
from millrace.jobs.table_upkeep import build_change_messages, read_changes
from millrace.operators.codec import decode, encode
from millrace.plans.wiring import (
    TOPIC,
    message_log,
    create_folder_store,
    run_stream,
    write_and_read_back,
)
from millrace.runtime import make_unique_path
from millrace.schemas import EMPLOYEE_SCHEMA, POSITION_KEYS
from millrace.sources.generator import generate_employees
from millrace.sources.log import FolderLog
from millrace.sources.tables import read_table
from millrace.streaming.ingest import Ingest

_PAYLOAD = "CAST(msg_value AS STRING) AS payload"


def produce_employees(spark: SparkSession, data: str) -> DataFrame:
    """Publish one seeded synthetic record per feed row, and return each message's fields and raw payload."""
    records = generate_employees(
        spark, read_table(spark, data, "employee_feed").count()
    )
    return decode(
        _publish_to_new_log(encode(records), TOPIC).read(), EMPLOYEE_SCHEMA
    ).selectExpr("record.*", _PAYLOAD)


def publish_feed(spark: SparkSession, data: str) -> DataFrame:
    """Publish every feed row as an unkeyed JSON message, and return the log contents."""
    log = _publish_to_new_log(encode(read_table(spark, data, "employee_feed")), TOPIC)
    return log.read().selectExpr(
        *POSITION_KEYS, "msg_key IS NOT NULL AS has_key", _PAYLOAD
    )


def publish_feed_changes(spark: SparkSession, data: str) -> DataFrame:
    """Publish the diff between the feed and the target as change messages, and return the decoded changes."""
    target = read_table(spark, data, "employee_target")
    log = _publish_to_new_log(
        build_change_messages(target, read_table(spark, data, "employee_feed")), TOPIC
    )
    return read_changes(log.read(), target)


def feed_to_target(spark: SparkSession, data: str) -> DataFrame:
    """Publish the feed in two halves, running the ingest job from the same checkpoint after each."""
    feed = read_table(spark, data, "employee_feed")
    log = FolderLog(spark, make_unique_path(spark, "log"))
    job = Ingest()
    store = create_folder_store(spark)
    checkpoint_path = make_unique_path(spark, "checkpoint")
    for split_predicate in ("xxhash64(*) < 0", "xxhash64(*) >= 0"):
        log.publish(encode(feed.filter(split_predicate)), TOPIC)
        job.catch_up(log.stream(TOPIC), store, checkpoint_path)
    return store.read(job.target)


def replicate_events(spark: SparkSession, data: str) -> DataFrame:
    """Replicate the events table through a log using the table's schema. The replica matches the source."""
    events = read_table(spark, data, "events")
    job = Ingest(events.schema)
    return run_stream(job, _publish_to_new_log(encode(events), "events").stream()).read(
        job.target
    )


def compact_log(spark: SparkSession, data: str) -> DataFrame:
    """Write a compacted log with the latest message per key, and return metadata for the retained messages."""
    return write_and_read_back(
        COMPACTED_LOG, compact(message_log(spark, data).read())
    ).selectExpr(
        *POSITION_KEYS,
        "log_time",
        "CAST(octet_length(msg_value) AS BIGINT) AS value_bytes",
        "superseded_count"
    )


def _publish_to_new_log(messages: DataFrame, topic: str) -> FolderLog:
    log = FolderLog(
        messages.sparkSession, make_unique_path(messages.sparkSession, "log")
    )
    log.publish(messages, topic)
    return log
