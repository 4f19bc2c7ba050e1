"""Streaming plans that monitor the log."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.wiring import LOADER_GROUP, TOPIC, message_log, run_stream
from millrace.schemas import GROUP_OFFSET_SCHEMA
from millrace.sources.tables import stream_parquet, table_path
from millrace.streaming.monitors import (
    DeadlineMisses,
    RejectRateAlerts,
    SlidingThroughput,
)
from millrace.streaming.sessions import DropRetries, KeySessions


def sliding_throughput(spark: SparkSession, data: str) -> DataFrame:
    """Count each topic's messages and bytes over a one-minute window that slides every five seconds."""
    job = SlidingThroughput()
    return job.spans(run_stream(job, message_log(spark, data).stream()))


def reject_rate_alerts(spark: SparkSession, data: str) -> DataFrame:
    """Count invalid employee messages per minute and group consecutive alerting minutes into incidents."""
    job = RejectRateAlerts()
    return job.minutes(run_stream(job, message_log(spark, data).stream(TOPIC))).drop(
        "topic"
    )


def key_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize messages by key to detect clients stuck in a retry loop."""
    job = KeySessions()
    return run_stream(job, message_log(spark, data).stream()).read(job.sessions)


def drop_producer_retries(spark: SparkSession, data: str) -> DataFrame:
    """Return the messages left after dropping producer retries (the same value resent at a new offset)."""
    job = DropRetries()
    return job.originals(run_stream(job, message_log(spark, data).stream()))


def commit_deadline_misses(spark: SparkSession, data: str) -> DataFrame:
    """Find employee messages that the loader did not acknowledge within the commit timeout."""
    job = DeadlineMisses(LOADER_GROUP)
    commits = stream_parquet(
        spark, table_path(data, "group_offsets"), GROUP_OFFSET_SCHEMA
    )
    events = job.events(message_log(spark, data).stream(TOPIC), commits)
    return job.misses(run_stream(job, events)).drop("topic")
