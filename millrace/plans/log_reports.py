"""Reports on the log and its consumer groups."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.wiring import message_log
from millrace.reports import log_health, readers
from millrace.sources.tables import read_table


def partition_health(spark: SparkSession, data: str) -> DataFrame:
    """Report each partition's offset range, volume, redeliveries and skew, for sizing and balancing consumers."""
    return log_health.partition_health(message_log(spark, data).read())


def offset_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find gaps in each partition's offsets, which may indicate lost messages."""
    return log_health.find_offset_gaps(message_log(spark, data).read())


def offsets_for_times(spark: SparkSession, data: str) -> DataFrame:
    """Find the offset to seek to in each partition to start consuming from a given minute."""
    return log_health.find_offsets_for_times(message_log(spark, data).read())


def idle_intervals(spark: SparkSession, data: str) -> DataFrame:
    """Find runs of consecutive empty windows in each topic to detect dead producers."""
    return log_health.find_idle_intervals(message_log(spark, data).read())


def lateness_loss_curve(spark: SparkSession, data: str) -> DataFrame:
    """Count late messages for each candidate watermark delay, to help choose when windows can close."""
    return log_health.compute_lateness_loss_curve(message_log(spark, data).read())


def log_start_positions(spark: SparkSession, data: str) -> DataFrame:
    """Report each group's starting offset and backlog per partition, and what a reset to latest would skip."""
    return readers.compute_backlogs(
        message_log(spark, data).read(), read_table(spark, data, "group_offsets")
    )


def retention_floors(spark: SparkSession, data: str) -> DataFrame:
    """Report how far each partition can be trimmed before a group's offset goes out of range and resets to latest."""
    return readers.compute_retention_floors(
        message_log(spark, data).read(), read_table(spark, data, "group_offsets")
    )


def consumer_lag_history(spark: SparkSession, data: str) -> DataFrame:
    """Report each consumer group's lag at every commit, in offsets and in time."""
    return readers.compute_lag_history(
        message_log(spark, data).read(), read_table(spark, data, "group_offsets")
    )


def offset_rewinds(spark: SparkSession, data: str) -> DataFrame:
    """Find each group's offset rewinds, with the number of replayed messages and the time it caught up."""
    return readers.find_offset_rewinds(
        message_log(spark, data).read(), read_table(spark, data, "group_offsets")
    )
