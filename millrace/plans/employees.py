"""Plans that maintain the employee table: upserts, deduplication and version history."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.history import HISTORY, build_version_history
from millrace.jobs.table_upkeep import (
    DEDUPLICATED,
    MERGED,
    deduplicate,
    link_accounts,
    merge_feed,
)
from millrace.operators.messages import deduplicate_messages, decode_valid_records
from millrace.plans.wiring import (
    TOPIC,
    message_log,
    create_folder_store,
    run_stream,
    write_and_read_back,
)
from millrace.runtime import make_unique_path
from millrace.schemas import EMPLOYEE_SCHEMA
from millrace.sources.log import FolderLog
from millrace.sources.tables import read_table
from millrace.streaming.changes import ApplyChanges, build_change_messages
from millrace.streaming.employees import (
    DEPARTMENT_TOTALS,
    LATEST_RECORDS,
    CLASSIFICATIONS,
    ClassifyIncoming,
    LiveDepartmentTotals,
    UpsertLatest,
)


def upsert_latest_employees(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the stream into a table that holds each employee's latest record."""
    return run_stream(UpsertLatest(), message_log(spark, data).stream(TOPIC)).read(
        LATEST_RECORDS
    )


def upsert_with_deletes(spark: SparkSession, data: str) -> DataFrame:
    """Publish the diff between feed and target, deletes first, and apply each batch to a copy of the target."""
    target = read_table(spark, data, "employee_target")
    log = FolderLog(spark, make_unique_path(spark, "log"))
    job = ApplyChanges()
    store = create_folder_store(spark)
    checkpoint = make_unique_path(spark, "checkpoint")
    job.adopt(store, target)
    changes = build_change_messages(target, read_table(spark, data, "employee_feed"))
    for predicate in ("msg_value IS NULL", "msg_value IS NOT NULL"):
        log.publish(changes.filter(predicate), TOPIC)
        job.catch_up(log.stream(TOPIC), store, checkpoint)
    return job.table(store)


def live_department_totals(spark: SparkSession, data: str) -> DataFrame:
    """Maintain current headcount and payroll per department as newer records replace older ones."""
    return run_stream(
        LiveDepartmentTotals(), message_log(spark, data).stream(TOPIC)
    ).read(DEPARTMENT_TOTALS)


def classify_incoming(spark: SparkSession, data: str) -> DataFrame:
    """Classify each incoming record as new, unchanged or changed relative to the target."""
    job = ClassifyIncoming(read_table(spark, data, "employee_target"))
    return (
        run_stream(job, message_log(spark, data).stream(TOPIC))
        .read(CLASSIFICATIONS)
        .drop("topic")
    )


def employee_history(spark: SparkSession, data: str) -> DataFrame:
    """Write every version of each employee with its validity period (SCD Type 2)."""
    records = decode_valid_records(
        deduplicate_messages(message_log(spark, data).read(TOPIC)), EMPLOYEE_SCHEMA
    )
    return write_and_read_back(HISTORY, build_version_history(records))


def merge_feed_into_target(spark: SparkSession, data: str) -> DataFrame:
    """Merge the feed into a copy of the target by id, quarantining ids with conflicting feed records."""
    store = create_folder_store(spark)
    merge_feed(
        store,
        read_table(spark, data, "employee_target"),
        read_table(spark, data, "employee_feed"),
    )
    return store.read(MERGED)


def dedupe_target(spark: SparkSession, data: str) -> DataFrame:
    """Write a deduplicated copy of the target, showing which ids would still violate a primary key."""
    return write_and_read_back(
        DEDUPLICATED, deduplicate(read_table(spark, data, "employee_target"))
    )


def linked_employee_ids(spark: SparkSession, data: str) -> DataFrame:
    """Group feed and target ids into accounts: connected components linked by shared login names."""
    return link_accounts(
        read_table(spark, data, "employee_feed").union(
            read_table(spark, data, "employee_target")
        )
    )
