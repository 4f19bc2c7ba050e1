"""Plans that audit previous loader runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.wiring import LOADER_GROUP, TOPIC, message_log
from millrace.reports import load_audits, transactions
from millrace.sources.tables import read_table


def reconcile_log_target(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile the target with the log by content to find lost, duplicated or altered records."""
    offsets = read_table(spark, data, "group_offsets")
    target = read_table(spark, data, "employee_target")
    return load_audits.reconcile(
        message_log(spark, data).read(TOPIC), offsets, LOADER_GROUP, target
    )


def ledger_count_audit(spark: SparkSession, data: str) -> DataFrame:
    """Compare each batch's row count in the ledger with the messages it was expected to load."""
    ranges = read_table(spark, data, "batch_ranges")
    ledger = read_table(spark, data, "load_ledger")
    return load_audits.audit_ledger_counts(
        message_log(spark, data).read(), ranges, ledger
    )


def load_coverage_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report the offset ranges that were loaded once, never or more than once."""
    return load_audits.audit_coverage(*_read_load_audit_inputs(spark, data)).drop(
        "topic"
    )


def commit_latency(spark: SparkSession, data: str) -> DataFrame:
    """Report, per minute, how long messages took to become visible in the table."""
    return load_audits.commit_latency(*_read_load_audit_inputs(spark, data))


def transaction_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Report the outcome of every load transaction."""
    return transactions.outcomes(
        read_table(spark, data, "txn_events"), read_table(spark, data, "load_ledger")
    )


def loader_outages(spark: SparkSession, data: str) -> DataFrame:
    """Report each run of consecutive failed load attempts, with its recovery time and number of lost batches."""
    return transactions.find_outages(
        read_table(spark, data, "txn_events"), read_table(spark, data, "load_ledger")
    )


def _read_load_audit_inputs(
    spark: SparkSession, data: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    ranges = read_table(spark, data, "batch_ranges").filter(col("topic") == TOPIC)
    return (
        message_log(spark, data).read(TOPIC),
        ranges,
        read_table(spark, data, "load_ledger"),
    )
