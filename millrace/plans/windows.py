"""Plans over five-second tumbling windows of employee messages."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.envelopes import unwrap
from millrace.operators.messages import deduplicate_messages, decode_valid_records
from millrace.plans.wiring import TOPIC, message_log, run_in_offset_order, run_stream
from millrace.reports.window_contents import (
    paginate_envelopes,
    build_insert_chunks,
    profile_windows,
)
from millrace.runtime import make_unique_path
from millrace.schemas import EMPLOYEE_SCHEMA
from millrace.sources.tables import read_table
from millrace.streaming.employees import IngestWithTotals
from millrace.streaming.windows import (
    CollectWindows,
    CountWindows,
    CountWindowsWithCutoff,
    run_closed_window_counts,
    count_closed_windows,
    with_dropped_counts,
)


def window_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the messages in each window, including all late arrivals."""
    job = CountWindows()
    return job.counts(run_stream(job, message_log(spark, data).stream(TOPIC)))


def window_counts_with_cutoff(spark: SparkSession, data: str) -> DataFrame:
    """Count on-time and late messages per window, with a cutoff ten seconds after the window ends."""
    job = CountWindowsWithCutoff()
    return job.counts(run_in_offset_order(job, spark, data))


def closed_window_counts(spark: SparkSession, data: str) -> DataFrame:
    """Return the final count and the number of dropped late messages for each window closed by the watermark."""
    log = message_log(spark, data)
    output_path = make_unique_path(spark, "closed")
    checkpoint_path = make_unique_path(spark, "checkpoint")
    return with_dropped_counts(
        run_closed_window_counts(
            count_closed_windows(log.stream(TOPIC)), output_path, checkpoint_path
        ),
        log.read(TOPIC),
    )


def window_collect(spark: SparkSession, data: str) -> DataFrame:
    """Collect each window's valid records into an array, in arrival order."""
    job = CollectWindows()
    return job.lists(run_stream(job, message_log(spark, data).stream(TOPIC)))


def window_envelope_pages(spark: SparkSession, data: str) -> DataFrame:
    """Split each window's envelopes into pages of at most 100, in arrival order. No schema is required."""
    return paginate_envelopes(message_log(spark, data).read(TOPIC), page_size=100)


def window_flatten(spark: SparkSession, data: str) -> DataFrame:
    """Explode spooled windows into one row per envelope, with its status and decoded record."""
    envelopes = read_table(spark, data, "spooled_windows").selectExpr(
        "spool_id", "window_start", "posexplode(envelopes) AS (item_no, envelope)"
    )
    return unwrap(envelopes, EMPLOYEE_SCHEMA).select(
        "spool_id", "item_no", "window_start", "status", "record.*"
    )


def window_apply(spark: SparkSession, data: str) -> DataFrame:
    """Apply a function per window to compute each record's position and deviation from the median salary."""
    return profile_windows(
        deduplicate_messages(
            decode_valid_records(message_log(spark, data).read(TOPIC), EMPLOYEE_SCHEMA)
        )
    )


def window_insert_chunks(spark: SparkSession, data: str) -> DataFrame:
    """Split each window's valid messages into insert batches of at most 4,096 bytes."""
    return build_insert_chunks(
        message_log(spark, data).read(TOPIC), EMPLOYEE_SCHEMA, limit_bytes=4096
    )


def department_window_totals(spark: SparkSession, data: str) -> DataFrame:
    """Load the records along with aggregates by window and department, and return the aggregates."""
    job = IngestWithTotals()
    return job.totals(run_stream(job, message_log(spark, data).stream(TOPIC)))
