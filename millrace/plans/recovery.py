"""Plans for rolling back and recovering from failed loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.jobs.insert import load_in_units
from millrace.jobs.rebuild import rebuild_target, read_rebuilt_rows
from millrace.jobs.recovery import (
    RECOVERED,
    REPLAYED,
    adopt_ledger,
    recover_prepared,
    replay_uncommitted,
)
from millrace.jobs.redrive import redrive
from millrace.operators.codec import decode
from millrace.operators.messages import deduplicate_messages
from millrace.plans.wiring import (
    TOPIC,
    message_log,
    create_folder_store,
    run_in_offset_order,
)
from millrace.schemas import EMPLOYEE_SCHEMA
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sources.tables import read_table
from millrace.streaming.ingest import StrictIngest


def load_rollback(spark: SparkSession, data: str) -> DataFrame:
    """Load each ten-second interval of messages atomically, and report whether it committed or rolled back."""
    return load_in_units(
        create_folder_store(spark), message_log(spark, data).read(TOPIC)
    )


def replay_uncommitted_batches(spark: SparkSession, data: str) -> DataFrame:
    """Replay planned but uncommitted batches, skipping messages already loaded by another batch."""
    store = create_folder_store(spark)
    adopt_ledger(store, read_table(spark, data, "load_ledger"))
    batch_ranges = read_table(spark, data, "batch_ranges").filter(col("topic") == TOPIC)
    replay_uncommitted(store, message_log(spark, data).read(TOPIC), batch_ranges)
    return store.read(REPLAYED).drop("topic")


def recover_open_transactions(spark: SparkSession, data: str) -> DataFrame:
    """Publish the staged rows of prepared but uncommitted transactions, and discard all other staged rows."""
    store = create_folder_store(spark)
    adopt_ledger(store, read_table(spark, data, "load_ledger"))
    recover_prepared(
        store,
        read_table(spark, data, "staged_rows"),
        read_table(spark, data, "txn_events"),
    )
    return store.read(RECOVERED)


def redrive_quarantined(spark: SparkSession, data: str) -> DataFrame:
    """Quarantine invalid employee messages, then apply known repairs and return the recovered records."""
    store = create_folder_store(spark)
    store.commit(
        {
            QUARANTINE: deduplicate_messages(
                to_quarantine_rows(
                    decode(message_log(spark, data).read(TOPIC), EMPLOYEE_SCHEMA)
                )
            )
        }
    )
    return store.read(redrive(store)).drop("topic")


def release_halted_partitions(spark: SparkSession, data: str) -> DataFrame:
    """Run a strict load, release halted partitions, and report each message as loaded, released or quarantined."""
    job = StrictIngest(lineage=True)
    store = run_in_offset_order(job, spark, data)
    job.release(store)
    return job.outcomes(store).drop("topic")


def rebuild_lost_target(spark: SparkSession, data: str) -> DataFrame:
    """Rebuild the employee table from the log, spooled windows and staged rows, deduplicated by log position."""
    store = create_folder_store(spark)
    spooled_windows = read_table(spark, data, "spooled_windows")
    rebuild_target(
        store,
        TOPIC,
        message_log(spark, data).read(),
        spooled_windows,
        read_table(spark, data, "staged_rows"),
    )
    return read_rebuilt_rows(store).drop("topic")
