"""Source, sink and job execution helpers shared by the plans."""

import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from millrace.runtime import make_unique_path
from millrace.sinks.database import Database
from millrace.sinks.folder import FolderStore
from millrace.sinks.jdbc import JdbcStore
from millrace.sinks.store import Store, Table
from millrace.sources.log import ParquetLog
from millrace.sources.tables import BATCH_BYTES, table_path
from millrace.streaming.job import MAX_ROWS_PER_COMMIT, Commits, Listener, StreamJob

TOPIC = "employees"
LOADER_GROUP = "employee_loader"

_MIN_COMMITS = 2


def message_log(
    spark: SparkSession, data: str, batch_bytes: int | None = BATCH_BYTES
) -> ParquetLog:
    """Return the Parquet message log in the data directory."""
    return ParquetLog(spark, table_path(data, "message_log"), batch_bytes)


def create_folder_store(spark: SparkSession) -> FolderStore:
    """Create an empty store in the shared directory."""
    return FolderStore(spark, make_unique_path(spark, "store"))


def create_jdbc_store(spark: SparkSession) -> JdbcStore:
    """Create an empty store in the configured database."""
    return JdbcStore(
        spark, Database.from_settings(spark), f"employees_{uuid.uuid4().hex[:8]}"
    )


def run_stream(
    job: StreamJob, messages: DataFrame, store: Store | None = None
) -> Store:
    """Run a job over all available messages from a new checkpoint, creating a store if none is given."""
    store = store or create_folder_store(messages.sparkSession)
    job.catch_up(messages, store, make_unique_path(store.spark, "checkpoint"))
    return store


def run_in_offset_order(
    job: StreamJob, spark: SparkSession, data: str, *listeners: Listener
) -> Store:
    """Process employee messages into a new store in offset order, always using multiple size-limited commits."""
    log = message_log(spark, data, batch_bytes=None)
    store = create_folder_store(spark)
    rows_per_commit = min(
        MAX_ROWS_PER_COMMIT, ceil(log.read(TOPIC).count() / _MIN_COMMITS)
    )
    job.catch_up(
        log.stream(TOPIC),
        store,
        make_unique_path(spark, "checkpoint"),
        Commits(rows_per_commit, listeners),
    )
    return store


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Commit a DataFrame to a new store and read it back."""
    store = create_folder_store(df.sparkSession)
    store.commit({table: df})
    return store.read(table)
