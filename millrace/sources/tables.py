"""Readers for the Parquet tables in a data directory, each stored as <data_dir>/<name>.parquet."""

from pyspark.sql import DataFrame, SparkSession

from millrace.files import HadoopFileSystem
from millrace.schemas import (
    EMPLOYEE_SCHEMA,
    GROUP_OFFSET_SCHEMA,
    LEDGER_ENTRY_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    Schema,
)

BATCH_BYTES = 128 << 30
DATABASE_BATCH_BYTES = 256 << 20
"""Database sinks write each batch in one transaction, so their batches are much smaller than those of file sinks."""

SCHEMAS = {
    "message_log": MESSAGE_SCHEMA,
    "employee_feed": EMPLOYEE_SCHEMA,
    "employee_target": EMPLOYEE_SCHEMA,
    "group_offsets": GROUP_OFFSET_SCHEMA,
    "batch_ranges": (
        "query_id STRING, batch_id BIGINT, topic STRING, log_partition INT, from_offset BIGINT, until_offset BIGINT, "
        "planned_at TIMESTAMP"
    ),
    "load_ledger": LEDGER_ENTRY_SCHEMA,
    "txn_events": (
        "query_id STRING, batch_id BIGINT, attempt INT, phase STRING, event_time TIMESTAMP, row_count BIGINT, "
        "detail STRING"
    ),
    "staged_rows": f"query_id STRING, batch_id BIGINT, attempt INT, {POSITION_SCHEMA}, {EMPLOYEE_SCHEMA}",
    "spooled_windows": "spool_id BIGINT, window_start TIMESTAMP, envelopes ARRAY<STRING>",
    "sink_columns": "topic STRING, field_name STRING, field_no INT, sql_type STRING, max_chars INT",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet file, directory or glob pattern as a stream.

    Each micro-batch reads whole files, oldest first, up to `batch_bytes`. Pass None to read all pending files in one batch.
    """
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so turn the file name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)
