"""Backfill columns added to an ingest job's target table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from millrace.functions.sql import identifier
from millrace.operators.added_columns import extend_records
from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.operators.messages import deduplicate_messages
from millrace.operators.offsets import build_range_predicate
from millrace.schemas import POSITION_KEYS
from millrace.sinks.store import WriteMode, Store, Table
from millrace.streaming.ingest import Ingest

FILLED_COLUMNS = Table("filled_columns", "name STRING")


def fill_added_columns(job: Ingest, store: Store, messages: DataFrame) -> None:
    """Backfill the job's `added` columns in already loaded rows, joining on log position. The job must be stopped.

    The table is replaced atomically with its other columns unchanged, so readers see each row once. Each column is
    backfilled only once, and stays null for expired messages. A database table needs the columns defined first.
    """
    if not job.lineage:
        raise ValueError(
            "Rows can be filled only if they were loaded with their log position."
        )
    store.refresh()
    backfilled_names = {row.name for row in store.read(FILLED_COLUMNS).collect()}
    pending_columns = [
        column for column in job.added if column.name not in backfilled_names
    ]
    if not pending_columns:
        return
    column_names = [column.name for column in pending_columns]
    target_rows = store.read(job.target)
    offset_ranges = summarize(
        target_rows, ["log_partition"], low="min(log_offset)", high="max(log_offset)"
    ).collect()
    loaded_messages = messages.filter(
        build_range_predicate(offset_ranges, "log_offset")
    ).selectExpr(*POSITION_KEYS, "msg_value", "struct() AS record")
    has_value = " OR ".join(
        f"record.{identifier(name)} IS NOT NULL" for name in column_names
    )
    backfill_records = deduplicate_messages(
        extend_records(loaded_messages, pending_columns)
        .filter(has_value)
        .selectExpr(*POSITION_KEYS, "record AS logged")
    )
    column_updates = {
        name: coalesce(identifier(name), f"logged.{identifier(name)}")
        for name in column_names
    }
    store.commit(
        {
            replace(job.target, mode=WriteMode.REPLACE): lookup_join(
                target_rows, backfill_records, POSITION_KEYS
            ).withColumns(column_updates),
            FILLED_COLUMNS: store.spark.createDataFrame(
                [(name,) for name in column_names], FILLED_COLUMNS.schema
            ),
        }
    )
