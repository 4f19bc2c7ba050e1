"""Archive raw messages before they expire from the log."""

from pyspark.sql import DataFrame

from millrace.functions.time import utc_date
from millrace.schemas import MESSAGE_SCHEMA
from millrace.sinks.store import Table, Writes
from millrace.streaming.job import MicroBatch, StreamJob

ARCHIVE = Table(
    "archive", f"{MESSAGE_SCHEMA}, log_day DATE", partition_by=("topic", "log_day")
)


class Archive(StreamJob):
    """Store messages unmodified, partitioned by topic and the UTC date of log_time, even when they arrive late."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages

    def writes(self, batch: MicroBatch) -> Writes:
        return {
            ARCHIVE: batch.rows.selectExpr("*", f"{utc_date('log_time')} AS log_day")
        }
