"""Rebuild a lost table from the log, falling back to spooled and staged loader data for expired messages."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.functions import json_text
from millrace.functions.sql import struct_of
from millrace.operators.codec import decode, extract_nested_object
from millrace.operators.envelopes import unwrap
from millrace.operators.grouping import summarize
from millrace.operators.messages import deduplicate_messages, decode_for_load
from millrace.operators.offsets import bitmaps
from millrace.operators.windows import assign_windows
from millrace.runtime import materialize
from millrace.schemas import (
    ATTEMPT_KEYS,
    EMPLOYEE_SCHEMA,
    EMPLOYEE_FIELDS,
    POSITION_KEYS,
)
from millrace.sinks.quarantine import QUARANTINE, to_quarantine_rows
from millrace.sinks.store import Batch, Store, Table
from millrace.streaming.ingest import Ingest
from millrace.streaming.seen import SEEN_OFFSETS

RESUMING_JOB = Ingest(lineage=True)
"""The ingest job that can resume loading into a rebuilt table."""
UNUSABLE_ENVELOPES = Table(
    "unusable_envelopes", "spool_id BIGINT, item_no INT, reason STRING, envelope STRING"
)

_REBUILD_BATCH = Batch("rebuild", 0)
_METADATA_SCHEMA = "topic STRING, partition INT, offset BIGINT"
_SOURCES = ("log", "spool", "staged")


def rebuild_target(
    store: Store, topic: str, messages: DataFrame, spooled: DataFrame, staged: DataFrame
) -> None:
    """Load one record per log position of a topic into an empty store, in a single idempotent commit.

    Source precedence is the log, then spooled windows (earliest first), then staged rows (earliest attempt first).
    query_id records each row's source. All positions are marked as seen so the ingest job does not reload them.
    """
    if store.has(_REBUILD_BATCH):
        return
    if store.next_commit:
        raise ValueError("A table can be rebuilt only into an empty store.")
    topic_filter = col("topic") == topic
    decoded = materialize(
        decode_for_load(
            messages.filter(topic_filter).select(
                *POSITION_KEYS, "log_time", "msg_value"
            ),
            EMPLOYEE_SCHEMA,
        )
    )
    envelopes = materialize(_parse_envelopes(spooled))
    sources = [
        assign_windows(
            decoded.filter("valid").select(*POSITION_KEYS, "log_time", "record.*")
        ),
        envelopes.filter("reason IS NULL").select(
            *POSITION_KEYS, "window_start", "spool_id", "item_no", "record.*"
        ),
        staged.select(*POSITION_KEYS, *ATTEMPT_KEYS, *EMPLOYEE_FIELDS),
    ]
    candidates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.filter(topic_filter).withColumn("source", lit(name))
            for name, df in zip(_SOURCES, sources)
        ),
    )
    precedence = struct_of(
        f"array_position(array{_SOURCES}, source)", "spool_id", "item_no", *ATTEMPT_KEYS
    )
    payload = struct_of(
        "source AS query_id",
        "0L AS batch_id",
        "log_time",
        "window_start",
        *EMPLOYEE_FIELDS,
    )
    deduplicated = summarize(
        candidates, POSITION_KEYS[::-1], winner=f"min_by({payload}, {precedence})"
    )
    store.commit(
        {
            RESUMING_JOB.target: deduplicated.select(*POSITION_KEYS, "winner.*"),
            QUARANTINE: deduplicate_messages(to_quarantine_rows(decoded)),
            UNUSABLE_ENVELOPES: envelopes.filter("reason IS NOT NULL"),
            SEEN_OFFSETS: bitmaps(
                candidates.select(*POSITION_KEYS).union(
                    decoded.filter("NOT valid").select(*POSITION_KEYS)
                )
            ),
        },
        _REBUILD_BATCH,
    )


def read_rebuilt_rows(store: Store) -> DataFrame:
    """Return each row's log position, source and fields. Rows ingested after the rebuild have source 'log'."""
    source_expr = f"IF(query_id IN {_SOURCES}, query_id, 'log') AS source"
    return store.read(RESUMING_JOB.target).selectExpr(
        *POSITION_KEYS, source_expr, *EMPLOYEE_FIELDS
    )


def _parse_envelopes(spooled: DataFrame) -> DataFrame:
    """Parse each envelope into a record and log position, or a rejection reason and the raw text if it is invalid."""
    exploded = spooled.selectExpr(
        "spool_id", "window_start", "posexplode(envelopes) AS (item_no, envelope)"
    )
    unwrapped = unwrap(exploded, EMPLOYEE_SCHEMA).selectExpr(
        "* EXCEPT (record)", "record AS employee", "envelope AS metadata"
    )
    with_metadata = decode(
        extract_nested_object(unwrapped, "metadata", "metadata"),
        _METADATA_SCHEMA,
        "metadata",
    )
    # `skeleton` distinguishes JSON numbers (mapped to 0) from quoted numbers (mapped to an empty string).
    skeleton_expr = json_text.parse(
        json_text.skeleton("metadata"), "partition STRING, offset STRING", "metadata"
    )
    has_position = f"valid AND record.topic IS NOT NULL AND {skeleton_expr} <=> named_struct('partition', '0', 'offset', '0')"
    reason_expr = f"CASE WHEN status != 'ok' THEN status WHEN NOT ({has_position}) THEN 'no_position' END"
    return with_metadata.selectExpr(
        "* EXCEPT (reason)", f"{reason_expr} AS reason"
    ).selectExpr(
        "spool_id",
        "window_start",
        "item_no",
        "record.topic",
        "record.partition AS log_partition",
        "record.offset AS log_offset",
        "employee AS record",
        "reason",
        "nvl2(reason, envelope, NULL) AS envelope",
    )
