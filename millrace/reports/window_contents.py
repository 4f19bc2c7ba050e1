"""Reports that process each window's records in log order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.functions.sql import struct_of
from millrace.functions.time import WINDOW_SECONDS
from millrace.operators.chunks import number_chunks
from millrace.operators.envelopes import add_envelopes
from millrace.operators.grouping import summarize
from millrace.operators.hot_keys import apply_ordered_by_key
from millrace.operators.messages import deduplicate_messages, decode_valid_records
from millrace.operators.ordered import OrderSpec, add_running_totals
from millrace.operators.windows import apply_to_windows, assign_windows
from millrace.schemas import LOG_ORDER, Schema

_WINDOW_KEYS = ["window_start"]
_POSITION_COLUMNS = ("log_partition", "log_offset", "window_start")
_PROFILE_SCHEMA = (
    "log_partition INT, log_offset BIGINT, window_start TIMESTAMP, item_no BIGINT, gap_micros BIGINT, "
    "salary_deviation DOUBLE"
)


def build_insert_chunks(
    messages: DataFrame,
    schema: Schema,
    limit_bytes: int,
    window_seconds: float = WINDOW_SECONDS,
) -> DataFrame:
    """Group each window's valid messages into chunks of at most `limit_bytes`. An oversized message gets its own chunk."""
    sized_df = deduplicate_messages(
        decode_valid_records(messages, schema, "octet_length(msg_value) AS value_bytes")
    )
    numbered_df = apply_ordered_by_key(
        assign_windows(sized_df, window_seconds).select(
            *_WINDOW_KEYS, *LOG_ORDER, "value_bytes"
        ),
        _WINDOW_KEYS,
        LOG_ORDER,
        lambda df, order: number_chunks(df, order, "value_bytes", limit_bytes),
    )
    chunks_df = summarize(
        numbered_df,
        [*_WINDOW_KEYS, "CAST(chunk_no AS INT) AS chunk_no"],
        row_count="count(*)",
        total_bytes="sum(value_bytes)",
        opening=f"min({struct_of(*LOG_ORDER)})",
    )
    return chunks_df.selectExpr(
        "* EXCEPT (opening)",
        "opening.log_partition AS first_partition",
        "opening.log_offset AS first_offset",
    )


def paginate_envelopes(
    messages: DataFrame, page_size: int, window_seconds: float = WINDOW_SECONDS
) -> DataFrame:
    """Split each window's envelopes, in log order, into pages of at most `page_size`, numbered from 0.

    A message whose key or value is not valid JSON appears as a null at its position in the page.
    """

    def build_pages(df: DataFrame, order: OrderSpec) -> DataFrame:
        page_no_expr = f"coalesce(earlier, 0) DIV {page_size} AS page_no"
        envelopes_expr = "sort_array(collect_list(struct(earlier, envelope))).envelope"
        return summarize(
            add_running_totals(df, order, earlier=("sum", "1")),
            [*_WINDOW_KEYS, page_no_expr],
            envelopes=envelopes_expr,
        )

    envelopes_df = assign_windows(
        add_envelopes(deduplicate_messages(messages)), window_seconds
    )
    return apply_ordered_by_key(
        envelopes_df.select(*_WINDOW_KEYS, *LOG_ORDER, "envelope"),
        _WINDOW_KEYS,
        LOG_ORDER,
        build_pages,
    )


def profile_windows(
    records: DataFrame, window_seconds: float = WINDOW_SECONDS
) -> DataFrame:
    """Compute each record's index, time since the previous record and deviation from the median salary, per window."""
    salaries_df = records.select(*LOG_ORDER, "salary")
    return apply_to_windows(
        salaries_df,
        _profile_window,
        _PROFILE_SCHEMA,
        window_seconds,
        median_salary="median(salary)",
    )


def _profile_window(window: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_offset = prev_timestamp = 0
    for batch in window:
        item_no = row_offset + np.arange(len(batch))
        timestamps = batch["log_time"].to_numpy().view(np.int64)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _POSITION_COLUMNS},
                "item_no": item_no,
                "gap_micros": pa.array(
                    np.diff(timestamps, prepend=prev_timestamp), mask=item_no == 0
                ),
                "salary_deviation": pc.subtract(
                    batch["salary"], batch["median_salary"]
                ),
            }
        )
        row_offset = row_offset + len(batch)
        prev_timestamp = timestamps[-1]
