"""Assign log messages to tumbling windows, then collect or process each window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.sql import struct_of
from millrace.functions.time import WINDOW_SECONDS, floor_time
from millrace.operators.grouping import summarize
from millrace.operators.series import SeriesFunction, stream_series
from millrace.schemas import LOG_ORDER, Schema

_PAGE_BITS = 12


def assign_windows(
    df: DataFrame, seconds: float = WINDOW_SECONDS, time_col: str = "log_time"
) -> DataFrame:
    """Add a window_start column. Windows are aligned to the epoch, and empty windows are not generated."""
    return df.selectExpr("*", f"{floor_time(time_col, seconds)} AS window_start")


def collect_pages(windowed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Collect each window's rows into arrays of at most 4,096 structs holding the log order columns and `fields`."""
    page_keys = [
        "window_start",
        "log_partition",
        f"shiftright(log_offset, {_PAGE_BITS}) AS page",
    ]
    return summarize(
        windowed, page_keys, items=f"collect_list({struct_of(*LOG_ORDER, *fields)})"
    ).select("window_start", "items")


def merge_pages(pages: DataFrame) -> DataFrame:
    """Merge pages into one array per window, in log order. It must fit in one row but, unlike a page, is unbounded."""
    return summarize(
        pages, ["window_start"], items="sort_array(flatten(collect_list(items)))"
    )


def apply_to_windows(
    df: DataFrame,
    func: SeriesFunction,
    schema: Schema,
    seconds: float = WINDOW_SECONDS,
    **aggregates: str,
) -> DataFrame:
    """Call `func` once for each non-empty window, regardless of size. It may yield any number of rows of `schema`.

    `func` receives the window as an iterator of Arrow batches in log order, so a large window need not fit in memory.
    `aggregates` are SQL aggregates over the whole window, added as columns so `func` can use them before the last row.
    """
    aggregate_exprs = (
        f"{expr} OVER (PARTITION BY window_start) AS {name}"
        for name, expr in aggregates.items()
    )
    windowed = assign_windows(df, seconds).selectExpr("*", *aggregate_exprs)
    return stream_series(windowed, ["window_start"], LOG_ORDER, func, schema)
