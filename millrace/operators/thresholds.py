"""Find the first threshold crossing in a series without joining each row to every later row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import OrderSpec, join_totals_as_of
from millrace.operators.series import map_series
from millrace.runtime import materialize


def find_first_crossing(
    df: DataFrame, order: OrderSpec, value: str, threshold: str
) -> DataFrame:
    """Return rows with a non-null threshold, adding reached_at: the first later point where `value` >= `threshold`."""
    (order_col,) = order.by

    def scan_series(series: pa.Table) -> pa.Table:
        query_indices = np.flatnonzero(series[threshold].is_valid().to_numpy())
        queries = series.take(query_indices)
        matches = _find_first_at_least(
            series[value].to_numpy(), query_indices + 1, queries[threshold].to_numpy()
        )
        return queries.append_column(
            "reached_at",
            series[order_col].take(pa.array(matches, mask=matches == len(series))),
        )

    with_counts = df.selectExpr(
        "*", f"count({threshold}) OVER (PARTITION BY {', '.join(order.group)}) AS goals"
    )
    output_schema = df.selectExpr("*", f"{order_col} AS reached_at").schema
    scanned = map_series(
        with_counts.filter("goals > 0").drop("goals"),
        order.group,
        order.by,
        scan_series,
        output_schema,
    )
    if not order.slice:
        return scanned
    scanned = materialize(scanned)
    cross_slice = _search_later_slices(
        scanned.filter("reached_at IS NULL").drop("reached_at"),
        df,
        order,
        value,
        threshold,
    )
    return scanned.filter("reached_at IS NOT NULL").unionByName(cross_slice)


def _find_first_at_least(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value meets its threshold, or `len(values)` if none does.

    The searches are vectorized: all go up and then down a max segment tree, skipping blocks below their threshold.
    """
    max_tree = [values]
    while len(max_tree[-1]) > 1:
        max_tree.append(
            np.maximum.reduceat(max_tree[-1], np.arange(0, len(max_tree[-1]), 2))
        )

    def is_below_threshold(indices: np.ndarray, level: int) -> np.ndarray:
        return (
            max_tree[level].take(indices >> level, mode="clip") < thresholds
        ).astype(np.int64)

    indices = starts
    for level in range(len(max_tree)):
        indices = indices + (
            (indices >> level & is_below_threshold(indices, level)) << level
        )
    for level in reversed(range(len(max_tree))):
        indices = indices + (
            (indices % (1 << level) == 0) * is_below_threshold(indices, level) << level
        )
    return np.minimum(indices, len(values))


def _search_later_slices(
    unmatched: DataFrame, df: DataFrame, order: OrderSpec, value: str, threshold: str
) -> DataFrame:
    """Resolve each unmatched row in the first later slice whose maximum meets its threshold.

    Every point in that slice comes after the row, so no further ordering check is needed.
    """
    slice_maxima = summarize(df, order.group, peak=f"max({value})")
    maxima_by_key = summarize(
        slice_maxima,
        order.keys,
        peaks=f"collect_list(struct({order.slice} AS no, peak))",
    )
    target_slice = f"array_min(filter(peaks, other -> other.no > {order.slice} AND other.peak >= {threshold}).no)"
    reassigned = lookup_join(unmatched, maxima_by_key, order.keys).selectExpr(
        f"* EXCEPT (peaks, {order.slice})", f"{target_slice} AS {order.slice}"
    )
    value_desc = OrderSpec.by_number(order.group, value).reversed()
    return join_totals_as_of(
        reassigned, threshold, df, value_desc, reached_at=("min", order.by[0])
    )
