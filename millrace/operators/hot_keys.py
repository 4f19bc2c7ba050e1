"""Ordered per-key processing of skewed data, where a few keys may be far too large for one task."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.ordered import OrderSpec
from millrace.runtime import materialize

HOT_KEY_SETTING = "spark.millrace.hotKeyRows"
_MIN_HOT_KEY_ROWS = 20_000
_MAX_TASK_ROWS = 2_000_000


def apply_ordered_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, OrderSpec], DataFrame],
) -> DataFrame:
    """Apply `transform` to each key's rows and union the results.

    Regular keys use an unsliced order, which costs one shuffle. A key is hot if it has more rows than the average
    task. Any hot keys are processed in a second call, range-partitioned into evenly sized slices (column slice_no)
    regardless of how their rows are distributed over time.
    """
    df, conf = materialize(df), df.sparkSession.conf
    key_counts = summarize(df, keys, key_rows="count(*)")
    total_rows, max_key_rows = key_counts.selectExpr(
        "coalesce(sum(key_rows), 0)", "coalesce(max(key_rows), 0)"
    ).first()
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")), ceil(total_rows / _MAX_TASK_ROWS)
    )
    threshold = int(
        conf.get(HOT_KEY_SETTING, None)
        or max(total_rows // num_partitions, _MIN_HOT_KEY_ROWS)
    )
    if max_key_rows <= threshold:
        return transform(df, OrderSpec(keys, order_by))

    hot_keys = broadcast_if_small(
        materialize(key_counts.filter(f"key_rows > {threshold}").select(*keys)),
        total_rows // threshold,
    )
    hot_rows = lookup_join(df, hot_keys, keys, "left_semi").repartitionByRange(
        num_partitions, *keys, *order_by
    )
    sliced = materialize(hot_rows.selectExpr("*", "spark_partition_id() AS slice_no"))
    regular_result = transform(
        lookup_join(df, hot_keys, keys, "left_anti"), OrderSpec(keys, order_by)
    )
    return regular_result.unionByName(
        transform(sliced, OrderSpec(keys, order_by, "slice_no")).drop("slice_no")
    )
