"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.runtime import materialize


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, bucket_bits: int, /, **ranks: str
) -> DataFrame:
    """Return each key's integer values at the given ranks, which are one-based SQL expressions over the value count n.

    A histogram with bucket width 2 ** bucket_bits locates each rank, and only the distinct values in those buckets
    are sorted. Nulls are ignored. The input is scanned twice.
    """
    keys_sql = ", ".join(keys)
    values = df.selectExpr(
        *keys, f"{value} AS value", f"shiftright({value}, {bucket_bits}) AS bucket"
    ).filter("value IS NOT NULL")
    histogram = summarize(values, [*keys, "bucket"], size="count(*)").selectExpr(
        "*",
        f"sum(size) OVER (PARTITION BY {keys_sql} ORDER BY bucket) - size AS below",
        f"sum(size) OVER (PARTITION BY {keys_sql}) AS n",
    )
    target_buckets = histogram.filter(
        " OR ".join(
            f"({rank}) BETWEEN below + 1 AND below + size" for rank in ranks.values()
        )
    )
    candidates = lookup_join(
        values,
        broadcast_if_small(materialize(target_buckets)),
        [*keys, "bucket"],
        "inner",
    )
    cumulative_counts = summarize(
        candidates, [*keys, "bucket", "below", "n", "value"], size="count(*)"
    ).selectExpr(
        "*",
        f"below + sum(size) OVER (PARTITION BY {keys_sql}, bucket ORDER BY value) AS reached",
    )
    rank_aggregates = {
        name: f"min(IF(reached >= {rank}, value, NULL))" for name, rank in ranks.items()
    }
    return summarize(cumulative_counts, keys, **rank_aggregates)
