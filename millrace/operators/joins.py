"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import TimestampType

from millrace.operators.bloom import split_by_bloom_filter
from millrace.operators.grouping import summarize
from millrace.runtime import get_shuffle_partitions

BROADCAST_ROWS = 500_000

_SALTED_KEYS = 200
_KEY_RANGES = 32
_KEY_BUCKETS = 1024


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the table if it is small and splits skewed partitions otherwise. Skew
    handling only applies to joins that read two shuffles directly, which a plain join to `groupBy(key)` does not.
    Null-safe join keys force a separate shuffle on each side.
    """
    key_aliases = {key: f"lookup_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys across all partitions and replicates their lookup rows for each salt.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. Unless `hot` supplies the
    result of `find_hot_key_hashes`, detecting the hot keys takes an extra scan of `df`.
    """
    hot = find_hot_key_hashes(df, on) if hot is None else hot
    if not hot:
        return lookup_join(df, table, on, how)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    is_hot = f"{_key_hash(on)} IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    # The salt must not depend on row order, which can change when a task is retried.
    salted = df.selectExpr(
        "*",
        f"IF({is_hot}, pmod(xxhash64(*, spark_partition_id()), {num_partitions}), 0) AS salt",
    )
    replicated = table.selectExpr(
        "*", f"explode(sequence(0L, IF({is_hot}, {num_partitions - 1}, 0))) AS salt"
    )
    return lookup_join(salted, replicated, [*on, "salt"], how).drop("salt")


def find_hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of keys whose row count exceeds both the average partition size and the partition count."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    total_rows, top_hashes = df.selectExpr(
        "count(*)", f"approx_top_k({_key_hash(on)}, {_SALTED_KEYS})"
    ).first()
    return [
        key_hash
        for key_hash, count in top_hashes
        if count > max(total_rows / num_partitions, num_partitions)
    ]


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough. Runs a count unless `row_count` gives a bound.

    Without the hint, AQE only discovers that a computed table is small after shuffling the other side.
    """
    return (
        broadcast(table)
        if fits_broadcast(table.count() if row_count is None else row_count)
        else table
    )


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose integer or timestamp key occurs in `keys_df`. Null keys never match.

    The keys are split at their widest gaps into a few range predicates, enabling data skipping on sorted files or an
    index. The remaining rows are semi-joined to the keys, during the scan if the keys are small enough to broadcast.
    Otherwise a Bloom filter is applied first, so few non-matching rows are shuffled.
    """
    is_timestamp = isinstance(keys_df.schema[key].dataType, TimestampType)
    numeric_key, literal_template = (
        (f"unix_micros({key})", "timestamp_micros({}L)")
        if is_timestamp
        else (f"bigint({key})", "{}L")
    )
    min_key, max_key = keys_df.selectExpr(
        f"min({numeric_key})", f"max({numeric_key})"
    ).first()
    if min_key is None:
        return table.limit(0)
    distinct_keys = keys_df.filter(f"{key} IS NOT NULL").select(key).distinct()
    bucket_expr = f"shiftright({numeric_key}, {((max_key - min_key) // _KEY_BUCKETS).bit_length()})"
    spans = sorted(
        summarize(
            distinct_keys,
            [bucket_expr],
            low=f"min({numeric_key})",
            high=f"max({numeric_key})",
            size="count(*)",
        ).collect()
    )
    gaps = sorted(
        ((left.high, right.low) for left, right in pairwise(spans)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        literal_template.format(bound)
        for bound in sorted([min_key, *chain(*gaps[: _KEY_RANGES - 1]), max_key])
    ]
    range_predicate = " OR ".join(
        f"{key} BETWEEN {start} AND {end}"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    candidates = table.filter(range_predicate)
    key_count = sum(span.size for span in spans)
    if not fits_broadcast(key_count):
        candidates, _ = split_by_bloom_filter(candidates, distinct_keys, key, key_count)
    return lookup_join(
        candidates, broadcast_if_small(distinct_keys, key_count), [key], "left_semi"
    )


def _key_hash(on: Sequence[str]) -> str:
    """Return SQL that hashes the join keys as strings, so equal INT and BIGINT values get the same hash."""
    return f"xxhash64({', '.join(f'string({key})' for key in on)})"
