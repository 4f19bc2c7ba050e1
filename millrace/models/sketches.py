"""Bounded-size, mergeable sketches that tasks can build independently."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from millrace.functions.time import DAY, HOUR, MINUTE, floor_time
from millrace.operators.grouping import summarize
from millrace.operators.messages import deduplicate_messages
from millrace.schemas import POSITION_KEYS
from millrace.sinks.store import Table

QUANTILES_PER_MILLE = (250, 500, 900, 990, 999)
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGED_SKETCHES = {
    "record_count": "sum(record_count)",
    "sketch": "hll_union_agg(sketch)",
}

ID_SKETCHES = Table(
    "id_sketches",
    "minute_start TIMESTAMP, record_count BIGINT, sketch BINARY",
    merge=lambda df: summarize(df, ["minute_start"], **_MERGED_SKETCHES),
)


def sketch_ids(records: DataFrame) -> DataFrame:
    """Count the records with a non-null id per minute and build a HyperLogLog sketch of those ids."""
    return summarize(
        records.filter("id IS NOT NULL"),
        [f"{floor_time('log_time', MINUTE)} AS minute_start"],
        record_count="count(*)",
        sketch=f"hll_sketch_agg(id, {_REGISTER_BITS})",
    )


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct id count per minute, hour and day by merging the per-minute sketches."""
    periods = ", ".join(
        f"'{grain}', {floor_time('minute_start', seconds)}"
        for grain, seconds in GRAINS.items()
    )
    stacked = sketches.selectExpr(
        "*", f"stack({len(GRAINS)}, {periods}) AS (grain, period_start)"
    )
    return summarize(stacked, ["grain", "period_start"], **_MERGED_SKETCHES).selectExpr(
        "* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS distinct_ids"
    )


def approx_size_percentiles(
    df: DataFrame,
    per_mille: Sequence[int] = QUANTILES_PER_MILLE,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate per-mille quantiles of message value size per topic, with a relative rank error of at most `rank_error`."""
    sizes = df.filter("msg_value IS NOT NULL").selectExpr(
        *POSITION_KEYS, "CAST(octet_length(msg_value) AS BIGINT) AS size"
    )
    fractions = ", ".join(f"{quantile / 1000}D" for quantile in per_mille)
    topic_stats = summarize(
        deduplicate_messages(sizes),
        ["topic"],
        message_count="count(*)",
        max_bytes="max(size)",
        sizes=f"percentile_approx(size, array({fractions}), {ceil(1 / rank_error)})",
    )
    size_by_quantile = (
        f"map_from_arrays(array({', '.join(map(str, per_mille))}), sizes)"
    )
    return topic_stats.selectExpr(
        "*", f"explode({size_by_quantile}) AS (per_mille, size_bytes)"
    ).select("topic", "per_mille", "message_count", "max_bytes", "size_bytes")


def find_frequent_keys(df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Find all keys whose fraction of their topic's keyed deliveries exceeds `threshold`; none below half of it is reported.

    A frequent-items sketch with 40 / threshold counters has an error below a tenth of the threshold, so filtering at 75%
    of the threshold satisfies both guarantees.
    """
    topic_stats = summarize(
        df.filter("msg_key IS NOT NULL"),
        ["topic"],
        keyed_rows="count(*)",
        candidates=f"approx_top_k(hex(msg_key), {ceil(2 / threshold)}, {ceil(40 / threshold)})",
    )
    return (
        topic_stats.selectExpr(
            "topic", "keyed_rows", "inline(candidates) AS (hex_key, estimated_rows)"
        )
        .filter(f"estimated_rows >= {0.75 * threshold}D * keyed_rows")
        .selectExpr(
            "topic", "unhex(hex_key) AS msg_key", "keyed_rows", "estimated_rows"
        )
    )
