"""Range join of messages to offset ranges without generating every (message, range) pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.operators.offsets import (
    BLOCK_KEYS,
    BLOCK_BITS,
    BLOCK_MASK,
    offset_block_expr,
    with_offset_block,
)
from millrace.schemas import PARTITION_KEYS

_LEVELS = f"explode(sequence(0, 60, {BLOCK_BITS})) AS level"
_NODE_KEYS = [*PARTITION_KEYS, "level", "node"]


def split_ranges_by_block(
    messages: DataFrame, ranges: DataFrame, value: str
) -> DataFrame:
    """Clip the ranges [from_offset, until_offset) to each offset block that contains messages.

    The ranges are indexed in a segment tree with a fanout of 64. A range of any length yields at most two segments per
    level, and duplicates keep only their minimum value, so a node holds at most 64 * 65 / 2 segments however many
    ranges overlap. Each block collects the segments on its path to the root into `covers`, a list of (low, high, value).
    """
    blocks = with_offset_block(messages).select(*BLOCK_KEYS).distinct()
    block_start = f"shiftleft(offset_block, {BLOCK_BITS})"
    segments = _decompose_ranges(ranges, value)
    # There are eleven levels at most, and short ranges use only the first one or two.
    levels_in_use = broadcast(segments.select("level").distinct())
    overlaps = (
        blocks.selectExpr("*", _LEVELS)
        .join(levels_in_use, "level", "left_semi")
        .selectExpr("*", "shiftright(offset_block, level) AS node")
        .join(segments, _NODE_KEYS)
        .selectExpr(
            *BLOCK_KEYS,
            "value",
            f"greatest(low, {block_start}) AS low",
            f"least(high, {block_start} + {BLOCK_MASK}) AS high",
        )
        .filter("low <= high")
    )
    return summarize(
        overlaps, BLOCK_KEYS, covers="collect_list(struct(low, high, value))"
    )


def add_min_covering_value(
    messages: DataFrame, block_ranges: DataFrame, output_column: str
) -> DataFrame:
    """Add the minimum value among the `split_ranges_by_block` ranges containing each message's offset, or null."""
    min_expr = "array_min(transform(covers, cover -> IF(log_offset BETWEEN cover.low AND cover.high, cover.value, NULL)))"
    return lookup_join(
        with_offset_block(messages), block_ranges, BLOCK_KEYS
    ).selectExpr(*messages.columns, f"{min_expr} AS {output_column}")


def _decompose_ranges(ranges: DataFrame, value: str) -> DataFrame:
    """Per level, return the cells that a range fully covers in its first and last node, as offsets [low, high]."""
    cells = (
        ranges.selectExpr(
            *PARTITION_KEYS, "from_offset", "until_offset", f"{value} AS value", _LEVELS
        )
        .selectExpr(
            "*",
            "-shiftright(-from_offset, level) AS head",
            "shiftright(until_offset, level) - 1 AS tail",
        )
        .filter("head <= tail")
    )
    bounds_expr = f"stack(2, head, least(tail, head | {BLOCK_MASK}), greatest(head, tail & ~{BLOCK_MASK}), tail)"
    segments = cells.selectExpr(
        "*", f"{bounds_expr} AS (first_cell, last_cell)"
    ).selectExpr(
        *PARTITION_KEYS,
        "level",
        "value",
        f"{offset_block_expr('first_cell')} AS node",
        "shiftleft(first_cell, level) AS low",
        "shiftleft(last_cell + 1, level) - 1 AS high",
    )
    return summarize(segments, ["low", "high", *_NODE_KEYS], value="min(value)")
