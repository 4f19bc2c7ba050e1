"""Sets of log positions as bitmaps: one row per block of 64 offsets.

Duplicate deliveries set the same bit, and each task pre-aggregates its rows before the shuffle. Exact counts of
distinct messages therefore shuffle up to 64 times fewer rows than `distinct` does.
"""

from math import ceil

from pyspark.sql import DataFrame, Row

from millrace.operators.grouping import summarize
from millrace.operators.ordered import OrderSpec, join_totals_as_of
from millrace.schemas import PARTITION_KEYS

BLOCK_BITS = 6
BLOCK_MASK = (1 << BLOCK_BITS) - 1
BLOCK_KEYS = (*PARTITION_KEYS, "offset_block")
MAX_OFFSET = 2**63 - 1

_MAX_FILTER_TERMS = 32


def offset_block_expr(offset: str) -> str:
    """Return SQL for the block that contains an offset."""
    return f"shiftright({offset}, {BLOCK_BITS})"


def offset_bit_expr(offset: str) -> str:
    """Return SQL for an offset's bitmask within its block."""
    return f"shiftleft(1L, CAST({offset} & {BLOCK_MASK} AS INT))"


def with_offset_block(messages: DataFrame) -> DataFrame:
    """Add each message's offset_block."""
    return messages.selectExpr(
        "*", f"{offset_block_expr('log_offset')} AS offset_block"
    )


def bitmaps(messages: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Aggregate message offsets into bitmaps (offset_block, offset_bits), per partition and any additional keys."""
    return summarize(
        with_offset_block(messages),
        [*BLOCK_KEYS, *keys],
        offset_bits=f"bit_or({offset_bit_expr('log_offset')})",
        **aggregates,
    )


def count_between(
    ranges: DataFrame, start: str, end: str, messages: DataFrame, output_column: str
) -> DataFrame:
    """Add to each range the count of its partition's messages in [start, end). The ranges must be distinct.

    The count is a difference of two ranks, so the cost does not depend on range length or overlap.
    """
    bounds = ranges.selectExpr(
        "*", f"stack(2, {start}, -1, greatest({start}, {end}), 1) AS (edge, edge_sign)"
    )
    ranked = join_totals_as_of(
        bounds,
        offset_block_expr("edge"),
        bitmaps(messages),
        OrderSpec.by_number(PARTITION_KEYS, "offset_block"),
        through_block=("sum", "bit_count(offset_bits)"),
        last_block=("max", "offset_block"),
        last_bits=("last", "offset_bits"),
    )
    count_from_bound = f"IF(last_block = {offset_block_expr('edge')}, bit_count(last_bits >>> CAST(edge & {BLOCK_MASK} AS INT)), 0)"
    return summarize(
        ranked,
        ranges.columns,
        **{
            output_column: f"sum(edge_sign * (coalesce(through_block, 0) - {count_from_bound}))"
        },
    )


def extents(messages: DataFrame) -> DataFrame:
    """Return each partition's first_offset and its exclusive end_offset (last offset + 1)."""
    return summarize(
        messages,
        PARTITION_KEYS,
        first_offset="min(log_offset)",
        end_offset="max(log_offset) + 1",
    )


def build_range_predicate(spans: list[Row], column: str) -> str:
    """Build a pushdown predicate on `column` that covers every span (log_partition, low, high).

    This lets file statistics or an index skip historical data. Adjacent partitions share a term when needed to keep
    the predicate short, so it may also match rows outside the spans.
    """
    spans, group_size = sorted(spans), max(1, ceil(len(spans) / _MAX_FILTER_TERMS))
    terms = [
        f"(log_partition BETWEEN {group[0].log_partition} AND {group[-1].log_partition} AND "
        f"{column} BETWEEN {min(span.low for span in group)}L AND {max(span.high for span in group)}L)"
        for group in (
            spans[start : start + group_size]
            for start in range(0, len(spans), group_size)
        )
    ]
    return " OR ".join(terms) or "false"
