"""Deduplication across batches, using processed log positions tracked in the store itself.

Positions are committed atomically with their output rows, so any redelivery is detected, whether it comes from the log,
a replay after a crash or a restart without a checkpoint. Unlike the state of a streaming `dropDuplicates`, this
needs no watermark, outlives the checkpoint, takes one bit per offset and occupies no executor memory.
"""

from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.messages import deduplicate_messages
from millrace.operators.offsets import (
    BLOCK_KEYS,
    offset_bit_expr,
    bitmaps,
    with_offset_block,
    build_range_predicate,
)
from millrace.runtime import materialize
from millrace.sinks.store import Store, Table

SEEN_OFFSETS = Table(
    "seen",
    "topic STRING, log_partition INT, offset_block BIGINT, offset_bits BIGINT",
    merge=lambda df: summarize(df, BLOCK_KEYS, offset_bits="bit_or(offset_bits)"),
    index="offset_block",
)


def filter_unseen_messages(df: DataFrame, store: Store) -> DataFrame:
    """Return one row per message that the store has not ingested yet. The input is scanned more than once.

    Duplicates are detected with offset bitmaps, which are partially aggregated before the shuffle. Payloads are shuffled
    only for messages that occur twice, or that share a block with one that occurs three or more times. A batch
    with no duplicates, as a broker delivers it, is returned unchanged.
    """
    blocks = materialize(bitmaps(df, repeated_bits=_build_duplicate_bitmap_expr()))
    # Collects one row per partition number, comparable to the metadata a broker source keeps for each batch.
    block_ranges = summarize(
        blocks, ["log_partition"], low="min(offset_block)", high="max(offset_block)"
    ).collect()
    stored_blocks = (
        store.read(SEEN_OFFSETS)
        .filter(build_range_predicate(block_ranges, "offset_block"))
        .withColumnRenamed("offset_bits", "stored_bits")
    )
    joined_blocks = lookup_join(blocks, stored_blocks, BLOCK_KEYS).selectExpr(
        *BLOCK_KEYS,
        "repeated_bits",
        "offset_bits & coalesce(stored_bits, 0) AS seen_bits",
    )
    flagged_blocks = materialize(
        joined_blocks.filter("repeated_bits != 0 OR seen_bits != 0")
    )
    flagged_count, has_duplicates = flagged_blocks.selectExpr(
        "count(*)", "bool_or(repeated_bits & ~seen_bits != 0)"
    ).first()
    if not flagged_count:
        return df
    is_seen, maybe_duplicate = (
        f"coalesce({prefix}_bits, 0) & {offset_bit_expr('log_offset')} != 0"
        for prefix in ("seen", "repeated")
    )
    unseen_df = lookup_join(
        with_offset_block(df),
        broadcast_if_small(flagged_blocks, flagged_count),
        BLOCK_KEYS,
    ).filter(f"NOT {is_seen}")
    unique_df = unseen_df.filter(f"NOT {maybe_duplicate}").select(*df.columns)
    return (
        unique_df.union(
            deduplicate_messages(unseen_df.filter(maybe_duplicate).select(*df.columns))
        )
        if has_duplicates
        else unique_df
    )


def _build_duplicate_bitmap_expr() -> str:
    """Build a SQL aggregate for the bitmap of a block's potentially duplicated offsets.

    Offsets with an even row count cancel out of the XOR. If one extra row for each of them accounts for the block's row
    count, they are exactly the duplicates. Otherwise an unknown offset has three or more rows, so all are flagged.
    """
    bit = offset_bit_expr("log_offset")
    present_bits = f"bit_or({bit})"
    even_count_bits = f"bit_or({bit}) ^ bit_xor({bit})"
    return f"IF(count(*) = bit_count({present_bits}) + bit_count({even_count_bits}), {even_count_bits}, {present_bits})"
