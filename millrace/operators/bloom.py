"""Pre-filter a large table, without shuffling it, against a key set that is too large to broadcast.

The keys are stored in a split-block Bloom filter (Putze, Sanders and Singler, 2007): a table with eight 64-bit words per
row, where a key sets one bit per word. It is built with a `bit_or` per block and probed with a broadcast join on the block.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.operators.grouping import summarize

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32
_BLOCK_SATURATION_KEYS = 160
_MAX_BLOCKS = 500_000
"""Caps the broadcast filter's bit array at 32 MB."""


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on an integer or timestamp key, without shuffling it.

    There are no false negatives. The false positive rate is about 0.1% for up to 16 million keys and 14% for 50 million.
    At 80 million keys or more the filter is not worth its cost, so all rows are returned as possible matches.
    """
    if key_count >= _MAX_BLOCKS * _BLOCK_SATURATION_KEYS:
        return df, df.limit(0)
    num_blocks = min(ceil(key_count / _KEYS_PER_BLOCK) or 1, _MAX_BLOCKS)
    block, bits = _get_bit_positions(key_col, num_blocks)
    words = summarize(
        keys,
        [f"{block} AS block"],
        **{word: f"bit_or({bit})" for word, bit in bits.items()},
    )
    block, bits = _get_bit_positions(f"asked.{key_col}", num_blocks)
    all_bits_set = " AND ".join(
        f"bloom.{word} & {bit} != 0" for word, bit in bits.items()
    )
    might_contain = expr(
        f"asked.{key_col} IS NOT NULL AND {block} = bloom.block AND {all_bits_set}"
    )
    probe_df = df.alias("asked")
    bloom_df = broadcast(words).alias("bloom")
    return probe_df.join(bloom_df, might_contain, "left_semi"), probe_df.join(
        bloom_df, might_contain, "left_anti"
    )


def _get_bit_positions(key_col: str, num_blocks: int) -> tuple[str, dict[str, str]]:
    """Return SQL expressions for a key's block index and its bit mask in each word of that block."""
    positions = (
        f"int(shiftright(xxhash64(bigint({key_col}), 1), {6 * i}) & 63)"
        for i in range(len(_WORD_COLUMNS))
    )
    bits = {
        word: f"shiftleft(1L, {position})"
        for word, position in zip(_WORD_COLUMNS, positions)
    }
    return f"pmod(xxhash64(bigint({key_col})), {num_blocks})", bits
