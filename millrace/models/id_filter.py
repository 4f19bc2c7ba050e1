"""A Bloom filter of ids, stored as a table so that it never has to fit on one machine.

It is a blocked filter (Putze, Sanders and Singler, 2007): all bits of an id fall in one 64-bit word. It is built with a
`bit_or` per word and probed with a join on the word index. With four ids per word, it uses about two bytes per id and
has a false positive rate of about 0.5%.
"""

from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join
from millrace.runtime import materialize

_IDS_PER_WORD = 4
_BITS_PER_ID = 6
_MIN_WORDS = 64
_MIN_WORDS_PER_FILE = 20_000


def save_bloom_filter(df: DataFrame, path: str) -> None:
    """Build a Bloom filter from the non-null ids and write it to a new directory."""
    ids = materialize(df.select("id").dropna().distinct())
    word_count = max(_MIN_WORDS, ids.count() // _IDS_PER_WORD)
    words = summarize(
        _add_bit_positions(ids, word_count), ["word_no"], word="bit_or(id_bits)"
    )
    words = words.coalesce(max(1, word_count // _MIN_WORDS_PER_FILE))
    # Sorted word indices compress to a few bits each with Parquet v2 delta encoding.
    sorted_words = words.sortWithinPartitions("word_no").selectExpr(
        "*", f"{word_count}L AS word_count"
    )
    sorted_words.write.option("parquet.writer.version", "v2").option(
        "parquet.enable.dictionary", "false"
    ).parquet(path)


def probe_bloom_filter(df: DataFrame, path: str) -> DataFrame:
    """Return each distinct id with maybe_loaded, which is false only if the id is definitely not in the source table."""
    words = df.sparkSession.read.schema(
        "word_no BIGINT, word BIGINT, word_count BIGINT"
    ).parquet(path)
    (word_count,) = words.select("word_count").first() or (_MIN_WORDS,)
    probes = lookup_join(
        _add_bit_positions(df.select("id").distinct(), word_count), words, ["word_no"]
    )
    return probes.selectExpr(
        "id", "coalesce(word & id_bits = id_bits, false) AS maybe_loaded"
    )


def _add_bit_positions(ids: DataFrame, word_count: int) -> DataFrame:
    bits = (
        f"shiftleft(1L, CAST(shiftright(xxhash64(id, 1), {6 * n}) & 63 AS INT))"
        for n in range(_BITS_PER_ID)
    )
    return ids.selectExpr(
        "id",
        f"pmod(xxhash64(id), {word_count}L) AS word_no",
        f"{' | '.join(bits)} AS id_bits",
    )
