"""Bitmap-encoded sets of doc_ids, for filtering documents map-side without shuffling their text.

Each row covers 64 consecutive ids, so a dense set can be 64 times as large before it exceeds the broadcast threshold.
Sparse ids, such as hashes, take one row each. Larger sets fall back to a shuffle join, with the documents prefiltered
by a Bloom filter of the set's ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.operators.bloom import split_by_bloom_filter
from millrace.operators.grouping import summarize
from millrace.operators.joins import fits_broadcast
from millrace.runtime import materialize_compact


def build_id_bitmaps(df: DataFrame, **subsets: str) -> DataFrame:
    """Encode doc_ids as `id_block` and an `ids` bitmap, plus one bitmap for each named SQL condition.

    An id is in a subset if any of its rows meets the condition. Null ids are excluded.
    """
    bit_mask = "shiftleft(1L, int(doc_id & 63))"
    bitmap_exprs = {
        name: f"bit_or(IF({condition}, {bit_mask}, 0L))"
        for name, condition in {"ids": "true", **subsets}.items()
    }
    return materialize_compact(
        summarize(
            df.filter("doc_id IS NOT NULL"),
            ["bigint(doc_id) >> 6 AS id_block"],
            **bitmap_exprs,
        )
    )


def bitmap_contains(bitmap_column: str) -> str:
    """Return a SQL predicate testing whether the named bitmap contains the doc_id. Use after `join_id_bitmaps`."""
    return f"getbit(bitmaps.{bitmap_column}, int(docs.doc_id & 63)) = 1"


def join_id_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each document to the `build_id_bitmaps` row that contains its id. Document columns may have any names.

    `how` is inner, left_semi or left_anti.
    """
    if fits_broadcast(bitmaps.count()):
        return _join_bitmaps(docs, broadcast(bitmaps), how)
    (id_count,) = bitmaps.selectExpr("sum(bit_count(ids))").first()
    set_bits = bitmaps.selectExpr(
        "id_block", "ids", "explode(sequence(0, 63)) AS place"
    ).filter("getbit(ids, place) = 1")
    ids = set_bits.selectExpr("shiftleft(id_block, 6) | place AS doc_id")
    candidate_docs, unmatched_docs = split_by_bloom_filter(
        docs, ids, "doc_id", id_count
    )
    joined = _join_bitmaps(candidate_docs, bitmaps, how)
    return joined.union(unmatched_docs) if how == "left_anti" else joined


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    join_condition = expr(
        f"bigint(docs.doc_id) >> 6 = bitmaps.id_block AND {bitmap_contains('ids')}"
    )
    return docs.alias("docs").join(bitmaps.alias("bitmaps"), join_condition, how)
