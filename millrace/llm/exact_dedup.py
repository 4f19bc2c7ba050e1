"""Exact deduplication using only DataFrame operations, with salted aggregation to handle skew.

Duplicates are merged in three stages. Each groups by both digest and full text, so hash collisions are harmless:

1. All rows of an input partition share a salt, so map-side aggregation combines their duplicates before any shuffle.
2. The reduce side merges partitions that share a salt. Group size is bounded by the size of those few partitions.
3. A final aggregation combines the per-salt results: one row per salt, however many duplicates a text has.
"""

from pyspark.sql import DataFrame

from millrace.functions.sql import identifier
from millrace.llm.frames import select_texts
from millrace.operators.grouping import summarize

DIGEST = "sha2(text, 256)"
PARTITIONS_PER_SALT = 8


def exact_copies(
    docs: DataFrame, partitions_per_salt: int = PARTITIONS_PER_SALT
) -> DataFrame:
    """Return doc_id, keep_id (the largest doc_id with the same text), group_size, kept and text_sha256 for every row.

    Texts are compared without normalization, and null is treated as empty. A null doc_id sorts lowest. Duplicate rows
    are counted individually and get the same result. Other columns are ignored.
    """
    salted = _add_digest_and_salt(select_texts(docs), partitions_per_salt)
    groups = summarize(
        salted, ["digest", "salt", "text"], members="collect_list(struct(doc_id))"
    )
    # Only a group's text and size are shuffled to the task that aggregates its digest. Member ids go in a separate row
    # partitioned by salt, so the ids of a hot key never all land in one task.
    split_groups = groups.selectExpr(
        "digest",
        "salt",
        "array_max(members.doc_id) AS winner",
        "stack(2, text, size(members), NULL, NULL, 0, members.doc_id) AS (text, size, members)",
    )
    text_window = (
        "OVER (PARTITION BY digest, IF(text IS NULL, struct(salt, winner), NULL), text)"
    )
    with_group_stats = split_groups.selectExpr(
        "*",
        f"max(winner) {text_window} AS keep_id",
        f"sum(size) {text_window} AS group_size",
    )
    merged_groups = summarize(
        with_group_stats,
        ["digest", "salt", "winner"],
        members="flatten(collect_list(members))",
        keep_id="max(keep_id)",
        group_size="max(group_size)",
    )
    return merged_groups.selectExpr(
        "explode(members) AS doc_id", "keep_id", "group_size", "digest"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
    )


def drop_exact_copies(
    docs: DataFrame, partitions_per_salt: int = PARTITIONS_PER_SALT
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest doc_id and leaving its columns unchanged.

    Null text is treated as empty, and a null doc_id sorts lowest.
    """
    packed_rows = docs.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        "struct(text IS NULL AS no_text, struct(* EXCEPT (text)) AS rest) AS row",
    )
    aggregations = {"doc_id": "max(doc_id)", "row": "max_by(row, struct(doc_id))"}
    max_per_salt = summarize(
        _add_digest_and_salt(packed_rows, partitions_per_salt),
        ["digest", "salt", "text"],
        **aggregations,
    )
    return summarize(max_per_salt, ["digest", "text"], **aggregations).selectExpr(
        *(
            (
                f"IF(row.no_text, NULL, text) AS {name}"
                if name.lower() == "text"
                else f"row.rest.{identifier(name)}"
            )
            for name in docs.columns
        )
    )


def _add_digest_and_salt(df: DataFrame, partitions_per_salt: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{DIGEST} AS digest",
        f"spark_partition_id() DIV {partitions_per_salt} AS salt",
    )
