from collections import defaultdict
from hashlib import sha256

import pytest

from millrace.llm import exact_dedup
from millrace.llm.exact_dedup import drop_exact_copies, exact_copies
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_edge_case_rows,
)
from tests.support import bag

ROWS = with_edge_case_rows(
    ["once", *["hot", "hot ", "Hot", "hot"] * 40, "é", "é", *EDGE_CASE_TEXTS[::-1]]
)
ROWS.append((None, "known only without an id"))


def group_ids_by_text():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("partitions_per_salt", [1, 2, 8])
def test_keep_id_is_max_doc_id_in_duplicate_group(spark, partitions_per_salt):
    assert bag(exact_copies(documents(spark, ROWS), partitions_per_salt)) == bag(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_ids_by_text().items()
        for doc_id in ids
    )


def test_dedup_preserves_all_columns(spark):
    docs = documents(spark, [*ROWS, (10**12, None)])
    expected = {ids[-1]: text for text, ids in group_ids_by_text().items() if text} | {
        10**12: None
    }
    deduped = drop_exact_copies(docs, partitions_per_salt=1)
    assert deduped.columns == docs.columns
    assert bag(deduped) == bag(
        (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected.items()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST", "string(length(text) % 2)")
    docs = documents(spark, ROWS)
    expected = bag([(ids[-1],) for ids in group_ids_by_text().values()])
    assert bag(exact_copies(docs, 1).select("keep_id").distinct()) == expected
    assert bag(drop_exact_copies(docs, 1).select("doc_id")) == expected


@pytest.mark.parametrize("operator", [exact_copies, drop_exact_copies])
def test_plan_aggregates_before_first_shuffle_without_python_udfs(
    spark, sample_data, operator
):
    plan = (
        operator(spark.read.parquet(f"{sample_data}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "partial_" in plan.toString().rpartition("Exchange")[2]
    assert plan.toString().count("FileScan") == 1
    assert not any(
        keyword in plan.toString() for keyword in ("Python", "Pandas", "Arrow")
    )
