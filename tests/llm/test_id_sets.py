import pytest

from millrace.llm.id_sets import build_id_bitmaps, bitmap_contains, join_id_bitmaps
from millrace.operators import joins
from millrace.operators.joins import BROADCAST_ROWS
from tests.event_log import recorded
from tests.support import bag, make_df, settings

IDS = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 63, 64, 2**40, 2**63 - 1, None]
MARKED_SCHEMA = "doc_id BIGINT, marked BOOLEAN"


@pytest.fixture(params=[BROADCAST_ROWS, 0], ids=["broadcast", "screened"])
def either_plan(request, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", request.param)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "chosen", [[], IDS[::2], IDS[1::2]], ids=["none", "even places", "odd places"]
)
def test_semi_and_anti_joins_filter_by_id_despite_column_name_conflicts(spark, chosen):
    docs = make_df(
        spark,
        [(doc_id, -1, 0) for doc_id in IDS],
        "doc_id BIGINT, ids BIGINT, id_block BIGINT",
    )
    bitmaps = build_id_bitmaps(
        make_df(spark, [(doc_id, None) for doc_id in chosen], MARKED_SCHEMA)
    )
    members = set(chosen) - {None}
    assert bag(join_id_bitmaps(docs, bitmaps, "left_semi")) == bag(
        [(n, -1, 0) for n in IDS if n in members]
    )
    assert bag(join_id_bitmaps(docs, bitmaps, "left_anti")) == bag(
        [(n, -1, 0) for n in IDS if n not in members]
    )


@pytest.mark.usefixtures("either_plan")
def test_subset_contains_id_if_any_row_matches(spark):
    bitmaps = build_id_bitmaps(
        make_df(spark, [(1, True), (1, False), (2, False), (3, None)], MARKED_SCHEMA),
        marked="marked",
    )
    joined = join_id_bitmaps(spark.range(5).selectExpr("int(id) AS doc_id"), bitmaps)
    assert bag(joined.selectExpr("doc_id", bitmap_contains("marked"))) == bag(
        [(1, True), (2, False), (3, False)]
    )


def test_dense_ids_above_broadcast_limit_avoid_document_shuffle(spark):
    docs = spark.range(6 * BROADCAST_ROWS).toDF("doc_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched = join_id_bitmaps(
            docs, build_id_bitmaps(docs.filter("doc_id % 3 = 0")), "left_semi"
        )
        assert (
            "hashpartitioning"
            not in matched._jdf.queryExecution().executedPlan().toString()
        )
        assert matched.count() == 2 * BROADCAST_ROWS


@pytest.mark.parametrize(
    "how, row_count", [("inner", 1000), ("left_semi", 1000), ("left_anti", 99_000)]
)
def test_sparse_ids_above_broadcast_limit_shuffle_few_unmatched_rows(
    spark, monkeypatch, how, row_count
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    docs = spark.range(100_000).selectExpr("id", "xxhash64(id) AS doc_id")
    bitmaps = build_id_bitmaps(docs.filter("id % 100 = 0"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), recorded(
        spark
    ) as metrics:
        assert join_id_bitmaps(docs, bitmaps, how).count() == row_count
    assert metrics.shuffled_rows < 3000
