"""Tests for the shared store contract and the behaviour specific to each implementation."""

import copy
from dataclasses import replace
from functools import partial

import pytest
from millrace.operators.grouping import add_up
from millrace.sinks.store import MAIN_TABLE, Table
from tests.support import bag, make_df

AMOUNT_SCHEMA = "id BIGINT, amount BIGINT"
ROWS = Table(MAIN_TABLE, AMOUNT_SCHEMA)
SIDE_TABLE = Table("side", AMOUNT_SCHEMA)
SUMS_TABLE = Table(
    "sums", AMOUNT_SCHEMA, merge=partial(add_up, keys=["id"]), merge_key="id"
)

# The credentials in this file are dummy test values.
EDGE_CASE_RECORDS = [
    (2**40, "x" * 40_000, "pw ", 1, None, "技术部😀"),
    (None, "", None, None, -1, "a\x00\n"),
    (None,) * 6,
] * 2


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, AMOUNT_SCHEMA)


def execute(store, sql):
    with store.database.transaction(store.spark) as transaction:
        transaction.execute(sql)


def test_incremental_compaction_limits_merged_table_folder_count(
    folder_store, pairs, monkeypatch
):
    monkeypatch.setattr("millrace.sinks.folder._FOLD_EVERY", 2)
    for commit_count in range(1, 10):
        folder_store.commit({SUMS_TABLE: pairs((0, 1), (commit_count, 1))})
        assert len(folder_store.folders(SUMS_TABLE)) == commit_count.bit_count()
        assert (
            len(folder_store.superseded(SUMS_TABLE))
            == commit_count - commit_count.bit_count()
        )
    folder_store.refresh()
    assert bag(folder_store.read(SUMS_TABLE)) == bag(
        [(0, 9), *((record_id, 1) for record_id in range(1, 10))]
    )


def test_compaction_preserves_rows(folder_store, pairs):
    for _ in range(2):
        folder_store.commit({ROWS: pairs((1, 1))})
    folder_store.compact(ROWS)
    assert (len(folder_store.folders(ROWS)), len(folder_store.superseded(ROWS))) == (
        1,
        2,
    )
    assert bag(folder_store.read(ROWS)) == bag([(1, 1), (1, 1)])
