"""Tests that each plan with a reference SQL query returns the same result as that query."""

import importlib
import os
import re

import pytest

from millrace.plans.catalog import PLANS
from millrace.runtime import materialize
from tests.event_log import recorded
from tests.support import assert_matches_sql, settings

SQL_STATEMENTS = {
    name: sql
    for name, plan in PLANS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{plan.__module__}_sql"),
            f"{name.upper()}_SQL",
            None,
        )
    )
}


def cannot_scale(node):
    """Check whether a physical plan node is a scalability bottleneck.

    Flags Cartesian and nested loop joins, row-at-a-time Python UDFs, and nodes that move all data to a
    single partition. A single-partition shuffle after a global aggregate or local limit is allowed.
    """
    if "Exchange SinglePartition" in node["simpleString"]:
        (child,) = node["children"]
        while child["nodeName"].startswith("WholeStageCodegen"):
            (child,) = child["children"]
        return not re.match(
            r"\w*Aggregate\(keys?=\[]|LocalLimit", child["simpleString"]
        )
    return re.match(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1$",
        node["simpleString"],
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_is_scalable_and_matches_sql_on_edge_case_data(spark, awkward_data, name):
    with recorded(spark) as execution:
        assert_matches_sql(
            PLANS[name](spark, awkward_data), awkward_data, SQL_STATEMENTS[name]
        )
    assert (
        execution.plans
        and [node["simpleString"] for node in execution.nodes() if cannot_scale(node)]
        == []
    )


def test_scalability_check_inspects_nodes_upstream_of_checkpoint(spark):
    with recorded(spark) as execution:
        materialize(
            spark.range(9).selectExpr("row_number() OVER (ORDER BY id)")
        ).count()
    assert any(map(cannot_scale, execution.nodes()))


@pytest.mark.parametrize(
    "name",
    ["feed_to_target", "window_collect", "window_flatten", "load_coverage_audit"],
)
def test_plan_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(
        PLANS[name](spark, sample_data), sample_data, SQL_STATEMENTS[name]
    )


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize(
    "name",
    [
        "employee_history",
        "loader_outages",
        "offset_rewinds",
        "window_envelope_pages",
        "window_insert_chunks",
    ],
)
def test_plan_matches_sql_with_hot_key_slicing(spark, awkward_data, name):
    assert_matches_sql(
        PLANS[name](spark, awkward_data), awkward_data, SQL_STATEMENTS[name]
    )


def test_window_function_keeps_state_across_arrow_batches(spark, awkward_data):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_matches_sql(
            PLANS["window_apply"](spark, awkward_data),
            awkward_data,
            SQL_STATEMENTS["window_apply"],
        )
