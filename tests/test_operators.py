"""Tests that compare the distributed operators with plain Python reference implementations."""

import random
from functools import partial
from itertools import groupby

import pyarrow as pa
import pytest

from millrace.operators.chunks import number_chunks
from millrace.operators.components import connected_components
from millrace.operators.hot_keys import apply_ordered_by_key
from millrace.operators.intervals import split_ranges_by_block, add_min_covering_value
from millrace.operators.offsets import count_between
from millrace.operators.ordered import (
    OrderSpec,
    number_runs,
    add_running_totals,
    join_totals_as_of,
)
from millrace.operators.ranks import values_at_ranks
from millrace.operators.thresholds import find_first_crossing
from millrace.operators.windows import apply_to_windows, assign_windows
from millrace.schemas import MESSAGE_SCHEMA, POSITION_SCHEMA
from tests.support import START, at, bag, make_df, message, settings, get_size_estimate

SERIES_SCHEMA = "key STRING, point BIGINT, value BIGINT"
SKEWED_KEYS = ["hot", "hot", "hot", "cold", None]
OFFSET_RANGE_SCHEMA = "topic STRING, log_partition INT, from_offset BIGINT, until_offset BIGINT, label INT"


def series(values, count=300):
    rng = random.Random(3)
    points = sorted(rng.sample(range(-500, 500), count))
    return [
        (rng.choice(SKEWED_KEYS), point, rng.choice(values)) for point in points
    ] + [("single", 600, values[-1])]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_totals_accumulate_across_slices(spark, descending, inclusive):
    rows = series([None, -3, 0, 8, 11])
    order = OrderSpec.by_number(["key"], "point", slice_bits=4)
    aggregations = {
        "total": ("sum", "value"),
        "low": ("min", "value"),
        "high": ("max", "value"),
        "prior": ("last", "value"),
    }
    result_df = add_running_totals(
        make_df(spark, rows, SERIES_SCHEMA),
        order.reversed() if descending else order,
        inclusive,
        **aggregations,
    )

    rows, expected = rows[::-1] if descending else rows, []
    for index, row in enumerate(rows):
        frame_values = [
            other[2] for other in rows[: index + inclusive] if other[0] == row[0]
        ]
        non_null = [value for value in frame_values if value is not None]
        totals = (
            (sum(non_null), min(non_null), max(non_null), non_null[-1])
            if non_null
            else (None,) * 4
        )
        expected.append((*row, *totals))
    assert bag(result_df) == bag(expected)


@pytest.mark.usefixtures("hot_keys")
def test_numbers_runs_across_hot_key_slices(spark):
    rows = series([None, 1, 1, 1])
    result_df = apply_ordered_by_key(
        make_df(spark, rows, SERIES_SCHEMA),
        ["key"],
        ["point"],
        partial(number_runs, value="value"),
    )
    expected = [
        (*row, run_no)
        for key in {row[0] for row in rows}
        for run_no, (_, run) in enumerate(
            groupby((row for row in rows if row[0] == key), lambda row: row[2]), 1
        )
        for row in run
    ]
    assert bag(result_df) == bag(expected)


@pytest.mark.usefixtures("hot_keys")
def test_hot_key_slices_have_bounded_size(spark):
    def count_rows_per_slice(subset_df, order):
        return subset_df.groupBy(*filter(None, ["key", order.slice])).count()

    df = spark.range(4000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS point")
    assert (
        max(
            row["count"]
            for row in apply_ordered_by_key(
                df, ["key"], ["point"], count_rows_per_slice
            ).collect()
        )
        < 400
    )


def test_as_of_join_totals_include_exact_matches(spark):
    facts = series([1, 2, 5]) * 2
    probes = [
        (key, point)
        for key in ("hot", None, "unknown")
        for point in (-999, *range(-20, 20), 0, 0, 999)
    ]
    order = OrderSpec.by_number(["key"], "point", slice_bits=4)
    result_df = join_totals_as_of(
        make_df(spark, probes, "key STRING, moment BIGINT"),
        "moment",
        make_df(spark, facts, SERIES_SCHEMA),
        order,
        total=("sum", "value"),
    )
    expected = [
        (key, end, sum(v for k, p, v in facts if k == key and p <= end) or None)
        for key, end in probes
    ]
    assert bag(result_df) == bag(expected)


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("limit", [10, 45, 2000])
def test_chunks_do_not_depend_on_slices_or_arrow_batches(spark, limit):
    rows = series([0, 1, 4, 5, 10, 11, 50])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = bag(
            apply_ordered_by_key(
                make_df(spark, rows, SERIES_SCHEMA),
                ["key"],
                ["point"],
                partial(number_chunks, size="value", limit=limit),
            )
        )
    chunk_sizes_by_key, expected = {}, []
    for key, point, size in rows:
        chunk_sizes = chunk_sizes_by_key.setdefault(key, [])
        if chunk_sizes and chunk_sizes[-1] + size <= limit:
            chunk_sizes[-1] += size
        else:
            chunk_sizes.append(size)
        expected.append((key, point, size, len(chunk_sizes) - 1))
    assert actual == bag(expected)


@pytest.mark.usefixtures("hot_keys")
def test_threshold_is_crossed_in_same_slice_later_slice_or_never(spark):
    rows = series(range(200))
    thresholds_df = make_df(spark, rows, SERIES_SCHEMA).selectExpr(
        "*", "IF(point % 2 = 0, value + 3, NULL) AS goal"
    )
    result_df = apply_ordered_by_key(
        thresholds_df,
        ["key"],
        ["point"],
        lambda subset_df, order: find_first_crossing(subset_df, order, "value", "goal"),
    )
    expected = [
        (
            key,
            point,
            value,
            value + 3,
            next(
                (p for k, p, v in rows if k == key and p > point and v >= value + 3),
                None,
            ),
        )
        for key, point, value in rows
        if point % 2 == 0
    ]
    assert bag(result_df) == bag(expected)


@pytest.fixture(scope="module")
def offsets_and_ranges():
    rng = random.Random(5)
    boundary_offsets = [
        2**power + delta
        for power in (2, 6, 7, 12, 18, 33, 60, 62)
        for delta in range(-3, 4)
    ]
    offsets = sorted({*boundary_offsets, *rng.sample(range(9000), 300)})
    bounds = [(rng.choice(offsets), rng.choice(offsets)) for _ in range(60)]
    bounds += [tuple(sorted(rng.sample(boundary_offsets, 2))) for _ in range(20)] + [
        (start, start + 9) for start in offsets[::9]
    ]
    bounds_by_length = sorted(bounds, key=lambda bound: bound[1] - bound[0])
    return offsets, [
        ("t", 0, *bound, label) for label, bound in enumerate(bounds_by_length)
    ]


def test_assigns_min_covering_range_label_to_each_message(spark, offsets_and_ranges):
    offsets, ranges = offsets_and_ranges
    messages_df = make_df(
        spark,
        [("t", partition, offset) for offset in offsets for partition in (0, 1)],
        POSITION_SCHEMA,
    )
    result_df = add_min_covering_value(
        messages_df,
        split_ranges_by_block(
            messages_df, make_df(spark, ranges, OFFSET_RANGE_SCHEMA), "label"
        ),
        "least",
    )
    expected = [
        (
            "t",
            0,
            offset,
            min(
                (label for *_, low, high, label in ranges if low <= offset < high),
                default=None,
            ),
        )
        for offset in offsets
    ]
    assert bag(result_df) == bag(
        expected + [("t", 1, offset, None) for offset in offsets]
    )


def test_counts_distinct_messages_per_offset_range(spark, offsets_and_ranges):
    offsets, ranges = offsets_and_ranges
    messages_df = make_df(
        spark, [("t", 0, offset) for offset in offsets * 2], POSITION_SCHEMA
    )
    result_df = count_between(
        make_df(spark, ranges, OFFSET_RANGE_SCHEMA),
        "from_offset",
        "until_offset",
        messages_df,
        "inside",
    )
    assert bag(result_df) == bag(
        [(*row, sum(row[2] <= offset < row[3] for offset in offsets)) for row in ranges]
    )


def test_ranks_are_exact(spark):
    rows = series([None, *range(-40, 40)])
    result_df = values_at_ranks(
        make_df(spark, rows, SERIES_SCHEMA),
        ["key"],
        "value",
        3,
        low="1",
        middle="(n + 1) DIV 2",
        high="n",
    )
    sorted_values_by_key = {
        key: sorted(v for k, _, v in rows if k == key and v is not None)
        for key, _, _ in rows
    }
    assert bag(result_df) == bag(
        [
            (key, v[0], v[(len(v) - 1) // 2], v[-1])
            for key, v in sorted_values_by_key.items()
        ]
    )


def test_finds_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(1).sample(range(1000), 300)
    components = [chain, list(range(2000, 3000)), [-1, -2], [5000, 5001]]
    edges = [
        *zip(chain, chain[1:]),
        *((2000, node) for node in components[1]),
        (-1, -2),
        (-2, -1),
        (5000, 5001),
        (-9, -9),
    ]
    labels_df = connected_components(make_df(spark, edges, "a BIGINT, b BIGINT"))
    actual = labels_df.groupBy("component").agg({"node": "collect_list"}).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, components)
    )


def test_connected_components_size_estimate_does_not_grow_with_iterations(spark):
    pair_df, chain_df = (
        spark.range(length).selectExpr("id AS a", "id + 1 AS b") for length in (1, 30)
    )
    assert get_size_estimate(connected_components(chain_df)) == get_size_estimate(
        connected_components(pair_df)
    )


def test_window_assignment_is_start_inclusive_and_handles_pre_epoch_times(spark):
    epoch = -START.timestamp()
    window_start_by_time = {
        0: 0,
        4.999999: 0,
        5: 5,
        -0.000001: -5,
        epoch - 1: epoch - 5,
    }
    result_df = assign_windows(
        make_df(
            spark, [(at(time),) for time in window_start_by_time], "log_time TIMESTAMP"
        )
    )
    assert bag(result_df) == bag(
        [(at(time), at(start)) for time, start in window_start_by_time.items()]
    )


def test_window_function_receives_full_windows_in_log_order_and_may_return_no_rows(
    spark,
):
    def collect_offsets_if_multiple(window_batches):
        offsets = pa.Table.from_batches(window_batches)["log_offset"].to_pylist()
        if len(offsets) > 1:
            yield pa.record_batch({"offsets": [offsets]})

    rows = [
        message(1, {}, 1, 3),
        message(2, {}, 0, 59),
        message(3, {}, 0, 3),
        message(4, {}, 0, 60),
    ]
    result_df = apply_to_windows(
        make_df(spark, rows, MESSAGE_SCHEMA),
        collect_offsets_if_multiple,
        "offsets ARRAY<BIGINT>",
        seconds=60,
    )
    assert bag(result_df) == bag([([3, 1, 2],)])


def test_window_function_receives_large_window_in_one_call_as_bounded_batches(spark):
    def summarize_batches(window_batches):
        batch_offsets = [batch["log_offset"].to_pylist() for batch in window_batches]
        yield pa.record_batch(
            {
                "offsets": [sum(batch_offsets, [])],
                "largest_batch": [max(map(len, batch_offsets))],
            }
        )

    messages_df = make_df(
        spark,
        [
            message(offset, {})
            for offset in random.Random(1).sample(range(25_000), 25_000)
        ],
        MESSAGE_SCHEMA,
    )
    ((offsets, max_batch_size),) = apply_to_windows(
        messages_df, summarize_batches, "offsets ARRAY<BIGINT>, largest_batch INT"
    ).collect()
    assert offsets == list(range(25_000)) and max_batch_size <= 10_000
