"""Tests that compare sketches with exact results and evaluate models on held-out rows against simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import mean, median

import pytest

from millrace.models import anomalies, id_filter, salary
from millrace.models.sketches import find_frequent_keys
from millrace.operators.codec import encode
from millrace.plans import estimates
from millrace.plans.common_sql import EMPLOYEES_CTE, MESSAGES_CTE
from millrace.plans.windows_sql import WINDOW_COUNTS_SQL
from millrace.schemas import MESSAGE_SCHEMA
from millrace.sources.generator import generate_employees
from tests.support import bag, make_df, message, run_sql


@pytest.fixture(params=["awkward_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_and_record_counts_are_exact(spark, data):
    sql = f"""WITH {EMPLOYEES_CTE}
        SELECT grain, date_trunc(grain, log_time), count(*), count(DISTINCT id)
        FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM records) WHERE id IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in bag(run_sql(data, sql))}
    approx_counts = {
        row[:3]: row[3] for row in bag(estimates.approx_distinct_employees(spark, data))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[period] - count) <= 0.05 * count + 2
        for period, count in exact_counts.items()
    )


def test_size_percentiles_are_within_rank_error_bound(spark, data):
    sql = f"WITH {MESSAGES_CTE} SELECT topic, list(size) FROM messages WHERE size IS NOT NULL GROUP BY ALL"
    sizes_by_topic = dict(list(bag(run_sql(data, sql))))
    rows = estimates.approx_message_sizes(spark, data).collect()
    assert len(rows) == 5 * len(sizes_by_topic)
    for topic, per_mille, count, max_size, size in rows:
        sizes = sizes_by_topic[topic]
        assert (count, max_size) == (len(sizes), max(sizes)) and size in sizes
        assert (
            sum(other < size for other in sizes) <= (per_mille + 0.5) / 1000 * count + 1
        )
        assert (
            sum(other <= size for other in sizes)
            >= (per_mille - 0.5) / 1000 * count - 1
        )


def assert_reports_frequent_keys(rows, exact_counts):
    topic_totals = Counter()
    for (topic, _), count in exact_counts.items():
        topic_totals[topic] += count
    reported = {(row.topic, row.msg_key): row for row in rows}
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * topic_totals[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row.keyed_rows == topic_totals[row.topic]
        assert (
            exact_counts[key]
            >= 0.005 * row.keyed_rows
            >= abs(row.estimated_rows - exact_counts[key])
        )


def test_finds_frequent_keys_in_message_log(spark, data):
    exact_counts = bag(
        run_sql(
            data, "SELECT topic, msg_key FROM message_log WHERE msg_key IS NOT NULL"
        )
    )
    assert_reports_frequent_keys(
        estimates.approx_hot_keys(spark, data).collect(), exact_counts
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 64 = 1 THEN 'just over' WHEN id % 140 = 2 THEN 'just under'
                  ELSE hex(id) END"""
    df = spark.range(200_000).selectExpr(
        "'t' AS topic", f"CAST({key_expr} AS BINARY) AS msg_key"
    )
    assert_reports_frequent_keys(find_frequent_keys(df).collect(), bag(df))


@pytest.mark.parametrize("count", [0, 300, 100_000])
def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path, count):
    path = tmp_path / "filter"
    id_filter.save_bloom_filter(
        spark.range(3 * count).selectExpr("id DIV 3 * 7 AS id"), str(path)
    )
    assert sum(file.stat().st_size for file in path.iterdir()) <= 4 * count + 4096
    probe_df = spark.range(count + 20_000).selectExpr("id * 7 AS id")
    confusion_matrix = bag(
        id_filter.probe_bloom_filter(probe_df, str(path)).selectExpr(
            f"id < {7 * count} AS present", "maybe_loaded"
        )
    )
    assert confusion_matrix[True, True] == count
    assert confusion_matrix[False, True] <= 0.01 * 20_000


def test_bloom_filter_flags_loaded_feed_ids_with_few_false_positives(spark, data):
    sql = "SELECT DISTINCT id, EXISTS (FROM employee_target t WHERE t.id = f.id) FROM employee_feed f"
    is_loaded = dict(list(bag(run_sql(data, sql))))
    maybe_loaded = dict(estimates.approx_loaded_filter(spark, data).collect())
    false_positive_flags = [
        maybe_loaded[employee_id]
        for employee_id in is_loaded
        if not is_loaded[employee_id]
    ]
    assert maybe_loaded.keys() == is_loaded.keys() and all(
        maybe_loaded[employee_id] for employee_id in is_loaded if is_loaded[employee_id]
    )
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_forecast_beats_naive_baseline_on_held_out_windows(spark, data):
    counts = {
        start: count
        for start, _, count in sorted(bag(run_sql(data, WINDOW_COUNTS_SQL)))
    }
    window_starts = list(counts)[:-1]
    rows = sorted(bag(estimates.volume_forecast(spark, data)))
    assert [row[:4] for row in rows] == [
        (
            start,
            counts[start],
            counts.get(start + timedelta(seconds=5), 0),
            index >= 7 * len(window_starts) // 10,
        )
        for index, start in enumerate(window_starts)
    ]
    assert all(0 <= row[4] < math.inf for row in rows)
    if len(held_out := [row for row in rows if row[3]]) >= 100:
        assert mean(abs(row[4] - row[2]) for row in held_out) < mean(
            abs(row[1] - row[2]) for row in held_out
        )


def test_forecast_beats_median_baseline_on_large_log(spark, sample_data):
    rows = estimates.volume_forecast(
        spark, str(Path(sample_data).with_name("sf0.1"))
    ).collect()
    held_out = [row for row in rows if row.is_test]
    baseline = median(row.next_count for row in rows if not row.is_test)
    mae = mean(abs(row.predicted_count - row.next_count) for row in held_out)
    assert len(held_out) >= 1000 and mae <= 0.8 * mean(
        abs(baseline - row.next_count) for row in held_out
    )


def test_salary_imputation_beats_median_baseline_on_held_out_rows(spark, data):
    rows = estimates.salary_imputation(spark, data).collect()
    assert bag([row[:4] for row in rows]) == bag(
        run_sql(data, "SELECT id, age, department, salary FROM employee_feed")
    )
    splits, predictions = defaultdict(list), {}
    for row in rows:
        splits[row.data_split].append(row)
        assert 100 <= row.predicted_salary <= 30_000
        assert (
            predictions.setdefault((row.age, row.department), row.predicted_salary)
            == row.predicted_salary
        )
        assert row.filled_salary == (
            int(row.predicted_salary / 100 + 0.5) * 100
            if row.salary is None
            else row.salary
        )
    assert all(row.id % 5 == 0 for row in splits["test"]) and all(
        row.id % 5 for row in splits["train"]
    )
    assert not any(100 <= (row.salary or 0) <= 30_000 for row in splits["unlabelled"])
    if len(held_out := splits["test"]) >= 100:
        baseline = median(row.salary for row in splits["train"])
        mae = mean(abs(row.predicted_salary - row.salary) for row in held_out)
        assert mae < 0.5 * mean(abs(baseline - row.salary) for row in held_out)


@pytest.mark.parametrize(
    "training, expected", [([], 15_050), ([(30, "a", 1000), (30, None, 3000)], 2000)]
)
def test_imputes_salary_for_unseen_department(spark, training, expected):
    schema = "age INT, department STRING, salary INT"
    model = salary.fit(make_df(spark, training, schema))
    assert (
        salary.impute(make_df(spark, [(30, "new", None)], schema), model)
        .first()
        .predicted_salary
        == expected
    )


def test_malformed_messages_score_higher_than_unseen_valid_messages(spark):
    valid_payloads = [
        row.msg_value
        for row in encode(
            generate_employees(spark, 3000).filter("id >= 1024")
        ).collect()
    ]
    # Synthetic faults: truncated JSON, a renamed field, a salary in cents, padding, and a null value.
    sample = valid_payloads[0]
    malformed_payloads = [
        sample[:-9],
        sample.replace(b'"age"', b'"Age"'),
        sample[:-1] + b"00000}",
        sample + b" " * 5000,
        None,
    ]

    def build_features(payloads):
        return anomalies.extract_features(
            make_df(
                spark,
                [
                    message(*offset_and_payload)
                    for offset_and_payload in enumerate(payloads)
                ],
                MESSAGE_SCHEMA,
            )
        )

    model = anomalies.fit(build_features(valid_payloads[::2] + malformed_payloads[:1]))
    scores = (
        anomalies.score(
            build_features(malformed_payloads + valid_payloads[1::2]), model
        )
        .orderBy("log_offset")
        .collect()
    )
    assert min(row.anomaly_score for row in scores[:5]) > max(
        row.anomaly_score for row in scores[5:]
    )
    assert [row.most_unusual for row in scores[2:4]] == ["value of salary", "size"]


def test_extracts_feature_for_each_field_of_deeply_nested_message(spark):
    payloads = [
        b'{"id":7,"deep":' + b"[" * 1100 + b"]" * 1100 + b',"name":null}',
        b"[" * 3000,
    ]
    features_df = anomalies.extract_features(
        make_df(
            spark,
            [
                message(*offset_and_payload)
                for offset_and_payload in enumerate(payloads)
            ],
            MESSAGE_SCHEMA,
        )
    )
    value_features_df = (
        features_df.selectExpr("inline(traits)")
        .filter("aspect = 'value'")
        .select("member", "bucket")
    )
    assert bag(value_features_df) == bag(
        [("id", "number below 4^2"), ("deep", "length below 2^12"), ("name", "null")]
    )


def test_invalid_messages_rank_high_by_anomaly_score(spark, sample_data):
    sql = f"WITH {EMPLOYEES_CTE} SELECT topic, log_partition, log_offset, valid FROM decoded"
    is_valid = {row[:3]: row[3] for row in bag(run_sql(sample_data, sql))}
    scores = {
        row[:3]: row.anomaly_score
        for row in estimates.payload_anomaly_scores(spark, sample_data).collect()
    }
    assert scores.keys() == is_valid.keys()
    ranked = sorted(
        (position for position in scores if position[0] == "employees"), key=scores.get
    )
    assert mean(
        rank for rank, position in enumerate(ranked) if not is_valid[position]
    ) > 0.85 * len(ranked)
