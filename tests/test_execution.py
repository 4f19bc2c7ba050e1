"""Tests for physical plan properties and session configuration that matter on a cluster."""

from itertools import product
from types import SimpleNamespace

import pytest

from millrace.operators import joins
from millrace.operators.bloom import split_by_bloom_filter
from millrace.operators.grouping import summarize
from millrace.operators.joins import lookup_join, filter_by_keys, salted_lookup_join
from millrace.plans.log_reports import offset_gaps
from millrace.plans.payloads import decode_records
from millrace.runtime import SHARED_FOLDER_SETTING, get_shared_folder
from millrace.sinks.database import Database
from millrace.sinks.folder import FolderStore
from millrace.sinks.quarantine import QUARANTINE
from millrace.sources.generator import generate_employees
from millrace.streaming.employees import ClassifyIncoming, LiveDepartmentTotals
from millrace.streaming.ingest import StrictIngest
from millrace.streaming.job import Commits
from millrace.streaming.monitors import DeadlineMisses
from millrace.streaming.pay_slips import EMPLOYEE_VERSIONS, EnrichPaySlips
from millrace.streaming.seen import filter_unseen_messages
from millrace.streaming.windows import CountWindows
from tests.event_log import recorded
from tests.support import GrowingLog, bag, message, settings, get_size_estimate


def get_executed_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def test_decode_pushes_down_topic_filter_parses_once_and_shuffles_once(
    spark, sample_data
):
    plan = get_executed_plan(decode_records(spark, sample_data))
    assert "EqualTo(topic,employees)" in plan
    primary_parses, fallback_parses = (
        part.count("allowSingleQuotes") for part in plan.split("isnull(lambda found")
    )
    assert (primary_parses, fallback_parses, plan.count("Exchange ")) == (1, 2, 1)
    assert "Python" not in plan


def test_offset_report_prunes_payload_column(spark, sample_data):
    assert "msg_value" not in get_executed_plan(offset_gaps(spark, sample_data))


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, summarize(df, ["key"], size="count(*)"), ["key"])
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, how):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS found")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_lookup_join(df, lookup_df, ["key"], how)
        assert bag(joined_df) == bag(df.join(lookup_df, "key", how))
        assert (
            max(bag(joined_df.selectExpr("key", "spark_partition_id()")).values())
            < 1600
        )


def test_dedup_of_unique_batch_prunes_offset_blocks_and_avoids_shuffle(
    spark, log, folder_store, checkpoint
):
    CountWindows().catch_up(
        log.deliver(message(0, {}), message(640, {})).stream(), folder_store, checkpoint
    )
    batch_df = log.deliver(message(641, {})).read().filter("log_offset > 0")
    with recorded(spark) as metrics:
        assert "hashpartitioning" not in get_executed_plan(
            filter_unseen_messages(batch_df, folder_store)
        )
    assert any(
        "GreaterThanOrEqual(offset_block,10)" in str(node["metadata"])
        for node in metrics.nodes()
    )


def test_dedup_shuffles_only_duplicate_messages(spark, log, folder_store):
    unseen_df = filter_unseen_messages(
        log.deliver(*(message(offset, {}) for offset in [*range(500), 7, 300])).read(),
        folder_store,
    )
    with recorded(spark) as metrics:
        assert sorted(row.log_offset for row in unseen_df.collect()) == list(range(500))
    assert 0 < metrics.shuffled_rows <= 4


def test_duplicate_detection_shuffles_blocks_instead_of_individual_offsets(
    log, folder_store
):
    batch_df = log.deliver(
        *(message(offset, {}) for offset in [*range(6400), 7])
    ).read()
    with recorded(batch_df.sparkSession) as metrics:
        assert filter_unseen_messages(batch_df, folder_store).count() == 6400
    assert metrics.shuffled_rows < 640


def test_dedup_returns_each_unseen_message_exactly_once(log, folder_store, checkpoint):
    CountWindows().catch_up(
        log.deliver(message(-1, {}, 1)).stream(), folder_store, checkpoint
    )
    partition_offsets = [
        (partition, 64 * block + offset)
        for partition in (0, 1)
        for block, counts in enumerate(product(range(5), repeat=3), start=-9)
        for offset, count in zip((0, 1, 63), counts)
        for _ in range(count)
    ]
    batch_df = log.deliver(
        *(message(offset, None, partition) for partition, offset in partition_offsets)
    ).read()
    unseen_df = filter_unseen_messages(batch_df, folder_store).select(
        "log_partition", "log_offset"
    )
    assert bag(unseen_df) == bag(set(partition_offsets) - {(1, -1)})
    assert filter_unseen_messages(batch_df.limit(0), folder_store).isEmpty()


@pytest.mark.parametrize("name", ["classify", "totals", "deadlines"])
def test_batch_cost_does_not_grow_with_history_size(spark, tmp_path, name):
    def measure_batch_cost(history_size):
        log = GrowingLog(spark, tmp_path / str(history_size))
        store = FolderStore(spark, f"{tmp_path}/store-{history_size}")
        jobs = {
            "totals": LiveDepartmentTotals(),
            "deadlines": DeadlineMisses("stalled"),
        }
        job = jobs.get(name) or ClassifyIncoming(
            generate_employees(spark, history_size)
        )
        for offsets in (range(history_size), range(history_size, history_size + 50)):
            stream_df = log.deliver(
                *(message(offset, {"id": offset % history_size}) for offset in offsets)
            ).stream()
            with recorded(spark) as metrics:
                job.catch_up(
                    stream_df.selectExpr("*", "timestamp(NULL) AS committed_at"),
                    store,
                    f"{log.folder}-done",
                )
        return metrics.shuffled_rows + metrics.written_rows

    assert 0 < measure_batch_cost(20_000) < 1.2 * measure_batch_cost(2000)


def test_employees_without_pay_slips_are_stored_but_not_shuffled_for_join(
    spark, log, folder_store, checkpoint
):
    job = EnrichPaySlips()
    records = [
        message(offset, {"id": offset, "salary": offset}) for offset in range(5000)
    ]
    stream_df = log.deliver(*records, message(0, {"id": 7}, topic="pay_slips")).stream()
    with recorded(spark) as metrics:
        job.catch_up(stream_df, folder_store, checkpoint)
    assert bag(job.slips(folder_store).select("id", "salary")) == bag([(7, 7)])
    assert folder_store.read(EMPLOYEE_VERSIONS).count() == len(records)
    assert metrics.shuffled_rows < 1.5 * len(records)


def test_pay_slip_enrichment_scans_employee_versions_once(
    spark, log, folder_store, checkpoint
):
    job = EnrichPaySlips()
    records = [
        message(time, {"id": 7, "salary": time}, seconds=time) for time in range(5000)
    ]
    job.catch_up(log.deliver(*records).stream(), folder_store, checkpoint)
    stream_df = log.deliver(
        message(0, {"id": 7}, seconds=4000, topic="pay_slips")
    ).stream()
    with recorded(spark) as metrics:
        job.catch_up(stream_df, folder_store, checkpoint)
    assert bag(job.slips(folder_store).select("id", "salary")) == bag([(7, 4000)])
    assert metrics.read_rows < 1.5 * len(records)


def test_release_finds_invalid_messages_without_rescanning_records(
    spark, log, folder_store, checkpoint
):
    job = StrictIngest("id BIGINT")
    for offsets in ([0], range(1, 5000)):
        stream_df = log.deliver(
            *(message(offset, {} if offset % 100 else None) for offset in offsets)
        ).stream()
        job.catch_up(stream_df, folder_store, checkpoint)
    with recorded(spark) as metrics:
        job.release(folder_store)
    assert (
        folder_store.read(job.target).count(),
        folder_store.read(QUARANTINE).count(),
    ) == (4950, 50)
    assert metrics.read_rows < 2.1 * 5000


def test_strict_ingest_does_not_scan_loaded_rows_for_quarantine(
    log, folder_store, checkpoint
):
    size_estimates = []
    policy = Commits(
        then=[
            lambda writes: size_estimates.append(get_size_estimate(writes[QUARANTINE]))
        ]
    )
    StrictIngest().catch_up(
        log.deliver(message(0, {}), message(1, None)).stream(),
        folder_store,
        checkpoint,
        policy,
    )
    assert size_estimates == [0]


@pytest.mark.parametrize(
    "key",
    ["id * 1000 - 500000", "timestamp_seconds(id)", f"IF(id = 1, {-(2**63)}L, id)"],
)
@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_filter_by_keys_returns_exactly_the_matching_rows(
    spark, monkeypatch, key, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(1000).selectExpr("id", f"{key} AS key")
    keys_df = df.filter("id % 17 = 1 OR id > 990")
    assert bag(filter_by_keys(df, keys_df, "key")) == bag(keys_df)


def test_filter_by_keys_avoids_full_shuffle_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 100).selectExpr("int(id) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), recorded(
        spark
    ) as metrics:
        assert bag(filter_by_keys(df, keys_df, "id")) == bag(keys_df)
    assert metrics.shuffled_rows < 15_000


@pytest.mark.parametrize(
    "key_count, most_passing", [(0, 20_000), (1000, 1060), (10**9, 20_001)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, key_count, most_passing
):
    df = spark.range(-1, 20_000).selectExpr(
        "nullif(id, -1) AS key", "id AS block", "0 AS word_0"
    )
    keys_df = df.filter("key % 20 = 0")
    candidates, non_matches = map(
        bag, split_by_bloom_filter(df, keys_df, "key", key_count)
    )
    assert candidates + non_matches == bag(df)
    assert bag(keys_df) <= candidates and candidates.total() <= most_passing


def test_cluster_does_not_fall_back_to_local_defaults():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_spark)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        Database.from_settings(cluster_spark)
    cluster_spark.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared/"
    assert get_shared_folder(cluster_spark) == "hdfs:///shared"
