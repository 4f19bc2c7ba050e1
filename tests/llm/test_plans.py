"""End-to-end tests for the built-in plans and the corpus pipeline."""

import subprocess
import sys
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from millrace.llm import plans, plans_sql
from millrace.llm.__main__ import main
from millrace.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_words,
    with_edge_case_rows,
)
from tests.support import make_arrow_table, assert_matches_sql, bag

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
OUTPUT_SCHEMAS = {
    plans.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    plans.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    plans.packing: PIECE_SCHEMA,
    plans.source_mixing: f"{SCHEMAS['documents'].lower()}, copy_no bigint",
    plans.toxicity: "doc_id bigint, held_out boolean, score double, predicted int, log_ratio double",
    plans.exact_dedup: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    plans.neighbour_search: "query_id bigint, rank int, vec_id bigint, score double",
    plans.token_output: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    plans.licence_scan: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double"
    ),
    plans.near_dedup: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    corpus_pipeline.run: f"{PIECE_SCHEMA}, ids binary",
}


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def column(data, table_name, column_name):
    table = pq.read_table(f"{data}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize("plan", OUTPUT_SCHEMAS, ids=lambda plan: plan.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, plan):
    result = plan(spark, write_tables(tmp_path))
    assert result.collect() == []
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
        == OUTPUT_SCHEMAS[plan]
    )


@pytest.mark.parametrize(
    "name", ["exact_dedup", "substring_dedup", "neighbour_search", "near_dedup"]
)
def test_plans_match_reference_sql(spark, sample_data, name):
    sql = getattr(plans_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(plans, name)(spark, sample_data), sample_data, sql)


def without_near_copies(spark, data):
    return corpus_pipeline.near_dedup(
        spark, spark.read.parquet(f"{data}/documents.parquet"), data
    )


def toxic_or_not(spark, data):
    return plans.toxicity(spark, data).selectExpr(
        "doc_id", "predicted", "round(score, 6)"
    )


@pytest.mark.parametrize("plan", [without_near_copies, toxic_or_not])
def test_results_unchanged_when_lookup_tables_exceed_broadcast_limit(
    spark, sample_data, monkeypatch, plan
):
    expected = bag(plan(spark, sample_data))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert bag(plan(spark, sample_data)) == expected


def test_cli_writes_output(spark, sample_data, tmp_path):
    main(
        [
            "licence_scan",
            "--data",
            sample_data,
            "--output",
            f"{tmp_path}/licences.parquet",
        ]
    )
    assert (
        column(tmp_path, "licences", "labels").keys()
        == column(sample_data, "documents", "lang").keys()
    )


def test_plans_unpickle_without_package_installed(tmp_path):
    unpickle_cmd = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        unpickle_cmd, input=cloudpickle.dumps(plans.PLANS), cwd=tmp_path, check=True
    )


def test_language_id_accuracy_on_held_out_split(spark, sample_data):
    langs = column(sample_data, "documents", "lang")
    predictions = plans.language_id(spark, sample_data).collect()
    assert bag([row[:2] for row in predictions]) == bag(
        [(n, zlib.crc32(str(n).encode()) % 4 == 2) for n in langs]
    )
    is_correct = [
        row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_toxicity_f1_on_held_out_split(spark, sample_data):
    labels = column(sample_data, "labels", "toxic")
    predictions = plans.toxicity(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [" ".join(generate_words(seed, 80)) for seed in range(60)]
    rows = with_edge_case_rows([*texts, texts[5], texts[6] + " ba"])
    ids = [doc_id for doc_id, _ in rows]
    docs = [
        (*row, "aa" if 0 < n < 60 else None, "big" if n % 4 < 3 else None, None)
        for n, row in enumerate(rows)
    ]
    data = write_tables(tmp_path, documents=docs)
    id_counts = {}
    docs = original = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == original.dtypes and bag(docs).keys() <= bag(original).keys()
        )
        stage(spark, docs, data).write.parquet(f"{data}/{name}")
        docs = spark.read.parquet(f"{data}/{name}")
        id_counts[name] = Counter(docs.toArrow()["doc_id"].to_pylist())

    assert set(ids[:62]) <= set(id_counts["language_id"]) and not set(ids[62:65]) & set(
        id_counts["language_id"]
    )
    assert id_counts["language_id"] - id_counts["exact_dedup"] == Counter(
        [ids[0], ids[5], None]
    )
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter(
        [ids[61], ids[62 + EDGE_CASE_TEXTS.index("X")]]
    )
    assert (
        set(id_counts["source_mixing"]) < set(id_counts["near_dedup"])
        and max(id_counts["source_mixing"].values()) > 1
    )
    doc_lengths = dict(
        zip(
            ids,
            map(
                len,
                reference_token_ids("byte_bpe_50k.json", [text for _, text in rows], 0),
            ),
        )
    )
    packed_lengths = dict(docs.groupBy("doc_id").sum("length").collect())
    assert packed_lengths == {
        doc_id: copies * doc_lengths[doc_id]
        for doc_id, copies in id_counts["source_mixing"].items()
    }
