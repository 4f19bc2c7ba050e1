"""Tests for resuming the pipeline across runs, using stub stages."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.support import make_arrow_table, bag

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_rerun_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    started_stages = []
    conditions = {
        "first": "doc_id % 2 = 0",
        "second": "assert_true(doc_id < 4, 'cut short') IS NULL",
    }

    def make_stage(name):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        return name, apply

    def write_documents(doc_ids):
        rows = [(doc_id, None, None, None, None) for doc_id in doc_ids]
        pq.write_table(
            make_arrow_table(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
        )

    def run_pipeline():
        started_stages.clear()
        return bag(
            corpus_pipeline.run(spark, str(tmp_path), work=f"{tmp_path}/work").select(
                "doc_id"
            )
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    write_documents(range(6))
    with pytest.raises(Exception, match="cut short"):
        run_pipeline()
    conditions["second"] = "doc_id > 0"
    assert run_pipeline() == bag([(2,), (4,)]) and started_stages == ["second"]
    assert run_pipeline() == bag([(2,), (4,)]) and started_stages == []
    write_documents([1])
    assert not run_pipeline() and started_stages == ["first", "second"]
