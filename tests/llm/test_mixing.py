import math
from collections import Counter
from itertools import accumulate, count

import pytest

from millrace.llm.mixing import mix_sources, compute_sampling_rates
from millrace.operators import joins
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import bag, settings

SOURCE_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = {"hot": 1, "small": 4, None: 2, "tiny": 3, "absent": 90}


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        ["hot"] * 6000
        + ["small"] * 1000
        + [None] * 2000
        + ["tiny"] * 2
        + ["unwanted"] * 998
    )
    return documents(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        SOURCE_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def rates(docs):
    return compute_sampling_rates(docs, WEIGHTS)


def poisson_quantile(probability, rate):
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_sample_counts_match_poisson_quantiles_and_source_weights(docs, rates):
    expected_rates = {"hot": 1 / 6, "small": 4, None: 1, "tiny": 1500, "unwanted": 0}
    assert dict(rates.select("source", "rate").collect()) == pytest.approx(
        expected_rates
    )
    mixed = (
        mix_sources(docs, rates, seed=5, copy_column="copy_no")
        .select("doc_id", "source", "copy_no")
        .collect()
    )
    assert bag(mixed) == bag(
        (doc_id, source, copy_no)
        for doc_id, source, id_hash in docs.selectExpr(
            "doc_id", "source", "xxhash64(5L, doc_id)"
        ).collect()
        if source != "unwanted"
        for copy_no in range(
            poisson_quantile(id_hash % 2**64 / 2**64, expected_rates[source])
        )
    )
    proportions = {
        source: row_count / 10_000
        for source, row_count in Counter(row.source for row in mixed).items()
    }
    assert proportions == pytest.approx(
        {"hot": 0.1, "small": 0.4, None: 0.2, "tiny": 0.3}, abs=0.02
    )


def test_order_is_globally_random_and_depends_only_on_seed(
    spark, docs, rates, monkeypatch
):
    def collect_mixed_ids(df, seed):
        return mix_sources(df, rates, seed).toArrow()["doc_id"].to_pylist()

    baseline_ids = collect_mixed_ids(docs, 1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 5, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert (
            collect_mixed_ids(docs.repartition(2), 1)
            == baseline_ids
            != collect_mixed_ids(docs, 2)
        )
    for start in range(0, 9000, 1000):
        assert (
            320
            < sum(
                6000 <= doc_id < 7000 for doc_id in baseline_ids[start : start + 1000]
            )
            < 480
        )


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    rates = compute_sampling_rates(
        documents(
            spark,
            [(1, "x" * 899, "a"), (2, "x" * 98, "b"), (3, None, "b")],
            SOURCE_DOCUMENT_SCHEMA,
        ),
        epochs=2,
    )
    assert bag(rates) == bag(
        [("a", 1, 900, 0.75, 1500 / 900), ("b", 2, 100, 0.25, 5.0)]
    )


def test_preserves_edge_case_rows_without_python_udfs(spark):
    docs = documents(
        spark,
        [(*row, None) for row in with_edge_case_rows(["a", "b"])],
        SOURCE_DOCUMENT_SCHEMA,
    )
    mixed = mix_sources(docs, compute_sampling_rates(docs, epochs=20))
    assert mixed.columns == docs.columns and bag(mixed).keys() == bag(docs).keys()
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))


def test_unmatched_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, compute_sampling_rates(docs, {"absent": 1})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"hot": -1})
