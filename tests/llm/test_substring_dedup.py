import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from millrace.llm.substring_dedup import _SubstringDedupJob, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    generate_words,
    with_edge_case_rows,
    reference_split_words,
)
from tests.support import bag


def reference_substring_dedup(rows, width):
    rows, first_doc_by_window = [
        (doc_id, reference_split_words(text)) for doc_id, text in rows
    ], {}
    for doc_id, words in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        removed = set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                != doc_id
            ):
                removed.update(range(start, start + width))
        boundaries = [
            pos
            for pos in range(len(words) + 1)
            if (pos in removed) != (pos - 1 in removed)
        ]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), list(
            zip(boundaries[::2], boundaries[1::2])
        ), deduped_text


def make_repeated_passage_rows():
    rng = random.Random(1)
    boilerplate = generate_words(0, 60)
    long_doc = generate_words(1, 40_000)
    texts = [
        generate_words(seed, 30)
        + (boilerplate if seed % 3 == 0 else boilerplate[: seed % 15])
        + generate_words(-seed, 9)
        for seed in range(2, 300)
    ]
    texts += [
        long_doc,
        long_doc[100:39_000],
        generate_words(500, 20) * 3,
        boilerplate[20:32],
        boilerplate[20:33],
        [word.upper() for word in boilerplate],
    ]
    texts += [rng.choices("ab", k=200) for _ in range(20)]
    rng.shuffle(texts)
    return with_edge_case_rows(
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    )


@pytest.mark.parametrize(
    "options",
    [
        {"width": 13},
        {"width": 13, "block_bytes": 20_000, "cells_per_window": 0.3},
        {"width": 1, "depth": 3},
    ],
    ids=["default", "overfull sketch", "single words"],
)
def test_dedup_matches_brute_force(spark, options):
    rows = make_repeated_passage_rows()
    assert bag(remove_repeated_passages(documents(spark, rows), **options)) == bag(
        reference_substring_dedup(rows, options["width"])
    )


def test_keeps_texts_shorter_than_window(spark):
    rows = [(1, "a  b"), (2, "a b"), (3, None)]
    assert bag(remove_repeated_passages(documents(spark, rows))) == bag(
        reference_substring_dedup(rows, 13)
    )


def test_sketch_finds_all_shared_windows_with_few_false_positives():
    job = _SubstringDedupJob(width=13, depth=2, shards=1, row_cells=12 * 10_000)
    shared_words = generate_words(0, 112)
    blocks = [
        pa.table(
            {
                "block": [n],
                "doc_id": [n],
                "text": [" ".join(generate_words(n, 5000) + shared_words)],
            }
        )
        for n in (1, 2)
    ]
    sketch_results = job.merge(pa.concat_tables(map(job.sketch, blocks)))
    (fingerprints,) = job.candidates(
        blocks[0], sketch_results.filter(pc.field("block") == 1)
    )["high"].to_pylist()
    assert 100 <= len(fingerprints) // 8 <= 170


def test_all_three_passes_reuse_one_text_shuffle(spark, sample_data):
    result = remove_repeated_passages(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
