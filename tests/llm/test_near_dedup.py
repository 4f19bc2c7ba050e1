import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.near_dedup import (
    Similarity,
    _find_similarity_edges,
    _build_candidate_tiles,
    drop_near_duplicates,
    find_near_duplicates,
)
from millrace.llm.shingles import _EMPTY_BIN, ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_words,
    with_edge_case_rows,
    reference_split_words,
)
from tests.support import bag, make_df, get_size_estimate

MEMBER_SCHEMA = (
    "neighbourhood BIGINT, doc_id BIGINT, text STRING, size INT, component BIGINT"
)


def reference_shingles(text, width):
    words = reference_split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_near_dedup(rows, width):
    shingle_sets = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = 0 if None in (a, b) else len(shingles_a & shingles_b)
        if (
            overlap
            and b not in components[a]
            and 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap)
        ):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, _ in rows
    ]


def numbered(start, end):
    return [f"w{number}" for number in range(start, end)]


def make_near_duplicate_rows():
    rng = random.Random(4)
    base_doc = generate_words(1, 90)
    long_doc = generate_words(2, 30_000)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"edit{rng.randrange(3)}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    texts = [replace_random_words(base_doc, rng.randrange(9)) for _ in range(160)] + [
        base_doc
    ] * 60
    texts += [numbered(start, start + 60) for start in range(0, 200, 5)]
    texts += [numbered(1000, 1000 + length) for length in (4, 5, 6, 7)] + [
        numbered(2000, 2081),
        numbered(2000, 2101),
    ]
    texts += [
        numbered(3000, 3080),
        numbered(3000, 3101),
        long_doc,
        long_doc[900:],
        long_doc[:20_000],
        ["ÉA", "b"],
        ["éa", "B"],
    ]
    texts += [generate_words(seed, 40) for seed in range(10, 40)]
    rng.shuffle(texts)
    return with_edge_case_rows(
        [*(rng.choice([" ", "\n "]).join(words) for words in texts), *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(2),
        Similarity(2, slice_bytes=20_000),
        Similarity(5, slice_bytes=90_000),
    ],
    ids=repr,
)
def test_components_match_all_pairs_reference(spark, similarity):
    rows = make_near_duplicate_rows()
    assert bag(find_near_duplicates(documents(spark, rows), similarity)) == bag(
        reference_near_dedup(rows, similarity.shingle_words)
    )


def test_keeps_one_document_per_component_with_all_columns(spark):
    text = " ".join(generate_words(1, 100))
    docs = documents(
        spark,
        [
            (3, text),
            (2, text.upper() + " more"),
            (5, text),
            (7, None),
            (8, None),
            (None, text),
        ],
    )
    assert bag(drop_near_duplicates(docs)) == bag(
        docs.filter("doc_id IS NULL OR doc_id IN (2, 7, 8)")
    )


def test_heavily_duplicated_row_is_compared_once(spark):
    text = " ".join(numbered(0, 12))
    duplicates = spark.range(200_000).selectExpr("2L AS doc_id", f"'{text}' AS text")
    docs = duplicates.union(
        make_df(
            spark, [(1, f"{text} more"), (3, "apart")], "doc_id BIGINT, text STRING"
        )
    )
    counts = find_near_duplicates(docs).groupBy("doc_id", "component_id").count()
    assert bag(counts) == bag([(1, 1, 1), (2, 1, 200_000), (3, 3, 1)])


def test_near_duplicate_chain_forms_one_component_with_bounded_size_estimate(spark):
    rows = [
        (doc_id, " ".join(numbered(5 * doc_id, 5 * doc_id + 60)))
        for doc_id in range(40)
    ]
    result = find_near_duplicates(documents(spark, rows), Similarity(2))
    assert bag(result) == bag([(doc_id, 59, 0, doc_id == 0) for doc_id in range(40)])
    assert get_size_estimate(result) < 2**256


def test_candidates_are_linear_in_component_size_and_skip_boilerplate_overlap(spark):
    template = numbered(0, 100)
    near_duplicates = [
        (1, doc_id, " ".join([*template, f"own{doc_id}"]), 1, 0)
        for doc_id in range(400)
    ]
    singleton = (1, 999, " ".join(template[:85]), 1, 999)
    boilerplate_pages = [
        (2, n, " ".join(template + numbered(200 * n, 200 * n + 16)), 1, n)
        for n in range(1, 400)
    ]
    tiles = _build_candidate_tiles(
        make_df(
            spark, [*near_duplicates, singleton, *boilerplate_pages], MEMBER_SCHEMA
        ),
        Similarity(2, slice_bytes=20),
    )
    assert bag(tiles.groupBy("neighbourhood").count()) == bag([(1, 400 + 20 + 1)])


def make_shared_prefix_rows(prefix_length, component_size):
    """Return (doc_id, text, component) rows for two near-duplicate groups with a shared prefix and different suffixes."""
    suffixes = [
        numbered(1000 * variant + prefix_length, 1000 * variant + 100)
        for variant in (1, 2)
    ]
    return [
        (n, " ".join([*numbered(0, prefix_length), *suffixes[n % 2], f"own{n}"]), n % 2)
        for n in range(2 * component_size)
    ]


def test_large_components_below_similarity_threshold_produce_no_candidates(spark):
    rows = [
        (prefix_length, n, text, 1, component)
        for prefix_length in (60, 88)
        for n, text, component in make_shared_prefix_rows(prefix_length, 200)
    ]
    assert _build_candidate_tiles(
        make_df(spark, rows, MEMBER_SCHEMA), Similarity(2, slice_bytes=20)
    ).isEmpty()


def test_finds_single_edge_between_large_components(spark):
    rows, similarity = make_shared_prefix_rows(86, 100), Similarity(2, slice_bytes=20)
    rows += [
        (900 + component, " ".join([*numbered(5000, 5035), text]), component)
        for _, text, component in rows[:2]
    ]
    shingles_a, shingles_b = (reference_shingles(text, 2) for _, text, _ in rows[-2:])
    assert 100 * len(shingles_a & shingles_b) == 80 * len(shingles_a | shingles_b)
    members = make_df(
        spark,
        [(1, doc_id, text, 1, component) for doc_id, text, component in rows],
        MEMBER_SCHEMA,
    )
    assert (900, 901) in bag(
        _find_similarity_edges(
            _build_candidate_tiles(members, similarity).filter("doc_id >= 900"),
            similarity,
        )
    )


@pytest.mark.parametrize("size", [1, 10, 3000])
def test_minhash_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    starts = [pair * 10_000 + shift for pair in range(100) for shift in (0, size)]
    texts = [" ".join(numbered(start, start + 2 * size)) for start in starts]
    sketches = ShingleSets.hashed(pa.array(texts), 1).sketches(256)
    assert (sketches != _EMPTY_BIN).all()
    assert (
        sketches[7] == ShingleSets.hashed(pa.array(texts[7:8]), 1).sketches(256)
    ).all()
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert jaccard_estimates.std() < 1.2 * np.sqrt(2 / 9 / 256)


def test_overlaps_are_exact_when_shingle_ids_would_overflow():
    texts = [" ".join(generate_words(1, 3000)[start:]) for start in (0, 50, 2995)] + [
        ""
    ]
    shingle_sets = [reference_shingles(text, 9) for text in texts]
    assert ShingleSets.numbered(pa.array(texts), 9).overlaps().tolist() == [
        [len(a & b) for a in shingle_sets] for b in shingle_sets
    ]


def test_lsh_band_count_meets_target_false_negative_rate():
    assert (1 - 0.8**6) ** Similarity().bands <= 1e-6 and Similarity(
        threshold=1
    ).bands == 1
