from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.pack_plan import (
    _pack_best_fit_decreasing,
    _combinations,
    plan_sequences,
    solve_repeats,
)
from millrace.llm.packing import assemble_sequences, pack_documents
from millrace.llm.tokens import Tokenization, tokenizer_path
from tests.llm.corpus import (
    documents,
    parse_token_ids,
    reference_token_ids,
    generate_words,
    with_edge_case_rows,
)

TOKENIZER = "byte_bpe_50k.json"


@given(
    st.dictionaries(st.integers(1, 24), st.integers(1, 30) | st.integers(1, 10**12)),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=200)
def test_plan_assigns_each_chunk_exactly_once(histogram, depth):
    assigned_counts = Counter()
    for pattern, repeats in plan_sequences(histogram, 24, depth).items():
        assert 0 < sum(pattern) <= 24 and repeats > 0
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == histogram


def test_enumerates_all_exact_fit_combinations_up_to_max_depth():
    lengths = [20, 17, 12, 10, 8, 5, 4, 3, 1]
    all_patterns = {
        pattern
        for depth in (1, 2, 3)
        for pattern in combinations_with_replacement(lengths, depth)
    }
    assert sorted(_combinations(lengths, 20, 3)) == sorted(
        pattern for pattern in all_patterns if sum(pattern) == 20
    )


@pytest.mark.parametrize("seed", range(5))
def test_repeats_satisfy_nnls_optimality_conditions(seed):
    combinations = np.array(
        [
            (*pattern, 0, 0)[:3]
            for pattern in _combinations(list(range(64, 0, -1)), 64, 3)
        ]
    )
    target_counts = np.append(
        0,
        np.random.default_rng(seed).integers(1, 1000, 64)
        // np.arange(1, 65) ** (seed % 2)
        + 1.0,
    )
    matrix = np.array(
        [np.bincount(pattern, minlength=65) for pattern in combinations]
    ).T[1:]
    repeats = solve_repeats(combinations, target_counts)
    gradient = matrix.T @ (target_counts[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and gradient.max() < 0.01
        and np.abs(gradient[repeats > 0]).max() < 1e-6
    )


def test_least_squares_finds_optimal_packing_missed_by_best_fit_decreasing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        plan_sequences(histogram, 100, depth=4).total()
        == 900
        < _pack_best_fit_decreasing(histogram, 100).total()
    )


def test_packs_each_token_once_into_nearly_full_sequences(spark):
    rows = with_edge_case_rows(
        [
            *(" ".join(generate_words(seed, seed % 90)) for seed in range(200)),
            *["hot length"] * 100,
        ]
    )
    chunks = pack_documents(
        documents(spark, rows),
        Tokenization.from_file(tokenizer_path(TOKENIZER), 0),
        window=64,
    )
    chunk_rows = chunks.collect()
    expected = Counter(
        (doc_id, start, tuple(ids[start : start + 64]), len(ids))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(TOKENIZER, [text for _, text in rows], 0)
        )
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter(
            (row.doc_id, row.start, tuple(parse_token_ids(row.ids)), row.doc_tokens)
            for row in chunk_rows
        )
        == expected
    )

    sequences = defaultdict(list)
    for row in sorted(chunk_rows, key=lambda row: row.offset):
        assert (row.offset, row.length) == (
            len(sequences[row.sequence_id]),
            len(parse_token_ids(row.ids)),
        )
        sequences[row.sequence_id] += parse_token_ids(row.ids)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) > 0.99 * 64 * len(sequences)
    assert {
        row.sequence_id: parse_token_ids(row.ids)
        for row in assemble_sequences(chunks, 50256, 64).collect()
    } == {
        sequence_id: (
            ids if len(ids).bit_count() == 1 else ids + [50256] * (64 - len(ids))
        )
        for sequence_id, ids in sequences.items()
    }


def test_pads_only_sequences_with_non_power_of_two_length(spark):
    rows = [(length, 0, 9, length, bytes(4 * length)) for length in (3, 4)]
    chunks = spark.createDataFrame(
        rows, "sequence_id LONG, offset LONG, doc_id LONG, length LONG, ids BINARY"
    )
    sequences = {
        row.sequence_id: parse_token_ids(row.ids)
        for row in assemble_sequences(chunks, 300, window=8).collect()
    }
    assert sequences == {3: [0] * 3 + [300] * 5, 4: [0] * 4}
