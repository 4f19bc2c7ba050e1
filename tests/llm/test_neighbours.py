import math

import numpy as np
import pytest

from millrace.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from tests.llm.corpus import documents
from tests.support import bag

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def reference_nearest_neighbours(rows, k):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query in valid_vectors.items():
        if query_id % 5 == 0:
            ranked = sorted(
                (-float(np.cumsum(np.multiply(query, candidate))[-1]), vec_id)
                for vec_id, candidate in valid_vectors.items()
                if vec_id != query_id and len(candidate) == len(query)
            )
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], 1)
            )


def make_edge_case_vectors():
    rng = np.random.default_rng(3)
    random_vectors = rng.normal(size=(300, 8)) * 10.0 ** rng.integers(-2, 2, (300, 1))
    within_quantisation_step = random_vectors[0] + rng.normal(size=(100, 8)) * 1e-5
    vectors = np.vstack(
        [
            random_vectors,
            within_quantisation_step,
            np.tile(30 * random_vectors[1], (200, 1)),
        ]
    ).astype(np.float32)
    rows = list(enumerate(rng.permutation(vectors).tolist(), -50))
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 7 + [None],
        [1.0] * 7 + [math.nan],
        [1.0] * 7 + [-math.inf],
    ]
    mismatched_dim_rows = [(2000, [1.0, 2.0]), (2001, [-1.0, 0.0]), (2005, [4.0])]
    return [
        *rows,
        *rows[:10],
        *zip(range(1000, 1030, 5), invalid_vectors),
        *mismatched_dim_rows,
        (None, [99.0] * 8),
    ]


@pytest.mark.parametrize("k, block_values", [(20, 1 << 20), (1, 1), (100, 1)])
def test_search_matches_brute_force(spark, k, block_values):
    rows = make_edge_case_vectors()
    vectors = documents(spark, rows, VECTOR_SCHEMA)
    assert bag(
        find_nearest_neighbours(
            vectors.filter("vec_id % 5 = 0"), vectors, k, block_values
        )
    ) == bag(reference_nearest_neighbours(rows, k))


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_quantisation_error_bounds_hold_and_are_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    left, right = rng.normal(size=(2, 80, dimensions)) * 10.0 ** rng.integers(
        -30, 30, (2, 80, 1)
    )
    estimates, error_bounds = QuantisedVectors.of(left).products(
        QuantisedVectors.of(right)
    )
    assert (np.abs(estimates - left @ right.T) <= error_bounds).all()
    assert (
        error_bounds
        < 0.03 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    ).all()
