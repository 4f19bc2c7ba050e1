"""Nearest neighbours by inner product, as a block matrix join over int8 tiles.

Each tile multiplies a block of queries with a block of candidates in 8-bit codes. The quantisation error of every
product has a known bound, so a pair is discarded only if `k` others surely beat it; the rest are computed again in
double precision. Heaps then merge the tiles' lists. The bounds make the result that of a brute-force search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import lengths_to_offsets, cumcount, starts_run
from millrace.runtime import get_shuffle_partitions

_MAX_QUANTISED_VALUE = 127
_PRODUCTS_PER_CHUNK = 1 << 20
_MIN_BLOCK_ROWS = 64
_QUERIES_PER_BATCH = 1024
_TOP_K_SCHEMA = "query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 20
) -> DataFrame:
    """Each query's `k` candidates with the largest inner product: query_id, rank (from 1), vec_id and score.

    Both sides have vec_id and embedding; other columns are ignored. A query meets every candidate of its own length
    but the one with its id, and gets all of them if there are fewer than `k`. Ties go to the smaller vec_id. Rows
    without an id, and vectors that are null, empty or zero or hold a null or non-finite value, take no part. Repeated
    rows count once. A block holds about `block_values` numbers, which bounds the memory of a task.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    tasks = get_shuffle_partitions(queries.sparkSession)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_count = queries.count()
    candidate_count, dimensions = candidates.selectExpr(
        "count(*)", "avg(size(embedding))"
    ).first()
    # Square tiles copy the fewest vectors for their products. They shrink if that is needed to give every task one.
    side = max(
        min(
            block_values / (dimensions or 1),
            sqrt(query_count * candidate_count / tasks),
        ),
        _MIN_BLOCK_ROWS,
    )
    blocks = {
        "query_block": ceil(query_count / side) or 1,
        "candidate_block": ceil(candidate_count / side) or 1,
    }

    def tiled(vectors: DataFrame, own: str, other: str) -> DataFrame:
        return vectors.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            f"pmod(xxhash64(vec_id), {blocks[own]}) AS {own}",
            f"explode(sequence(0L, {blocks[other] - 1})) AS {other}",
        ).repartition(tasks, *blocks, "dimensions")

    query_tiles = tiled(queries, "query_block", "candidate_block").groupBy(
        *blocks, "dimensions"
    )
    candidate_tiles = tiled(candidates, "candidate_block", "query_block").groupBy(
        *blocks, "dimensions"
    )
    lists = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k), _TOP_K_SCHEMA
    )
    by_query = lists.repartition(tasks, "query_id").sortWithinPartitions("query_id")
    return (
        by_query.mapInArrow(lambda batches: _merge_top_k(batches, k), _TOP_K_SCHEMA)
        .selectExpr(
            "query_id", "posexplode(arrays_zip(vec_ids, scores)) AS (place, found)"
        )
        .selectExpr(
            "query_id",
            "place + 1 AS rank",
            "found.vec_ids AS vec_id",
            "found.scores AS score",
        )
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors as int8 codes with a scale each, their norms, and the norms of what rounding lost."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        peaks = np.abs(vectors).max(axis=1)
        steps = vectors / peaks[:, None] * _MAX_QUANTISED_VALUE
        scales = peaks / _MAX_QUANTISED_VALUE
        codes = np.rint(steps)
        norms = np.linalg.norm(steps, axis=1) * scales
        # The margin covers the rounding of floating point, here and in the exact product.
        return cls(
            codes.astype(np.int8),
            scales,
            norms,
            np.linalg.norm(steps - codes, axis=1) * scales + 1e-9 * norms,
        )

    def products(self, others: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """The estimated inner products with other vectors, and how far each can be off, by Cauchy-Schwarz."""
        # NumPy has no fast integer product; a float holds these sums of small integers exactly.
        exact_type = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        products = self.codes.astype(exact_type) @ others.codes.astype(exact_type).T
        errors = np.outer(self.norms + self.errors, others.errors) + np.outer(
            self.errors, others.norms
        )
        return products * np.outer(self.scales, others.scales), errors


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = "forall(embedding, value -> value IS NOT NULL AND abs(value) < double('Infinity'))"
    usable = vectors.filter(
        f"vec_id IS NOT NULL AND {finite} AND exists(embedding, value -> value != 0)"
    )
    return usable.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding")


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    """For each query of a tile, its `k` best candidates there, best first."""
    if not len(query_rows) or not len(candidate_rows):
        return pa.table(_build_top_k_batch([], [], [], []))
    query_ids, queries, _ = _deduplicate_vectors(query_rows)
    ids, vectors, contents = _deduplicate_vectors(candidate_rows)
    # Equal vectors tie for every query, so only their k lowest ids, and one in place of the query's own, can win.
    contending = cumcount(contents) <= k
    ids = ids[contending]
    vectors = vectors[contending]
    quantised = QuantisedVectors.of(vectors)
    strip_rows = max(_PRODUCTS_PER_CHUNK // len(ids), 1)

    lists = []
    for first in range(0, len(query_ids), strip_rows):
        strip_ids = query_ids[first : first + strip_rows]
        strip = queries[first : first + strip_rows]
        estimates, errors = QuantisedVectors.of(strip).products(quantised)
        itself = strip_ids[:, None] == ids
        assured = np.where(itself, -np.inf, estimates - errors)
        kth = max(len(ids) - k, 0)
        to_beat = np.partition(assured, kth, axis=1)[:, kth, None]
        rows, columns = np.nonzero(~(itself | (estimates + errors < to_beat)))
        # Adding one dimension at a time gives a pair the same score in any tile, and equal vectors equal scores.
        scores = np.zeros(len(rows))
        for dimension in range(vectors.shape[1]):
            scores += strip[rows, dimension] * vectors[columns, dimension]
        order = np.lexsort((columns, -scores, rows))
        best = order[cumcount(rows[order]) < k]
        lists.append(
            _build_top_k_batch(
                strip_ids,
                np.bincount(rows[best], minlength=len(strip)),
                ids[columns[best]],
                scores[best],
            )
        )
    return pa.Table.from_batches(lists)


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending ids, one vector for each, and a number that equal vectors share."""
    ids = rows["vec_id"].to_numpy()
    vectors = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    contents = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((contents, ids))
    order = order[starts_run(ids[order])]
    return ids[order], vectors[order], contents[order]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge the lists of each query, which arrive together, holding no more than `k` entries between two of them."""

    def best_of(lists: Iterator[tuple]) -> list[tuple[float, int]]:
        heap: list[tuple[float, int]] = []
        for _, ids, scores in lists:
            for entry in zip(scores, (-vec_id for vec_id in ids)):
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif heapq.heappushpop(heap, entry) is entry:
                    break
        return sorted(heap, reverse=True)

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged = (
        (query_id, best_of(lists)) for query_id, lists in groupby(rows, itemgetter(0))
    )
    while results := dict(islice(merged, _QUERIES_PER_BATCH)):
        entries = [entry for best in results.values() for entry in best]
        sizes = [len(best) for best in results.values()]
        yield _build_top_k_batch(
            list(results),
            sizes,
            [-negated for _, negated in entries],
            [score for score, _ in entries],
        )


def _build_top_k_batch(
    query_ids: object, sizes: object, vec_ids: object, scores: object
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(np.asarray(sizes, np.int64)).astype(np.int32)
    return pa.record_batch(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_ids": pa.ListArray.from_arrays(offsets, pa.array(vec_ids, pa.int64())),
            "scores": pa.ListArray.from_arrays(offsets, pa.array(scores, pa.float64())),
        }
    )
