"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification on full texts.

Documents with identical shingle sets are deduplicated first. Those that share a band are then placed in candidate
groups (the `neighbourhood` column). Each task compares one tile of a group's texts exactly and emits at most one edge
per document rather than every pair. Groups of any size are split into slices, without dropping candidates:

1. Each slice is compared with its parent in a tree, which connects a large cluster of duplicates with linear work.
2. If a group still has multiple components, every pair of slices that could connect them is compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import splitmix64, lengths_to_offsets
from millrace.llm.frames import map_texts, select_texts
from millrace.llm.id_sets import build_id_bitmaps, join_id_bitmaps
from millrace.llm.shingles import ShingleSets
from millrace.operators.components import connected_components
from millrace.operators.grouping import summarize
from millrace.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from millrace.runtime import materialize_compact, get_shuffle_partitions

_DOCUMENT_BYTES = 4096
"""Per-document overhead added to the text size when sizing slices. This bounds the dimensions of a tile's matrix."""
_CHILD_SLICES = 16


@dataclass(frozen=True)
class Similarity:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.
    The number of bands, each of `band_bins` bins, is chosen so that the false negative rate at the threshold is at most
    `miss_rate`; it is far lower for more similar pairs. A tile holds two slices of about `slice_bytes` each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_bins: int = 6
    miss_rate: float = 1e-6
    slice_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_rate)
            / log(max(1 - self.threshold**self.band_bins, self.miss_rate))
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id in the connected component) and kept for each row.

    Texts that are null or have no words never match. Rows that share a doc_id are treated as one document, and each
    receives that document's result. Rows with a null doc_id never match and are kept. Other columns are ignored.
    """
    docs = select_texts(docs)
    signature = map_texts(
        lambda texts: _compute_signatures(texts, config),
        "n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>",
    )
    signatures = materialize_compact(
        docs.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )
    valid_docs = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sets = materialize_compact(
        summarize(
            valid_docs,
            ["digest"],
            original="min(doc_id)",
            copies="count(*)",
            bands="any_value(bands)",
        )
    )
    duplicated_sets = unique_sets.filter("copies > 1").select("digest", "original")
    exact_edges = salted_lookup_join(
        valid_docs.select("digest", "doc_id"), duplicated_sets, ["digest"], "inner"
    ).select("original", "doc_id")

    members = _build_candidate_groups(
        unique_sets.selectExpr("original AS doc_id", "bands")
    )
    labels = _find_components(_join_texts(members, docs), exact_edges, config)
    min_ids = summarize(labels, ["component"], lowest="min(node)")
    canonical_ids = salted_lookup_join(labels, min_ids, ["component"]).selectExpr(
        "node AS doc_id", "lowest"
    )
    return lookup_join(signatures, canonical_ids, ["doc_id"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(doc_id = lowest, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return, unchanged, the rows with the smallest doc_id in each component and any rows with a null doc_id."""
    return join_id_bitmaps(
        docs,
        build_id_bitmaps(find_near_duplicates(docs, config).filter("NOT kept")),
        "left_anti",
    )


def _compute_signatures(texts: pa.Array, config: Similarity) -> dict[str, object]:
    shingle_sets = ShingleSets.hashed(texts, config.shingle_words)
    num_bins = config.bands * config.band_bins
    bin_hashes = splitmix64(
        shingle_sets.sketches(num_bins)
        ^ splitmix64(np.arange(num_bins, dtype=np.uint64), seed=1)
    )
    band_hashes = bin_hashes.reshape(-1, config.band_bins).sum(axis=1).view(np.int64)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * config.bands
    return {
        "n_shingles": shingle_sets.sizes,
        "digest": shingle_sets.digests(),
        "bands": pa.ListArray.from_arrays(offsets, band_hashes),
    }


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return (neighbourhood, doc_id) rows such that any two documents that share a band also share a group.

    Each LSH bucket is represented by its smallest doc_id (`leader`). Buckets with the same leader are merged and
    assigned to that leader's own smallest leader, so each text is shuffled about once rather than once per band.
    """
    doc_bands = signatures.selectExpr("doc_id", "explode(bands) AS band")
    buckets = (
        summarize(doc_bands, ["band"], leader="min(doc_id)", size="count(*)")
        .filter("size > 1")
        .drop("size")
    )
    doc_leaders = materialize_compact(
        salted_lookup_join(doc_bands, buckets, ["band"], "inner")
        .select("leader", "doc_id")
        .distinct()
    )
    leader_groups = summarize(
        doc_leaders, ["doc_id"], neighbourhood="min(leader)"
    ).withColumnRenamed("doc_id", "leader")
    return materialize_compact(
        salted_lookup_join(doc_leaders, leader_groups, ["leader"])
        .select("neighbourhood", "doc_id")
        .distinct()
    )


def _join_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each member's text and size, dropping duplicate rows that would otherwise all land in one slice."""
    member_count = members.count()
    candidates = join_id_bitmaps(docs, build_id_bitmaps(members), "left_semi")
    joined = candidates.join(broadcast_if_small(members, member_count), "doc_id")
    with_sizes = materialize_compact(
        joined.selectExpr("*", f"octet_length(text) + {_DOCUMENT_BYTES} AS size")
    )
    return (
        with_sizes
        if with_sizes.count() == member_count
        else materialize_compact(with_sizes.distinct())
    )


def _find_components(
    members: DataFrame, known_edges: DataFrame, config: Similarity
) -> DataFrame:
    """Return (node, component) for every document with a known edge or a match within a candidate group."""
    sliced = _assign_slices(members, ["neighbourhood"], config)
    children_expr = (
        f"sequence(slice * {_CHILD_SLICES} + 1, (slice + 1) * {_CHILD_SLICES})"
    )
    tiles_expr = f"filter(array_append({children_expr}, slice), tile -> tile < slices AND (tile > 0 OR slices = 1))"
    edges = _find_similarity_edges(
        sliced.selectExpr(
            "neighbourhood", f"explode({tiles_expr}) AS tile", "doc_id", "text"
        ),
        config,
    )
    labels = connected_components(edges.union(known_edges))

    labelled = lookup_join(
        sliced.filter("slices > 2"), labels.toDF("doc_id", "component"), ["doc_id"]
    )
    large_group_members = materialize_compact(
        labelled.selectExpr(
            *members.columns, "coalesce(component, doc_id) AS component"
        )
    )
    component_ranges = summarize(
        large_group_members,
        ["neighbourhood"],
        lowest="min(component)",
        highest="max(component)",
    )
    unresolved_groups = materialize_compact(
        component_ranges.filter("lowest != highest").select("neighbourhood")
    )
    if unresolved_groups.isEmpty():
        return labels
    unresolved_members = salted_lookup_join(
        large_group_members, unresolved_groups, ["neighbourhood"], "left_semi"
    )
    return connected_components(
        labels.toDF("a", "b").union(
            _find_similarity_edges(
                _build_candidate_tiles(unresolved_members, config), config
            )
        )
    )


def _assign_slices(
    members: DataFrame, keys: list[str], config: Similarity
) -> DataFrame:
    """Add the slice count of each group and assign each member to a slice by hashing its doc_id."""
    slice_counts = summarize(
        members, keys, slices=f"ceil(sum(size) / {config.slice_bytes})"
    )
    return salted_lookup_join(members, slice_counts, keys).selectExpr(
        "*", "pmod(xxhash64(doc_id), slices) AS slice"
    )


def _build_candidate_tiles(members: DataFrame, config: Similarity) -> DataFrame:
    """Build tiles covering every pair in a candidate group that could connect two components.

    A pair is pruned if both members are in the same component and it is large enough for its own slices, or if neither
    is `typical`. The latter avoids comparing pages that only share boilerplate, or large, loosely similar clusters.
    """
    members = materialize_compact(_with_typicality(members, config))
    component_sizes = summarize(
        members, ["neighbourhood", "component"], component_size="sum(size)"
    )
    classified = salted_lookup_join(
        members, component_sizes, ["neighbourhood", "component"]
    ).selectExpr(
        "neighbourhood",
        f"struct(IF(component_size >= {config.slice_bytes}, component, NULL) AS component, typical) AS kind",
        "doc_id",
        "text",
        "size",
    )
    sliced = materialize_compact(
        _assign_slices(classified, ["neighbourhood", "kind"], config)
    )
    subgroups = sliced.select("neighbourhood", "kind", "slices").distinct()
    subgroup_pairs = subgroups.join(
        subgroups.toDF("neighbourhood", "other", "other_slices"), "neighbourhood"
    ).filter(
        "(kind.typical OR other.typical) AND (kind.component = other.component) IS NOT TRUE"
    )
    slice_pairs = (
        subgroup_pairs.selectExpr("*", "explode(sequence(0L, slices - 1)) AS slice")
        .repartition("neighbourhood", "kind", "slice")
        .selectExpr(
            "neighbourhood",
            "kind",
            "slice",
            "other",
            "explode(sequence(0L, other_slices - 1)) AS other_slice",
        )
    )
    tile_expr = "sort_array(array(struct(kind, slice), struct(other AS kind, other_slice AS slice))) AS tile"
    return sliced.join(slice_pairs, ["neighbourhood", "kind", "slice"]).selectExpr(
        "neighbourhood", tile_expr, "doc_id", "text"
    )


def _with_typicality(members: DataFrame, config: Similarity) -> DataFrame:
    """Keep the members that could match another component and flag those that are `typical` of their group.

    A shingle is exclusive (`own`) if no other component has it. For a cross-component pair, it adds to the union but
    never to the intersection. A match at threshold t therefore needs t / (1 - t) shared shingles per exclusive shingle
    of the two documents combined. Each document must meet that ratio for its own exclusive shingles, and the one with
    fewer must meet twice that ratio. Members that meet twice the ratio are flagged as typical.
    """

    def hash_shingles(texts: pa.Array) -> dict[str, object]:
        shingle_sets = ShingleSets.hashed(texts, config.shingle_words)
        return {
            "all": pa.ListArray.from_arrays(
                lengths_to_offsets(shingle_sets.sizes).astype(np.int32),
                shingle_sets.shingles.view(np.int64),
            )
        }

    keys = ["neighbourhood", "shingle"]
    shingle_hashes = map_texts(hash_shingles, "all ARRAY<BIGINT>")["all"]
    shingle_sets = members.select(
        "neighbourhood", "component", "doc_id", shingle_hashes.alias("shingles")
    )
    occurrences = shingle_sets.selectExpr(
        "* EXCEPT (shingles)",
        "size(shingles) AS set_size",
        "explode(shingles) AS shingle",
    )
    component_ranges = summarize(
        occurrences, keys, lowest="min(component)", highest="max(component)"
    )
    shared_shingles = broadcast_if_small(
        materialize_compact(component_ranges.filter("lowest != highest").select(*keys))
    )
    shared_occurrences = salted_lookup_join(
        occurrences, shared_shingles, keys, "left_semi"
    )
    shingle_counts = summarize(
        shared_occurrences,
        ["neighbourhood", "doc_id"],
        shared="count(*)",
        own="min(set_size) - count(*)",
    )
    numerator, denominator = config.ratio
    return (
        lookup_join(members, shingle_counts, ["neighbourhood", "doc_id"], "inner")
        .filter(f"shared * {denominator - numerator} >= own * {numerator}")
        .selectExpr(
            *members.columns,
            f"shared * {denominator - numerator} >= 2 * own * {numerator} AS typical",
        )
    )


def _find_similarity_edges(tiles: DataFrame, config: Similarity) -> DataFrame:
    """Compute exact Jaccard matches per tile and link each document to the smallest doc_id in its local component."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        shingle_sets = ShingleSets.numbered(tile["text"], config.shingle_words)
        intersections, (numerator, denominator) = shingle_sets.overlaps(), config.ratio
        unions = shingle_sets.sizes[:, None] + shingle_sets.sizes - intersections
        min_ids = ids[
            _label_components(
                (intersections * denominator >= unions * numerator)
                & (intersections > 0)
            )
        ]
        return pa.table({"a": min_ids[min_ids != ids], "b": ids[min_ids != ids]})

    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "neighbourhood", "tile"
    )
    return repartitioned.groupBy("neighbourhood", "tile").applyInArrow(
        find_tile_edges, "a BIGINT, b BIGINT"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its component, given a small symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    for node in np.flatnonzero(adjacency.sum(axis=1) > 1):
        frontier = [node] if labels[node] == node else []
        while len(frontier):
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (labels != node)
            )
            labels[frontier] = node
    return labels
