"""Deduplicate passages across documents, using a count-min sketch (Cormode and Muthukrishnan) as a prefilter.

A single shuffle hash-partitions documents into blocks of a few megabytes. Three passes reuse its output:

1. Each block builds a sketch of its distinct windows. The sketch grows with the corpus, so it is sharded rather than
   held in one place. One task per shard merges the partial sketches and estimates each window's count.
2. Each block emits only the windows with an estimated count of at least two. Count-min never underestimates, so these
   candidates include every window shared with another block. They are grouped by 128-bit fingerprint to find the
   lowest doc_id for each.
3. Each block removes the windows that occur in an earlier document, whether in another block or its own.

Windows are deduplicated within each block before they are shuffled, so even a passage that appears in a third of the
corpus does not become a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm import varbyte
from millrace.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    starts_run,
    rolling_hashes,
)
from millrace.llm.frames import select_texts
from millrace.llm.words import TokenizedTexts
from millrace.runtime import get_shuffle_partitions

_MIN_BLOCK_BYTES = 128 << 10
_BYTES_PER_WINDOW = 6
_LINE_CELLS = 256

_MESSAGE_SCHEMA = (
    "block BIGINT, shard BIGINT, entries BIGINT, control BINARY, data BINARY"
)
_RANGES_TYPE = "ARRAY<STRUCT<start BIGINT, end BIGINT>>"
_RESULT_SCHEMA = f"doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed {_RANGES_TYPE}, text STRING"


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    depth: int = 2,
    cells_per_window: float = 12,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove all words covered by a `width`-word window that also occurs in a document with a lower doc_id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on the original text,
    before any removal. Returns one row per input row with doc_id, n_words, n_removed, removed (half-open ranges of word
    indices) and text (the remaining words joined by spaces). Null text is treated as empty. Repeats within a document
    are kept, including across rows that share a doc_id. A null doc_id sorts last, and other columns are ignored.

    The sketch has `depth` rows of `cells_per_window` counters per window. Its size affects performance, not results.
    """
    if width < 1 or not 1 <= depth <= 8:
        raise ValueError(
            "A window needs at least one word, and a sketch from one to eight rows."
        )
    docs, partition_count = select_texts(docs), get_shuffle_partitions(
        docs.sparkSession
    )
    total_bytes = docs.selectExpr("sum(octet_length(text) + 1)").first()[0] or 1
    block_count = max(
        ceil(total_bytes / block_bytes),
        min(partition_count, ceil(total_bytes / _MIN_BLOCK_BYTES)),
    )
    job = _SubstringDedupJob(
        width,
        depth,
        block_count,
        ceil(cells_per_window * total_bytes / _BYTES_PER_WINDOW / block_count),
    )
    partitioned = docs.selectExpr(
        "*", f"pmod(xxhash64(doc_id, text), {block_count}) AS block"
    ).repartition(partition_count, "block")

    blocks = partitioned.groupBy("block")
    sketches = blocks.applyInArrow(
        lambda block: job.sketch(block), f"{_MESSAGE_SCHEMA}, places BINARY"
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda shard: job.merge(shard), _MESSAGE_SCHEMA
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, sketch_hits: job.candidates(block, sketch_hits),
        f"{_MESSAGE_SCHEMA}, high BINARY, low BINARY, docs BINARY",
    )
    duplicate_windows = candidates.groupBy("shard").applyInArrow(
        lambda shard: _find_duplicate_windows(shard), _MESSAGE_SCHEMA
    )
    return blocks.cogroup(duplicate_windows.groupBy("block")).applyInArrow(
        lambda block, duplicates: job.cut(block, duplicates), _RESULT_SCHEMA
    )


class _Block:
    """A block's distinct windows, indexed in fingerprint order so that indices do not depend on row order."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.number = rows["block"][0].as_py()
        self.words = TokenizedTexts.of(rows["text"])
        starts, doc_indices = self.words.windows(width)
        high, low = (
            rolling_hashes(self.words.hashes(seed), width).take(starts)
            for seed in (1, 2)
        )
        order, is_first = _group_fingerprints(high, low)
        distinct_indices = order[is_first]
        self.high = high.take(distinct_indices)
        self.low = low.take(distinct_indices)
        # One entry per occurrence of a window.
        self.starts = starts.take(order)
        self.windows = np.cumsum(is_first, dtype=np.int32) - 1
        self.docs = (
            rows["doc_id"].fill_null(2**63 - 1).to_numpy().take(doc_indices.take(order))
        )
        self.first_docs = np.minimum.reduceat(self.docs, np.flatnonzero(is_first))


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Parameters and per-group functions for each pass. A sketch shard has `depth` rows of `row_cells` counters.

    The sketch uses a blocked layout: a window maps to the same line of `_LINE_CELLS` counters in every row, with an
    independently hashed offset within that line.
    """

    width: int
    depth: int
    shards: int
    row_cells: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a block's sparse sketch: each window's cell in the first row and its line offsets in the others."""
        block = _Block(rows, self.width)
        shards, cells = self._first_cells(block)
        line_offsets = block.low.view(np.uint8).reshape(-1, 8)[:, : self.depth - 1]
        return _encode_messages(
            np.full(len(cells), block.number), shards, cells, places=line_offsets
        )

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Merge one shard's partial sketches and return each block's windows with an estimated count above one."""
        blocks, shards, cells = _entries(sketches)
        line_offsets = _decode_payload(sketches["places"], np.uint8).reshape(
            len(cells), -1
        )
        estimates = np.full(len(cells), len(cells))
        for row in (
            cells,
            *(cells - cells % _LINE_CELLS + offset for offset in line_offsets.T),
        ):
            counters = np.zeros(self.row_cells + _LINE_CELLS, np.uint32)
            np.add.at(counters, row, np.uint32(1))
            estimates = np.minimum(estimates, counters.take(row))
        is_candidate = estimates > 1
        ranks = concat_ranges(0, sketches["entries"].to_numpy())
        return _encode_messages(
            blocks[is_candidate], shards[is_candidate], ranks[is_candidate]
        )

    def candidates(self, rows: pa.Table, sketch_hits: pa.Table) -> pa.Table:
        """Return the fingerprint and lowest local doc_id of each window that may also occur in another block."""
        block, (blocks, shards, ranks) = _Block(rows, self.width), _entries(sketch_hits)
        windows = np.searchsorted(self._first_cells(block)[0], shards) + ranks
        return _encode_messages(
            blocks,
            shards,
            windows,
            high=block.high[windows],
            low=block.low[windows],
            docs=block.first_docs[windows],
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove windows that occur in an earlier document from a block's documents."""
        block = _Block(rows, self.width)
        words = block.words
        is_duplicate = np.zeros(len(block.high), bool)
        is_duplicate[_entries(duplicates)[2]] = True
        starts = block.starts[
            is_duplicate.take(block.windows)
            | (block.docs > block.first_docs.take(block.windows))
        ]
        keep_mask = np.ones(len(words.codes), bool)
        for offset in range(self.width):
            keep_mask[starts + offset] = False
        offsets = lengths_to_offsets(keep_mask)[words.offsets]
        kept_words = pa.ListArray.from_arrays(
            offsets.astype(np.int32), words.vocabulary.take(words.codes[keep_mask])
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(offsets),
                "removed": _build_word_ranges(words, np.flatnonzero(~keep_mask)),
                "text": pc.binary_join(kept_words, b" ").view(pa.string()),
            }
        )

    def _first_cells(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's shard and first-row cell. The pairs follow fingerprint order, so no sort is needed."""
        hashes_per_cell = np.uint64(2**64 // (self.shards * self.row_cells) + 1)
        return np.divmod((block.high // hashes_per_cell).view(np.int64), self.row_cells)


def _find_duplicate_windows(candidates: pa.Table) -> pa.Table:
    """Group one shard's candidates by fingerprint and return each block's windows that occur in an earlier document."""
    high, low, doc_ids = (
        _decode_payload(candidates[name], np.int64) for name in ("high", "low", "docs")
    )
    order, is_first = _group_fingerprints(high, low)
    is_duplicate = np.empty(len(doc_ids), bool)
    is_duplicate[order] = (
        doc_ids[order]
        > np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]
    )
    return _encode_messages(*(column[is_duplicate] for column in _entries(candidates)))


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints and a mask marking the start of each group in sorted order."""
    order = np.argsort(high)
    is_first = starts_run(high.take(order))
    if (starts_run(low.take(order)) & ~is_first).any():
        order = np.lexsort((low, high))
        is_first = starts_run(high[order], low[order])
    return order, is_first


def _build_word_ranges(words: TokenizedTexts, positions: np.ndarray) -> pa.Array:
    """Collapse sorted positions in the flattened word array into half-open word ranges for each text."""
    text_indices = words.owners[positions]
    run_starts = np.flatnonzero(
        starts_run(positions - np.arange(len(positions)), text_indices)
    )
    starts = positions[run_starts] - words.offsets[text_indices[run_starts]]
    ranges = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(positions))], ["start", "end"]
    )
    offsets = lengths_to_offsets(
        np.bincount(text_indices[run_starts], minlength=len(words.counts))
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ranges)


def _encode_messages(
    blocks: np.ndarray, shards: np.ndarray, indices: np.ndarray, **payloads: np.ndarray
) -> pa.Table:
    """Encode entries as one row per (block, shard) run. Indices are delta-encoded and must be sorted within a run."""
    run_starts = np.flatnonzero(starts_run(blocks, shards))
    offsets = np.append(run_starts, len(indices))
    deltas = np.diff(indices, prepend=0)
    deltas[run_starts] = indices[run_starts]
    control, data = varbyte.encode(deltas, np.diff(offsets))
    columns = {
        "block": blocks[run_starts],
        "shard": shards[run_starts],
        "entries": np.diff(offsets),
    }
    columns |= {"control": control, "data": data}
    for name, values in payloads.items():
        columns[name] = to_binary_array(
            values.flatten(), offsets * prod(values.shape[1:])
        )
    return pa.table(columns)


def _entries(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode messages into the block, shard and index of each entry."""
    counts = messages["entries"].to_numpy()
    prefix_sums = lengths_to_offsets(
        varbyte.decode(messages["control"], messages["data"], counts).astype(np.int64)
    )
    blocks, shards = (
        np.repeat(messages[name].to_numpy(), counts) for name in ("block", "shard")
    )
    return (
        blocks,
        shards,
        prefix_sums[1:]
        - np.repeat(prefix_sums[lengths_to_offsets(counts)[:-1]], counts),
    )


def _decode_payload(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].view(dtype)
