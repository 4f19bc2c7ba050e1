"""Greedy packing of ordered rows into chunks of bounded size.

Each chunk boundary depends on the previous one, so packing is sequential. A sliced series is still packed in
parallel: each slice precomputes its outcome for every possible entry state, a small pass per series chains these
outcomes, and each slice is then packed from its actual entry state.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.operators.joins import lookup_join
from millrace.operators.ordered import OrderSpec
from millrace.operators.series import repartition_and_sort, map_series
from millrace.schemas import as_struct

_ENTRY_STATE_SCHEMA = "open_chunk BIGINT, open_size BIGINT"
_OUTCOMES_SCHEMA = (
    "head_sizes ARRAY<BIGINT>, chunks_opened ARRAY<BIGINT>, left_open ARRAY<BIGINT>"
)


def number_chunks(
    rows: DataFrame, order: OrderSpec, size: str, limit: int
) -> DataFrame:
    """Add a zero-based chunk_no per series. A row starts a new chunk if it would push the open one over the limit."""
    if order.slice:
        with_state = lookup_join(
            rows, _compute_entry_states(rows, order, size, limit), order.group
        )
    else:
        with_state = rows.selectExpr(
            "*", "-1L AS open_chunk", f"{limit + 1}L AS open_size"
        )
    pack = partial(_pack, columns=rows.columns, size=size, limit=limit)
    return repartition_and_sort(with_state, order.group, order.by).mapInArrow(
        pack, as_struct(rows.schema, "chunk_no BIGINT")
    )


def _pack(
    batches: Iterator[pa.RecordBatch], columns: list[str], size: str, limit: int
) -> Iterator[pa.RecordBatch]:
    chunk_no = chunk_size = 0
    for batch in batches:
        is_first = batch["is_first"].to_numpy(zero_copy_only=False)
        prefix_sums = _prefix_sums(batch[size].to_numpy())
        starts = np.union1d(0, np.flatnonzero(is_first))
        ends = np.append(starts[1:], len(batch))
        open_chunks, open_sizes = (
            batch[name].to_numpy()[starts] for name in ("open_chunk", "open_size")
        )
        if not is_first[0]:
            open_chunks[0], open_sizes[0] = chunk_no, chunk_size

        # In each series, the first row that overflows starts a chunk. Pointer jumping from there finds the later starts.
        overflows = np.maximum(
            np.searchsorted(
                prefix_sums, prefix_sums[starts] + limit - open_sizes, "right"
            )
            - 1,
            starts,
        )
        is_chunk_start = np.zeros(len(batch) + 1, bool)
        jumps = _find_next_chunk_starts(prefix_sums, limit)
        is_chunk_start[overflows[overflows < ends]] = True
        jumps[:-1][jumps[:-1] >= np.repeat(ends, ends - starts)] = len(batch)
        while jumps.min() < len(batch):
            is_chunk_start[jumps[is_chunk_start]] = True
            jumps = jumps[jumps]

        chunks_opened = _prefix_sums(is_chunk_start[:-1])
        chunk_numbers = chunks_opened[1:] + np.repeat(
            open_chunks - chunks_opened[starts], ends - starts
        )
        last_start = np.flatnonzero(is_chunk_start[:-1]).max(initial=starts[-1])
        chunk_no = chunk_numbers[-1]
        chunk_size = (
            prefix_sums[-1]
            - prefix_sums[last_start]
            + (0 if is_chunk_start[last_start] else open_sizes[-1])
        )
        yield batch.select(columns).append_column("chunk_no", pa.array(chunk_numbers))


def _compute_entry_states(
    rows: DataFrame, order: OrderSpec, size: str, limit: int
) -> DataFrame:
    """Return the number and size of the chunk that is open at the start of each slice."""
    group_keys = order.group

    def summarize_slice(slice_table: pa.Table) -> pa.Table:
        outcomes = _compute_packing_outcomes(slice_table[size].to_numpy(), limit)
        return pa.table(
            {name: slice_table[name][:1] for name in group_keys}
            | {name: [values] for name, values in outcomes.items()}
        )

    def propagate_states(slices: pa.Table) -> pa.Table:
        chunk_no, chunk_size = -1, limit + 1
        states = {"open_chunk": [], "open_size": []}
        for outcomes in slices.drop_columns(group_keys).to_pylist():
            states["open_chunk"].append(chunk_no)
            states["open_size"].append(chunk_size)
            fit_count = bisect_right(outcomes["head_sizes"], limit - chunk_size)
            if chunks_opened := outcomes["chunks_opened"][fit_count]:
                chunk_no = chunk_no + chunks_opened
                chunk_size = outcomes["left_open"][fit_count]
            else:
                chunk_size += outcomes["head_sizes"][-1]
        return pa.table({name: slices[name] for name in group_keys} | states)

    key_schema = rows.select(*group_keys).schema
    slice_outcomes = map_series(
        rows,
        group_keys,
        order.by,
        summarize_slice,
        as_struct(key_schema, _OUTCOMES_SCHEMA),
    )
    return map_series(
        slice_outcomes,
        order.keys,
        [order.slice],
        propagate_states,
        as_struct(key_schema, _ENTRY_STATE_SCHEMA),
    )


def _compute_packing_outcomes(sizes: np.ndarray, limit: int) -> dict[str, np.ndarray]:
    """Compute the packing outcome when the first k rows go into the open chunk, for every k that fits in a chunk."""
    prefix_sums = _prefix_sums(sizes)
    indices = np.arange(len(sizes) + 1)
    next_starts = _find_next_chunk_starts(prefix_sums, limit)
    # Pointer jumping maps each row to the start of the last chunk and counts the chunks in between.
    jumps = np.where(next_starts < len(sizes), next_starts, indices)
    hop_counts = (jumps != indices).astype(np.int64)
    while hop_counts[jumps].any():
        hop_counts = hop_counts + hop_counts[jumps]
        jumps = jumps[jumps]
    num_outcomes = np.searchsorted(prefix_sums, limit, "right")
    return {
        "head_sizes": prefix_sums[1:num_outcomes],
        "chunks_opened": (hop_counts + (indices < len(sizes)))[:num_outcomes],
        "left_open": prefix_sums[-1] - prefix_sums[jumps[:num_outcomes]],
    }


def _prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the grand total."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _find_next_chunk_starts(prefix_sums: np.ndarray, limit: int) -> np.ndarray:
    """For a chunk starting at each row, return the index where the next one starts. The end index maps to itself."""
    indices = np.arange(len(prefix_sums))
    return np.minimum(
        np.maximum(
            np.searchsorted(prefix_sums, prefix_sums + limit, "right") - 1, indices + 1
        ),
        indices[-1],
    )
