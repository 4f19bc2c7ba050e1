"""NumPy idioms that the operators share inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def starts_run(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The value and extent of each run of equal integers."""
    bounds = [*np.flatnonzero(starts_run(values)).tolist(), len(values)]
    for start, end in zip(bounds, bounds[1:]):
        yield int(values[start]), slice(start, end)


def cumcount(values: np.ndarray) -> np.ndarray:
    """How many earlier elements equal each element."""
    order = np.argsort(values, kind="stable")
    places = np.arange(len(values))
    ranks = np.empty_like(places)
    ranks[order] = places - np.maximum.accumulate(places * starts_run(values[order]))
    return ranks


def find_sorted(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted key, or -1 where it is absent."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[places] == wanted, places, -1)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one with SplitMix64, differently for each seed."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Deal unsigned 64-bit hashes evenly into buckets, keeping their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, by the place of the first. Each step doubles the width covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = splitmix64(hashes[:-step], covered) + hashes[step:]
        covered += step
    return hashes


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each run of an array, sharing its memory."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offsets of its values in them. A null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
