"""Byte-aligned variable-length integers with separate control bytes (Stream VByte: Lemire, Kurz and Rupp, 2018).

A value takes one to four little-endian data bytes. Each control byte gives the sizes, less one, of four values, two
bits each and the first in the lowest bits. Every run is filled up with zeros to a whole control byte, so it can be
decoded alone.
"""

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

_VALUE_DTYPE = np.dtype("<u4")
_VALUE_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_DATA_BYTES = _VALUE_SIZES.sum(axis=1)
_STORED_BYTE_MASK = (np.arange(4) < _VALUE_SIZES[:, :, None]).reshape(256, 16)
"""For each control byte, a mask of which of its four values' 16 bytes are stored in the data stream."""


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The control bytes and the data bytes of each of consecutive runs of values."""
    padding = -counts % 4
    padded = np.insert(
        values.astype(_VALUE_DTYPE, copy=False),
        np.repeat(np.cumsum(counts), padding),
        0,
    )
    codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )
    offsets = lengths_to_offsets((counts + padding) // 4)
    return to_binary_array(control, offsets), to_binary_array(
        data, lengths_to_offsets(_DATA_BYTES.take(control))[offsets]
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode runs into one concatenated array. Raises ValueError if the three arguments are inconsistent."""
    (control, offsets), (data, data_offsets), padding = (
        get_bytes_and_offsets(control),
        get_bytes_and_offsets(data),
        -counts % 4,
    )
    if not (
        np.array_equal(np.diff(offsets), (counts + padding) // 4)
        and np.array_equal(
            lengths_to_offsets(_DATA_BYTES.take(control))[offsets], data_offsets
        )
    ):
        raise ValueError("The control bytes do not describe these data bytes.")
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    return np.delete(
        padded.view(_VALUE_DTYPE), concat_ranges(4 * offsets[1:] - padding, padding)
    )
