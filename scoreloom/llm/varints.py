"""LEB128 varint encoding of 64-bit integers: seven bits per byte, so most counts take one byte."""

import numpy as np

from scoreloom.llm.arrays import Ragged, lengths_to_offsets


def pack(*columns: np.ndarray) -> Ragged:
    """Encode integer columns as varints, returning one byte sequence per row."""
    values = (
        np.column_stack(columns).astype(np.int64, copy=False).ravel().view(np.uint64)
    )
    sizes = np.ones(len(values), np.uint8)
    multibyte_indices = np.flatnonzero(values > 127)
    remaining = values[multibyte_indices] >> 7
    sizes[multibyte_indices] += np.searchsorted(
        2 ** np.arange(0, 63, 7, np.uint64), remaining, "right"
    ).astype("u1")
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[multibyte_indices]
    data[offsets[:-1]] = values.astype(np.uint8)
    while len(remaining):
        data[positions] |= 128
        data[positions + 1] = remaining.astype(np.uint8)
        pending = np.flatnonzero(remaining > 127)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    return Ragged(data, offsets[:: len(columns)])


def unpack(data: np.ndarray) -> np.ndarray:
    """Decode the varints written by `pack` into a flat array in row-major order."""
    is_last_byte = data < 128
    values = data[is_last_byte].astype(np.int64)
    continuation_positions = np.flatnonzero(~is_last_byte)
    penultimate_indices = np.flatnonzero(is_last_byte[continuation_positions + 1])
    positions = continuation_positions[penultimate_indices]
    multibyte_indices = positions - penultimate_indices
    while len(multibyte_indices):
        values[multibyte_indices] = (
            values[multibyte_indices] << 7 | data[positions] & 127
        )
        pending = np.flatnonzero(data[positions - 1] > 127)
        multibyte_indices = multibyte_indices[pending]
        positions = positions[pending] - 1
    return values
