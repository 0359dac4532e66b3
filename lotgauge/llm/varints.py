"""Varint encoding (seven bits per byte) of non-negative integer sequences, so each is shuffled as one binary value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lotgauge.llm.text import counts_to_offsets, utf8_bytes


def pack(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Varint-encode ``values`` into a binary array whose element ``i`` holds the next ``counts[i]`` integers."""
    sizes = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = counts_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        remaining = np.flatnonzero(has_continuation)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    row_offsets = offsets[counts_to_offsets(counts)].astype(np.int32)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(row_offsets), pa.py_buffer(data)]
    )


def unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints, returning all integers in order and the number of integers in each binary value."""
    if not len(packed):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, offsets = utf8_bytes(packed.combine_chunks().cast(pa.binary()))
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for bytes_from_end in range(1, sizes.max(initial=0)):
        remaining = np.flatnonzero(sizes > bytes_from_end)
        values[remaining] = (
            values[remaining] << 7 | data[ends[remaining] - bytes_from_end] & 127
        )
    return values, np.diff(np.searchsorted(ends, offsets))
