"""Hashes of words and of runs of words, and their packing into rows for a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` word hashes, by its start."""
    n = max(0, len(words) - length + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(length if n else 0):
        hashes = hashes * MIX + words[i:i + n]
    return (hashes ^ (hashes >> np.uint64(29))) * MIX


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` that begins at one of ``starts``."""
    ends = np.append(starts, len(values)) * values.itemsize
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """All numbers of a binary column, one value after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
