"""Flat NumPy representations of text, and executor-side hashing helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process about this many bytes of text at a time, so their 64-bit working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 16

# Odd multipliers from SplitMix64.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    byte_offsets = sizes_to_bounds(pc.binary_length(texts).to_numpy() + 1)[:-1]
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return (slice(*pair) for pair in pairwise([*chunk_starts, len(texts)]))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``chunk_bytes`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunks(batch["text"], chunk_bytes)
    )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each value in a string or binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def code_points(texts: list[str]) -> RaggedArray:
    """Return the Unicode code points of each text."""
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        values, sizes_to_bounds(np.fromiter(map(len, texts), np.int64, len(texts)))
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a deterministic pseudo-random permutation of the 64-bit integers."""
    hashes = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each pair of 64-bit integers into an order-sensitive hash."""
    hashes = first * _FIRST
    hashes ^= hashes >> 29
    hashes += second
    hashes *= _SECOND
    return hashes


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes, combining possibly overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_starts(rows: RaggedArray, width: int) -> RaggedArray:
    """Return the start offset of every window of ``width`` values that fits within a single row."""
    window_counts = np.maximum(rows.sizes() - width + 1, 0)
    return RaggedArray(
        concat_ranges(rows.bounds[:-1], window_counts), sizes_to_bounds(window_counts)
    )


def find_run_starts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the start index of each run of true values in ``mask``. Runs are split at ``bounds``."""
    previous_in_run = np.concatenate([[False], mask])
    previous_in_run[bounds] = False
    return np.flatnonzero(mask & ~previous_in_run[:-1])


def hash_runs(symbols: np.ndarray, mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the symbols in each run."""
    if not len(starts):
        return np.empty(0, np.uint64)
    positions = concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(symbols))
    )
    symbol_hashes = mix_hash(positions << 32 | symbols[starts[0] :])
    symbol_hashes *= mask[starts[0] :]
    return np.add.reduceat(symbol_hashes, starts - starts[0])


def is_ascii_whitespace(symbols: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the symbols that are ASCII whitespace."""
    return (symbols == 32) | ((symbols >= 9) & (symbols <= 13))
