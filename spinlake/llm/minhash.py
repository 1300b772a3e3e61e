"""Shingle sets and one-permutation MinHash signatures, computed on executors.

One-permutation hashing is from Li, Owen and Zhang (NIPS 2012), optimal densification from Shrivastava (ICML 2017).
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    chain,
    is_ascii_whitespace,
    mix_hash,
    hash_runs,
    find_run_starts,
    reduce_sliding_windows,
    utf8_bytes,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 16


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of each text's ``shingle_size``-word shingles. A shorter text is one shingle."""
    data, bounds = utf8_bytes(pc.ascii_lower(texts))
    in_word = ~is_ascii_whitespace(data)
    word_starts = find_run_starts(in_word, bounds)
    word_hashes = hash_runs(data, in_word, word_starts)
    shingles = reduce_sliding_windows(word_hashes, shingle_size, chain)
    shingle_sets = [
        (
            _sorted_unique(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else reduce_sliding_windows(word_hashes[start:end], end - start, chain)
        )
        for start, end in pairwise(np.searchsorted(word_starts, bounds).tolist())
    ]
    return RaggedArray(
        np.concatenate(shingle_sets),
        sizes_to_bounds(np.fromiter(map(len, shingle_sets), np.int64)),
    )


def compute_set_digests(shingle_sets: RaggedArray) -> pa.Array:
    """Compute a 16-byte digest of each set. Equal sets have equal digests."""
    hashes = mix_hash(shingle_sets.values)
    prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
    np.cumsum(np.column_stack([hashes, mix_hash(hashes)]), axis=0, out=prefix_sums[1:])
    return pa.array(
        [row.tobytes() for row in np.diff(prefix_sums[shingle_sets.bounds], axis=0)],
        pa.binary(),
    )


def compute_signatures(shingle_sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``num_bins`` values for each set.

    Two sets match in a bin with probability equal to their Jaccard similarity. A single permutation assigns shingles
    to bins, and each bin keeps its minimum hash. Each empty bin probes other bins in its own pseudorandom order, which
    is the same for all sets, and copies the first non-empty one.
    """
    permuted = mix_hash(shingle_sets.values)
    min_hashes = np.full((len(shingle_sets.bounds) - 1, num_bins), _EMPTY_BIN)
    np.minimum.at(
        min_hashes.ravel(),
        shingle_sets.owners() * num_bins
        + ((permuted >> 32) * num_bins >> 32).view(np.int64),
        permuted,
    )

    signatures = min_hashes.copy()
    rows, empty_bins = np.nonzero(
        (min_hashes == _EMPTY_BIN) & (shingle_sets.sizes() > 0)[:, None]
    )
    for attempt in count(0, _PROBE_BATCH_SIZE):
        if not len(rows):
            return signatures
        probes = (
            mix_hash(
                np.arange(num_bins)[:, None] << 32
                | np.arange(attempt, attempt + _PROBE_BATCH_SIZE)
            )
            % num_bins
        )
        candidates = min_hashes[rows[:, None], probes[empty_bins]]
        signatures[rows, empty_bins] = fill_values = candidates[
            np.arange(len(rows)), (candidates != _EMPTY_BIN).argmax(axis=1)
        ]
        rows = rows[fill_values == _EMPTY_BIN]
        empty_bins = empty_bins[fill_values == _EMPTY_BIN]


def compute_band_buckets(signatures: np.ndarray, num_bands: int) -> RaggedArray:
    """Hash each band of each signature to an LSH bucket. Different bands never share a bucket."""
    num_rows, num_bins = signatures.shape
    bin_hashes = mix_hash(signatures ^ mix_hash(np.arange(num_bins)))
    return RaggedArray(
        bin_hashes.reshape(num_rows * num_bands, num_bins // num_bands).sum(axis=1),
        np.arange(num_rows + 1) * num_bands,
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]
