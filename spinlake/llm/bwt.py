"""Disk-backed, column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many strings.

Implements Bauer, Cox and Rosone (Theoretical Computer Science, 2013), with the LCP extension of Cox, Garofalo,
Rosone and Sciortino (Journal of Discrete Algorithms, 2016). The table has one row per suffix, in sorted order,
holding the symbol that precedes the suffix and its LCP with the previous row. Each round inserts one suffix per
string, one symbol longer than in the previous round. A single sequential pass reads the previous table, writes the
next one, and computes the insertion positions for the following round.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from spinlake.llm.arrays import RaggedArray, sizes_to_bounds

# Each pass holds 2**BLOCK_BITS rows in memory at a time.
BLOCK_BITS = 17

_LOW_32_MASK = (1 << 32) - 1


class SpillFiles(NamedTuple):
    """The directory where a task spills its table between rounds."""

    system: fs.FileSystem
    folder: str

    def create(self, round_index: int) -> pa.NativeFile:
        """Open a round's spill file for writing."""
        return self.system.open_output_stream(
            f"{self.folder}/round-{round_index}", compression=None
        )

    @contextmanager
    def consume(self, round_index: int) -> Iterator[pa.NativeFile]:
        """Open a round's spill file for reading and delete it afterwards."""
        with self.system.open_input_stream(
            f"{self.folder}/round-{round_index}", compression=None
        ) as stream:
            yield stream
        self.system.delete_file(f"{self.folder}/round-{round_index}")


class _BitLayout(NamedTuple):
    """Packed row layout: the low ``prefix_bits`` hold the LCP, capped at ``cap``, and the high bits hold the symbol."""

    alphabet: int
    cap: int
    prefix_bits: int
    block_rows: int

    def row_type(self) -> np.dtype:
        return np.min_scalar_type(self.alphabet << self.prefix_bits)


class _Insertions(NamedTuple):
    """One round's changes: ``suffixes`` to insert at ``rows``, and new LCPs (``prefixes``) for ``touched`` rows."""

    rows: np.ndarray
    suffixes: np.ndarray
    touched: np.ndarray
    prefixes: np.ndarray


@contextmanager
def round_files(parent: str) -> Iterator[SpillFiles]:
    """Create a unique temporary spill directory under the URI ``parent``, so that a retried task starts clean."""
    filesystem, parent_path = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", parent).replace(" ", "%20")
    )
    files = SpillFiles(filesystem, f"{parent_path}/rounds-{uuid.uuid4().hex}")
    filesystem.create_dir(files.folder)
    try:
        yield files
    finally:
        filesystem.delete_dir(files.folder)


def find_longest_matches(
    strings: RaggedArray,
    max_length: int,
    files: SpillFiles,
    block_bits: int = BLOCK_BITS,
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each byte, capped at ``max_length``."""
    # Symbol 0 is a sentinel that delimits every string and never matches.
    text = np.insert(strings.values + np.uint16(1), strings.bounds, 0)
    longest_first = np.argsort(-strings.sizes(), kind="stable")
    sizes = strings.sizes()[longest_first]
    ends = strings.bounds[1:][longest_first] + longest_first + 1
    layout = _BitLayout(
        int(text.max()) + 1, max_length, max_length.bit_length(), 1 << block_bits
    )

    bwt, lcp = np.divmod(
        _build_table(text, ends, sizes, layout, files), 1 << layout.prefix_bits
    )
    match_lengths = np.zeros(len(text), lcp.dtype)
    match_lengths[_build_suffix_array(bwt, ends, sizes)] = np.maximum(
        lcp, np.roll(lcp, -1)
    )
    return match_lengths[text != 0]


def _build_table(
    text: np.ndarray,
    ends: np.ndarray,
    sizes: np.ndarray,
    layout: _BitLayout,
    files: SpillFiles,
) -> np.ndarray:
    """Build the packed BWT/LCP table.

    Shorter strings start in later rounds and all strings finish together, which keeps the early tables small.
    """
    new_strings_per_round = np.bincount(sizes)[::-1]
    pending = _Insertions(*np.empty((4, 0), np.int64))
    num_started = 0
    num_rows = 0
    files.create(0).close()
    for round_index, num_new in enumerate(new_strings_per_round):
        # Empty suffixes sort first, in the order their strings were added.
        empty_suffix_rows = np.arange(num_started, num_started + num_new)
        num_started += num_new
        rows = np.concatenate([empty_suffix_rows, pending.rows + num_started])
        suffixes = np.concatenate([ends[empty_suffix_rows], pending.suffixes])
        insertions = _Insertions(
            rows, suffixes, pending.touched + num_started, pending.prefixes
        )
        num_rows += len(rows)
        scanner = _InsertionScanner(layout)
        with files.consume(round_index) as source, files.create(
            round_index + 1
        ) as sink:
            for block, new_rows, new_suffixes in _merge_blocks(
                source, insertions, text, num_rows, layout
            ):
                sink.write(block)
                scanner.read(block, new_rows, new_suffixes)
        pending = scanner.next_insertions()
    with files.consume(len(new_strings_per_round)) as final_file:
        return np.frombuffer(
            final_file.read(num_rows * layout.row_type().itemsize), layout.row_type()
        )


def _merge_blocks(
    source: pa.NativeFile,
    insertions: _Insertions,
    text: np.ndarray,
    num_rows: int,
    layout: _BitLayout,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge ``insertions`` into the previous table, yielding each block with its new row offsets and their suffixes."""
    block_rows = layout.block_rows
    row_type = layout.row_type()
    lcp_bits = layout.prefix_bits
    for start in range(0, num_rows, block_rows):
        insert_slice = slice(*insertions.rows.searchsorted((start, start + block_rows)))
        new_rows = insertions.rows[insert_slice] - start
        new_suffixes = insertions.suffixes[insert_slice]
        block = np.empty(min(block_rows, num_rows - start), row_type)
        is_existing = np.ones(len(block), bool)
        is_existing[new_rows] = False
        block[is_existing] = np.frombuffer(
            source.read((len(block) - len(new_rows)) * row_type.itemsize), row_type
        )
        block[new_rows] = text[new_suffixes - 1].astype(row_type) << lcp_bits

        update_slice = slice(
            *insertions.touched.searchsorted((start, start + block_rows))
        )
        updated_rows = insertions.touched[update_slice] - start
        block[updated_rows] = (
            block[updated_rows] >> lcp_bits << lcp_bits
            | insertions.prefixes[update_slice]
        )
        yield block, new_rows, new_suffixes


class _SymbolRuns:
    """Runs of equal symbols in a block, with ids ordered by symbol and then position. Each new row is its own run.

    The BWT of similar strings has several times fewer runs than rows, so only the runs are sorted. ``edges`` holds
    each symbol's first run id, and ``rows_before`` holds the total row count of all runs with smaller ids.
    """

    def __init__(self, bwt: np.ndarray, new_rows: np.ndarray, alphabet_size: int):
        is_boundary = np.ones(len(bwt) + 1, bool)
        np.not_equal(bwt[1:], bwt[:-1], out=is_boundary[1:-1])
        is_boundary[new_rows] = is_boundary[new_rows + 1] = True
        self._bounds = np.flatnonzero(is_boundary)
        symbols = bwt.take(self._bounds[:-1])
        self._order = symbols.argsort(kind="stable")
        self.edges = symbols.searchsorted(
            np.arange(alphabet_size + 1, dtype=bwt.dtype), sorter=self._order
        )
        self.rows_before = sizes_to_bounds(np.diff(self._bounds).take(self._order))

    def starts(self, run_ids: np.ndarray) -> np.ndarray:
        """Return the first row of each given run."""
        return self._bounds[self._order[run_ids]]

    def ends(self, run_ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end row of each given run."""
        return self._bounds[self._order[run_ids] + 1]

    def starting_at(self, rows: np.ndarray) -> np.ndarray:
        """Return the ids of the runs that start at ``rows``."""
        run_ids = np.empty(len(self._order), np.int32)
        run_ids[self._order] = np.arange(len(run_ids), dtype=np.int32)
        return run_ids[self._bounds.searchsorted(rows)]


class _InsertionScanner:
    """Computes the next round's insertions in one streaming pass over the table.

    Prepending a row's symbol to its suffix gives a new suffix. Its rank among the suffixes starting with that symbol
    is the number of earlier rows holding the same symbol (LF mapping). Its LCP with its predecessor is one more than
    the minimum LCP since the last such row. Its successor gets a new neighbour, so that LCP is updated the same way.
    """

    def __init__(self, layout: _BitLayout):
        self._layout = layout
        self._seen = np.zeros(layout.alphabet, np.int64)
        self._smallest_since = np.full(layout.alphabet, -1, np.int64)
        self._inserted: list[tuple[np.ndarray, ...]] = []
        self._renewed: list[tuple[np.ndarray, ...]] = []

    def read(
        self, block: np.ndarray, new_rows: np.ndarray, new_suffixes: np.ndarray
    ) -> None:
        """Process the next block, in which ``new_suffixes`` were inserted at the offsets ``new_rows``."""
        alphabet_size, max_lcp, lcp_bits, _ = self._layout
        bwt = (block >> lcp_bits).astype(np.min_scalar_type(alphabet_size))
        runs = _SymbolRuns(bwt, new_rows, alphabet_size)
        edges = runs.edges
        present_symbols = np.flatnonzero(edges[1:-1] < edges[2:]) + 1
        rank_offsets = self._seen - runs.rows_before[edges[:-1]]

        is_active = bwt[new_rows] > 0
        run_ids = runs.starting_at(new_rows[is_active])
        symbols = bwt[new_rows[is_active]]
        self._inserted.append(
            (
                symbols,
                rank_offsets[symbols] + runs.rows_before[run_ids],
                new_suffixes[is_active] - 1,
            )
        )

        # Also update each symbol's first row in the block, in case its last row before the block was newly inserted.
        run_ids = np.concatenate(
            [run_ids, np.minimum(run_ids + 1, edges[-1] - 1), edges[present_symbols]]
        )
        run_starts = runs.starts(run_ids)
        symbols = bwt[run_starts]
        is_first = run_ids == edges[symbols]
        starts = np.concatenate(
            [
                np.where(is_first, 0, runs.ends(run_ids - 1)),
                runs.ends(edges[present_symbols + 1] - 1),
                [0],
            ]
        )
        stops = np.concatenate(
            [run_starts + 1, np.full(len(present_symbols) + 1, len(block))]
        )
        lcp = np.append(block & ((1 << lcp_bits) - 1), block.dtype.type(max_lcp))
        minima = _range_minima(lcp, starts, stops)
        min_lcp = np.minimum(
            minima[: len(run_ids)],
            np.where(is_first, self._smallest_since[symbols], max_lcp),
        )
        self._renewed.append(
            (
                symbols,
                rank_offsets[symbols] + runs.rows_before[run_ids],
                np.minimum(min_lcp + 1, max_lcp),
            )
        )

        np.minimum(self._smallest_since, minima[-1], out=self._smallest_since)
        self._smallest_since[present_symbols] = minima[len(run_ids) : -1]
        self._seen += np.diff(runs.rows_before[edges])

    def next_insertions(self) -> _Insertions:
        """Return the changes collected over the pass. Row indices are relative to the first non-empty suffix."""
        symbol_offsets = sizes_to_bounds(self._seen) - self._seen[0]

        def sort_by_row(
            parts: list[tuple[np.ndarray, ...]],
        ) -> tuple[np.ndarray, np.ndarray]:
            symbols, ranks, values = map(np.concatenate, zip(*parts))
            return _sort_pairs(symbol_offsets[symbols] + ranks, values)

        return _Insertions(*sort_by_row(self._inserted), *sort_by_row(self._renewed))


def _sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = keys.astype(np.int64) << 32 | values
    packed.sort()
    return packed >> 32, packed & _LOW_32_MASK


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    minima = values[starts].astype(np.int64)
    multi_value_ranges = np.flatnonzero(stops - starts > 1)
    # Process the ranges right to left so that reduceat skips the gaps between them.
    order = _sort_pairs(starts[multi_value_ranges], multi_value_ranges)[1][::-1]
    minima[order] = np.minimum.reduceat(
        values, np.column_stack([starts[order], stops[order]]).ravel()
    )[::2]
    return minima


def _build_suffix_array(
    bwt: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Recover the suffix array by traversing all strings backwards with the BWT's LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    suffix_array = np.empty_like(lf_mapping)
    rows = np.arange(len(ends))
    for suffix_length, num_active in enumerate(
        np.cumsum(np.bincount(sizes)[::-1])[::-1]
    ):
        suffix_array[rows[:num_active]] = ends[:num_active] - suffix_length
        rows = lf_mapping[rows[:num_active]]
    return suffix_array
