"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Sequences with the same layout are planned together, so runtime and plan size depend on capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# A piece is large if it takes more than a quarter of a sequence, so a configuration holds at most three.
_LARGE_SHARE = 4

_PIVOTS_PER_SIZE = 50
_EPSILON = 1e-9


class PackingLayout(NamedTuple):
    """A layout of (length, piece count) pairs in ``parts``, with the number of ``sequences`` that use it."""

    parts: tuple[tuple[int, int], ...]
    sequences: int

    def filled(self) -> int:
        """Return the number of tokens in each sequence."""
        return sum(length * n_pieces for length, n_pieces in self.parts)


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, max_groups: int
) -> list[PackingLayout]:
    """Return layouts that hold exactly the pieces in ``histogram``, a mapping from length to piece count."""
    remaining = Counter(histogram)
    large_lengths = sorted(
        (length for length in +remaining if length * _LARGE_SHARE > capacity),
        reverse=True,
    )
    # A piece that cannot share a sequence with another large piece has only one configuration and needs no group.
    by_size = build_linear_groups(
        {
            length: remaining[length]
            for length in large_lengths
            if length + large_lengths[-1] <= capacity
        },
        max_groups,
    )
    demand = {
        size: sum(count for _, count in members) for size, members in by_size.items()
    }
    # Pieces left unpaired at their rounded size may still pair at their actual length, so defer them to best fit.
    layouts = [
        layout
        for sizes, n_sequences in solve_configuration_lp(demand, capacity)
        if len(sizes) > 1
        for layout in fill_configuration(sizes, n_sequences, remaining, capacity)
    ]
    return pack_best_fit(layouts, +remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], max_groups: int
) -> dict[int, list[tuple[int, int]]]:
    """Split the pieces, longest first, into equal-count groups and round each length up to its group's maximum.

    Returns a mapping from rounded size to (actual length, count) pairs.
    """
    per_group = -(-sum(histogram.values()) // max_groups)
    by_size: dict[int, list[tuple[int, int]]] = defaultdict(list)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, per_group
            n_taken = min(count, free_slots)
            by_size[size].append((length, n_taken))
            count = count - n_taken
            free_slots = free_slots - n_taken
    return by_size


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (sizes sharing a sequence, sequence count) pairs that minimise the sequences needed to meet ``demand``.

    Applies the simplex method to the configuration LP (Gilmore and Gomory, 1961). The solution is rounded down,
    which leaves a few pieces of each size unassigned.
    """
    if not demand:
        return []
    # Size 0 represents an empty slot and has a dual price of 0.
    sizes = np.array([0, *sorted(demand)])
    demand_vector = np.array([demand[size] for size in sizes[1:]], float)
    first, second = np.nonzero(np.triu(sizes[:, None] + 2 * sizes <= capacity))
    largest_third = (
        sizes.searchsorted(capacity - sizes[first] - sizes[second], side="right") - 1
    )

    basis = [[size_index] for size_index in range(1, len(sizes))]
    basis_inverse = np.eye(len(demand_vector))
    # Equal-count groups make the LP highly degenerate, so perturb the demand slightly to prevent cycling.
    solution = demand_vector / demand_vector.max() + 1e-6 * np.random.default_rng(
        0
    ).random(len(demand_vector))
    for _ in range(_PIVOTS_PER_SIZE * len(demand_vector)):
        duals = np.append(0, basis_inverse.sum(axis=0))
        dual_sums = (
            duals[first] + duals[second] + np.maximum.accumulate(duals)[largest_third]
        )
        best = dual_sums.argmax()
        if dual_sums[best] <= 1 + _EPSILON:
            break
        third = duals[: largest_third[best] + 1].argmax()
        entering = [
            size_index
            for size_index in (first[best], second[best], third)
            if size_index
        ]
        direction = basis_inverse[:, np.array(entering) - 1].sum(axis=1)
        leaving = np.where(
            direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
        ).argmin()
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution -= step * direction
        basis_inverse -= np.outer(direction, pivot_row)
        solution[leaving], basis_inverse[leaving], basis[leaving] = (
            step,
            pivot_row,
            entering,
        )

    configurations, remaining = [], Counter(demand)
    for size_indices, fractional_count in zip(basis, basis_inverse @ demand_vector):
        size_counts = Counter(sizes[size_indices].tolist())
        n_sequences = max(
            min(
                int(fractional_count + 1e-6),
                *(remaining[size] // n for size, n in size_counts.items()),
            ),
            0,
        )
        remaining.subtract({size: n * n_sequences for size, n in size_counts.items()})
        configurations.append((list(size_counts.elements()), n_sequences))
    return configurations


def fill_configuration(
    sizes: list[int], n_sequences: int, remaining: Counter[int], capacity: int
) -> list[PackingLayout]:
    """Fill the slots of a configuration with actual pieces, removing them from ``remaining``.

    Rounding leaves gaps too small for most pieces, so each slot takes the longest piece that still leaves space for
    the later slots. This is safe because the displaced piece fits in the slot planned for the longer one.
    """
    layouts, reserved = [PackingLayout((), n_sequences)], sum(sizes)
    for size in sorted(sizes, reverse=True):
        reserved -= size
        layouts = [
            PackingLayout((*layout.parts, (length, 1)), count)
            for layout in layouts
            for length, count in _take_longest(
                remaining, capacity - reserved - layout.filled(), layout.sequences
            )
        ]
    return layouts


def pack_best_fit(
    layouts: list[PackingLayout], histogram: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Add pieces by best-fit decreasing: each goes to the fullest sequence it fits in, or else to a new one."""
    by_free_space = sorted((capacity - layout.filled(), layout) for layout in layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect_left(by_free_space, (length,))
            free_space, layout = (
                by_free_space.pop(best_index)
                if best_index < len(by_free_space)
                else (capacity, PackingLayout((), count))
            )
            # A sequence remains the best fit until it runs out of space, so add as many pieces as fit at once.
            n_pieces = min(free_space // length, count)
            n_sequences = min(layout.sequences, count // n_pieces)
            insort(
                by_free_space,
                (
                    free_space - n_pieces * length,
                    PackingLayout((*layout.parts, (length, n_pieces)), n_sequences),
                ),
            )
            if layout.parts and n_sequences < layout.sequences:
                insort(
                    by_free_space,
                    (
                        free_space,
                        layout._replace(sequences=layout.sequences - n_sequences),
                    ),
                )
            count -= n_pieces * n_sequences
    return [layout for _, layout in by_free_space]


def _take_longest(
    remaining: Counter[int], max_length: int, n_needed: int
) -> Iterator[tuple[int, int]]:
    """Remove the ``n_needed`` longest pieces up to ``max_length`` from ``remaining``, yielding (length, count)."""
    for length in range(max_length, 0, -1):
        if n_taken := min(remaining[length], n_needed):
            remaining[length] -= n_taken
            n_needed -= n_taken
            yield length, n_taken
        if not n_needed:
            return
