"""Plan sequence packing from a length histogram alone, using bin packing with linear grouping.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time" (1981). Large
item lengths are rounded up within groups of equal cardinality, and a configuration linear program is solved for those
few sizes. The actual lengths then replace the rounded ones, and small items are placed by best fit.

Sequences with identical layouts are processed together, so running time and plan size depend on the capacity rather
than the number of items.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The simplex solver stops when no configuration could reduce the sequence count by more than this fraction.
_TOLERANCE = 1e-4
_MAX_PIVOTS_PER_SIZE = 50


class PackingLayout(NamedTuple):
    """A layout of ``runs``, each an (item length, consecutive count) pair, and the number of ``sequences`` using it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def used(self) -> int:
        return sum(length * repeats for length, repeats in self.runs)

    def extended(self, length: int, repeats: int, num_sequences: int) -> PackingLayout:
        return PackingLayout((*self.runs, (length, repeats)), num_sequences)


def build_linear_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, Counter]:
    """Split items, longest first, into groups of equal cardinality, keyed by each group's maximum length."""
    cardinality = math.ceil(sum(counts.values()) / num_groups)
    groups: dict[int, Counter] = defaultdict(Counter)
    max_length = free_slots = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                max_length, free_slots = length, cardinality
            num_assigned = min(remaining, free_slots)
            groups[max_length][length] += num_assigned
            remaining = remaining - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for one sequence and return the optimal item count for each size."""
    # Negative capacities wrap around to the second half of the array, where -inf marks them as infeasible.
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        best_values[capacities] = (
            best_values[capacities[:, None] - sizes] + values
        ).max(axis=1, initial=0.0)
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_values[free_space] > 0:
        best_index = np.argmax(best_values[free_space - sizes] + values)
        configuration[best_index] += 1
        free_space -= sizes[best_index]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (one per row) and fractional counts that meet ``demands`` with the fewest sequences.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.linalg.inv(basis)
    # Perturb the demands, since equal demands create ties that can make the simplex method cycle.
    solution = basis_inv @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        ratios = np.divide(
            solution, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-9
        )
        leaving = np.argmin(ratios)
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        solution -= ratios[leaving] * direction
        basis[leaving], basis_inv[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return basis, basis_inv @ demands


def _extend_layout(layout: PackingLayout, group: Counter) -> Iterator[PackingLayout]:
    """Move one item from ``group`` into each of the layout's sequences, while the group has items left."""
    remaining = layout.sequences
    for length in group:
        if num_assigned := min(remaining, group[length]):
            group[length] -= num_assigned
            remaining -= num_assigned
            yield layout.extended(length, 1, num_assigned)
    if remaining:
        yield layout._replace(sequences=remaining)


def _layouts_from_configurations(
    groups: dict[int, Counter], capacity: int
) -> Iterator[PackingLayout]:
    """Round the LP solution down and yield layouts with actual lengths. Removes the placed items from ``groups``."""
    sizes = np.array(list(groups))
    demands = np.array([group.total() for group in groups.values()])
    for configuration, fractional_count in zip(
        *solve_configuration_lp(sizes, demands, capacity)
    ):
        layouts = [PackingLayout((), max(0, math.floor(fractional_count + 1e-6)))]
        for size in np.repeat(sizes, configuration).tolist():
            layouts = [
                extended
                for layout in layouts
                for extended in _extend_layout(layout, groups[size])
            ]
        yield from (layout for layout in layouts if layout.runs)


def _pack_best_fit_decreasing(
    layouts: list[PackingLayout], counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Place each item, longest first, in the fullest sequence that fits it, or in a new sequence if none does."""
    by_free_space: list[list[PackingLayout]] = [[] for _ in range(capacity + 1)]
    for layout in [*layouts, PackingLayout((), sum(counts.values()))]:
        by_free_space[capacity - layout.used].append(layout)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            layout = by_free_space[free_space].pop()
            repeats = min(free_space // length, remaining)
            num_sequences = min(layout.sequences, remaining // repeats)
            by_free_space[free_space - repeats * length].append(
                layout.extended(length, repeats, num_sequences)
            )
            if num_sequences < layout.sequences:
                by_free_space[free_space].append(
                    layout._replace(sequences=layout.sequences - num_sequences)
                )
            remaining -= repeats * num_sequences
    return [layout for bucket in by_free_space[:capacity] for layout in bucket]


def plan_layouts(
    counts: Mapping[int, int], capacity: int, num_groups: int, small_item_ratio: float
) -> list[PackingLayout]:
    """Plan layouts that hold exactly ``counts[length]`` items of each length from 1 to ``capacity``.

    Small items (up to ``small_item_ratio * capacity``) skip the LP, as do full-length items, which need no optimization.
    """
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_item_ratio * capacity < length < capacity
    }
    groups = build_linear_groups(large_counts, num_groups)
    layouts = list(_layouts_from_configurations(groups, capacity)) if groups else []
    unplaced_counts = sum(groups.values(), Counter(counts) - Counter(large_counts))
    return _pack_best_fit_decreasing(layouts, unplaced_counts, capacity)
