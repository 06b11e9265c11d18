"""Build a bin-packing plan from a histogram of lengths using linear grouping.

Follows Fernandez de la Vega and Lueker (1981), with the configuration LP solved by column
generation (Gilmore and Gomory, 1961). Identical bins are run-length encoded, so the plan's size
and cost depend on the capacity and not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once it is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4
_MAX_PRICING_ROUNDS = 500
_EPSILON = 1e-9

Group = deque[list[int]]


class Run(NamedTuple):
    """``bins`` identical bins, each with ``free`` spare capacity and ``(length, repeats)`` contents."""

    free: int
    bins: int
    contents: tuple[tuple[int, int], ...] = ()

    def with_items(self, n_bins: int, length: int, repeats: int) -> "Run":
        return Run(
            self.free - length * repeats, n_bins, (*self.contents, (length, repeats))
        )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small: int
) -> list[Run]:
    """Return a packing plan for ``histogram[length]`` items of each length.

    Items longer than ``small`` are split into ``n_groups`` groups of equal cardinality and rounded
    up to their group's maximum length. Items left over after rounding down the LP solution are
    packed by best fit, together with the small items.
    """
    large_items = {
        length: count
        for length, count in histogram.items()
        if small < length < capacity
    }
    remaining_items = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    groups_by_size = linear_groups(large_items, n_groups)
    runs = []
    if groups_by_size:
        groups = list(groups_by_size.values())
        demand = np.array([sum(count for _, count in group) for group in groups], float)
        for configuration, n_bins in optimal_configurations(
            np.array(list(groups_by_size)), demand, capacity
        ):
            runs += _fill_slots(
                [groups[i] for i in configuration], int(n_bins + 1e-6), capacity
            )
        for group in groups:
            for length, count in group:
                remaining_items[length] += count
    return best_fit(runs, remaining_items, capacity)


def linear_groups(histogram: Mapping[int, int], n_groups: int) -> dict[int, Group]:
    """Group ``[length, count]`` pairs by the size they are rounded up to, longest first."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups_by_size, free_slots = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group = groups_by_size.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            group.append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups_by_size


def optimal_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], float]]:
    """Solve the configuration LP, returning ``(indices into sizes, fractional bin count)`` pairs."""
    basis = [
        [size_index] * (capacity // size)
        for size_index, size in enumerate(sizes.tolist())
    ]
    basis_inverse = np.diag(1.0 / (capacity // sizes))
    bin_counts = basis_inverse @ demand
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _best_configurations(sizes, dual_prices, capacity)
        columns = np.array(
            [np.bincount(candidate, minlength=len(sizes)) for candidate in candidates],
            float,
        )
        lower_bound = max(
            bin_counts.sum() / (columns @ dual_prices).max(), sizes @ demand / capacity
        )
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in candidates:
            gains = columns @ dual_prices - 1
            entering = gains.argmax()
            if gains[entering] < _OPTIMALITY_GAP / 2:
                break
            direction = basis_inverse[:, candidates[entering]].sum(axis=1)
            ratios = np.where(
                direction > _EPSILON,
                bin_counts / np.maximum(direction, _EPSILON),
                np.inf,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            basis_inverse[leaving], bin_counts[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                candidates[entering],
            )
            dual_prices = dual_prices - gains[entering] * pivot_row
    return list(zip(basis, bin_counts.tolist()))


def best_fit(runs: list[Run], histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack items by best-fit decreasing, opening a new bin when no existing bin has room."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(runs, (length,))
            run = runs.pop(index) if index < len(runs) else Run(capacity, count)
            repeats = min(run.free // length, count)
            n_bins = min(run.bins, count // repeats)
            insort(runs, run.with_items(n_bins, length, repeats))
            if run.contents and n_bins < run.bins:
                insort(runs, run._replace(bins=run.bins - n_bins))
            count -= n_bins * repeats
    return runs


def _best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return the highest-value configuration containing each size, from one unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(
            residuals >= 0, best_value[np.maximum(residuals, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = []
    lengths = sizes.tolist()
    last_item = last_item.tolist()
    for size_index in range(len(lengths)):
        configuration, remaining_capacity = [], capacity
        while size_index >= 0:
            configuration.append(size_index)
            remaining_capacity -= lengths[size_index]
            size_index = last_item[remaining_capacity]
        configurations.append(configuration)
    return configurations


def _fill_slots(slot_groups: list[Group], n_bins: int, capacity: int) -> list[Run]:
    """Fill each slot of ``n_bins`` identical bins, removing the assigned items from its group."""
    runs = [Run(capacity, n_bins)]
    for group in slot_groups:
        runs = [
            sub_run for run in runs for sub_run in _assign_one_item_per_bin(run, group)
        ]
    return [run for run in runs if run.contents]


def _assign_one_item_per_bin(run: Run, group: Group) -> Iterator[Run]:
    remaining_bins = run.bins
    while remaining_bins and group:
        length, count = group[0]
        n_assigned = min(remaining_bins, count)
        yield run.with_items(n_assigned, length, 1)
        remaining_bins -= n_assigned
        group[0][1] -= n_assigned
        if n_assigned == count:
            group.popleft()
    if remaining_bins:
        yield run._replace(bins=remaining_bins)
