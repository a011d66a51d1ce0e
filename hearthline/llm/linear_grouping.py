"""Bin packing over a histogram of piece lengths, using linear grouping.

Follows Fernandez de la Vega and Lueker (1981): large lengths are rounded up to a few sizes, a linear program (LP)
determines how often to use each configuration of those sizes, the actual pieces are assigned to the resulting slots,
and the rest fill the gaps by best fit. Sequences with identical contents are handled as one run, so the running time
and plan size depend on the capacity and the number of groups, never on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once its solution is provably within this relative tolerance of the optimum.
_TOLERANCE = 1e-4
# Iteration limit in case the solver stalls. Stopping early is safe because every basis is a feasible packing.
_PIVOTS_PER_SIZE = 40


class Placement(NamedTuple):
    """A block of ``pieces`` equal-length pieces in consecutive sequences, ``per_sequence`` in each from ``offset``."""

    length: int
    pieces: int
    first_sequence: int
    offset: int
    per_sequence: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int, max_small_length: int
) -> list[Placement]:
    """Return placements for all pieces in ``histogram``. Pieces longer than ``max_small_length`` count as large."""
    sequences = _OpenSequences(capacity, histogram)
    groups = _group_by_length(
        {
            length: count
            for length, count in histogram.items()
            if length > max_small_length
        },
        n_groups,
    )
    sizes = np.array(list(groups), int)
    demand = np.array([sum(count for _, count in groups[size]) for size in groups], int)
    for configuration, n_sequences in _round_lp_solution(
        *_solve_configuration_lp(sizes, demand, capacity), demand
    ):
        _assign_pieces_to_slots(
            sequences,
            [groups[size] for size in np.repeat(sizes, configuration)],
            n_sequences,
        )
    # Best-fit decreasing: the few large pieces left over from rounding the LP solution are placed first.
    for length, count in sorted(sequences.unplaced.items(), reverse=True):
        sequences.best_fit(length, count)
    return sequences.placements


class _SequenceRun(NamedTuple):
    gap: int
    first: int
    count: int


class _OpenSequences:
    """The open sequences, stored as runs of consecutive sequences with the same free space (``gap``), sorted by gap."""

    def __init__(self, capacity: int, histogram: Mapping[int, int]):
        self.capacity, self.opened = capacity, 0
        self.unplaced = Counter(histogram)
        self.placements: list[Placement] = []
        self._runs: list[_SequenceRun] = []

    def open(self, count: int) -> _SequenceRun:
        self.opened += count
        return _SequenceRun(self.capacity, self.opened - count, count)

    def fill(
        self, run: _SequenceRun, length: int, count: int, per_sequence: int = 1
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Place pieces in the first ``count`` sequences of ``run``, and return the filled and the remaining run."""
        n_pieces = count * per_sequence
        self.placements.append(
            Placement(
                length, n_pieces, run.first, self.capacity - run.gap, per_sequence
            )
        )
        self.unplaced[length] -= n_pieces
        filled_run = _SequenceRun(run.gap - per_sequence * length, run.first, count)
        return filled_run, _SequenceRun(run.gap, run.first + count, run.count - count)

    def offer(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.gap and run.count:
                insort(self._runs, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of ``length`` by best fit.

        The smallest gap that fits a piece stays the best fit until it has no room for another, so it is filled in bulk.
        """
        while count:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self.open(max(count // (self.capacity // length), 1))
            per_sequence = min(run.gap // length, count)
            n_sequences = min(run.count, count // per_sequence)
            self.offer(*self.fill(run, length, n_sequences, per_sequence))
            count -= n_sequences * per_sequence


def _group_by_length(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Split the pieces, longest first, into equal-count groups. Return ``[length, count]`` pairs by rounded size."""
    group_size = -(-sum(histogram.values()) // n_groups)
    groups, rounded_size, free_slots = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            groups.setdefault(rounded_size, deque()).append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP, minimizing the number of sequences needed to meet ``demand``.

    Returns the configurations, as counts per size, and their fractional multiplicities. Uses the simplex method with
    the column generation of Gilmore and Gomory (1961).
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.linalg.inv(basis)
    candidates = basis.copy()
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        if (candidate_values := candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            candidates = _price_configurations(sizes, dual_prices, capacity)
            if (candidate_values := candidates @ dual_prices).max() <= 1 + _TOLERANCE:
                break
        entering = candidates[candidate_values.argmax()]
        direction = basis_inv @ entering
        positive_rows = np.flatnonzero(direction > 1e-7)
        leaving = positive_rows[
            (basis_inv[positive_rows] @ demand / direction[positive_rows]).argmin()
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(abs(direction) > 1e-12)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        basis[leaving], basis_inv[leaving] = entering, pivot_row
    return basis.astype(int), basis_inv @ demand


def _price_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, by solving an unbounded knapsack for every gap."""
    min_size = sizes.min()
    # Gap g is stored at index capacity + g. Lower indices are -inf padding for pieces that do not fit.
    best_values = np.append(np.full(capacity, -np.inf), np.zeros(capacity + min_size))
    best_items = np.full(capacity + min_size, -1)
    windows = np.lib.stride_tricks.sliding_window_view(best_values, min_size)
    for gap in range(min_size, capacity - min_size + 1, min_size):
        candidate_values = windows[capacity + gap - sizes] + dual_prices[:, None]
        max_values = candidate_values.max(axis=0)
        best_values[capacity + gap :][:min_size] = np.maximum(max_values, 0)
        best_items[gap : gap + min_size] = np.where(
            max_values > 0, candidate_values.argmax(axis=0), -1
        )

    configurations = np.eye(len(sizes))
    gaps = capacity - sizes
    while len(rows := np.flatnonzero(best_items[gaps] >= 0)):
        added_items = best_items[gaps[rows]]
        configurations[rows, added_items] += 1
        gaps[rows] -= sizes[added_items]
    return configurations


def _round_lp_solution(
    configurations: np.ndarray, multiplicities: np.ndarray, demand: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Round the multiplicities down, then round up by largest fractional part while enough pieces remain."""
    remaining = demand.copy()
    floored = np.floor(np.maximum(multiplicities, 0) + 1e-6).astype(int)
    round_ups = [
        (row, 1)
        for row in np.argsort(floored - multiplicities, kind="stable")
        if multiplicities[row] - floored[row] > 1e-6
    ]
    for row, target_count in [*enumerate(floored), *round_ups]:
        size_mask = configurations[row] > 0
        if count := int(
            min(target_count, *remaining[size_mask] // configurations[row][size_mask])
        ):
            remaining -= count * configurations[row]
            yield configurations[row], count


def _assign_pieces_to_slots(
    sequences: _OpenSequences, slots: list[deque[list[int]]], n_sequences: int
) -> None:
    """Open sequences for one configuration and fill each slot with the next pieces of its group, without padding."""
    runs = [sequences.open(n_sequences)]
    for group in slots:
        pending_runs, runs = runs, []
        for run in pending_runs:
            while run.count:
                length, count = group[0]
                filled_run, run = sequences.fill(run, length, min(count, run.count))
                runs.append(filled_run)
                group[0][1] -= filled_run.count
                if not group[0][1]:
                    group.popleft()
    sequences.offer(*runs)
