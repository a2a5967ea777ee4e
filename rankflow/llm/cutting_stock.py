"""Solve the cutting-stock problem on a length histogram by column generation (Gilmore and Gomory, 1961).

A *pattern* is the number of pieces of each length packed into one sequence. The linear program minimises the number
of sequences whose patterns sum to the histogram. Its size depends only on the capacity, not on the corpus size.
Histograms and patterns are arrays indexed by length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-7
PIVOTS_PER_PRICING = 25


class RelaxedSolution(NamedTuple):
    """LP solution: one pattern per row, their fractional usage counts, and a lower bound on the sequence count."""

    patterns: np.ndarray
    uses: np.ndarray
    lower_bound: float


def plan_patterns(histogram: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer usage counts that cover the histogram exactly.

    The capacity is the histogram's last index. The LP solution is rounded down, which leaves less than one
    sequence per pattern; the remaining pieces are packed greedily, longest first.
    """
    if not histogram.any():
        return []
    remaining, plan = histogram.copy(), []

    def add_pattern(pattern: np.ndarray, max_uses: float) -> None:
        in_pattern = pattern > 0
        if (
            count := int(
                min(max_uses, (remaining[in_pattern] // pattern[in_pattern]).min())
            )
        ) > 0:
            plan.append((pattern, count))
            remaining[in_pattern] -= count * pattern[in_pattern]

    relaxed = solve_relaxation(histogram)
    for pattern, uses in zip(relaxed.patterns, relaxed.uses):
        add_pattern(pattern, uses + TOLERANCE)
    while remaining.any():
        add_pattern(_build_greedy_pattern(remaining), np.inf)
    return plan


def solve_relaxation(
    histogram: np.ndarray, gap: float = 1e-4, max_pricings: int = 80
) -> RelaxedSolution:
    """Run simplex pivots from a greedy basis until the objective is within a relative ``gap`` of the lower bound.

    Each pricing round solves a knapsack at the dual prices; a pattern with negative reduced cost enters the basis.
    The solution stays feasible, so stopping after ``max_pricings`` may add padding but never drops pieces.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    demand = histogram[lengths]
    basis = _build_initial_patterns(histogram)[:, lengths]
    inverse = np.linalg.inv(basis.T)
    uses = np.maximum(inverse @ demand, 0)
    lower_bound = lengths @ demand / capacity
    for _ in range(max_pricings):
        prices = inverse.sum(axis=0)
        candidates = find_best_patterns(lengths, prices, capacity)
        lower_bound = max(lower_bound, prices @ demand / (candidates @ prices).max())
        if uses.sum() <= lower_bound * (1 + gap):
            break
        for _ in range(PIVOTS_PER_PRICING):
            entering = candidates[np.argmax(candidates @ prices)]
            if (gain := entering @ prices - 1) <= TOLERANCE:
                break
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > TOLERANCE)
            leaving = eligible_rows[
                np.argmin((uses[eligible_rows] + TOLERANCE) / direction[eligible_rows])
            ]
            step = uses[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            uses = np.maximum(uses - step * direction, 0)
            prices = prices - gain * pivot_row
            basis[leaving], inverse[leaving], uses[leaving] = entering, pivot_row, step
    patterns = np.zeros((len(lengths), capacity + 1), np.int64)
    patterns[:, lengths] = basis
    return RelaxedSolution(patterns, uses, lower_bound)


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each of the ascending ``lengths``, using one knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size in range(lengths[0], capacity + 1):
        n_feasible = np.searchsorted(lengths, size, "right")
        values = best_value[size - lengths[:n_feasible]] + prices[:n_feasible]
        if values[best := values.argmax()] > 0:
            best_value[size], last_item[size] = values[best], best
    patterns = np.eye(len(lengths))
    free_capacity = capacity - lengths
    while (rows := np.flatnonzero(last_item[free_capacity] >= 0)).size:
        items = last_item[free_capacity[rows]]
        patterns[rows, items] += 1
        free_capacity[rows] -= lengths[items]
    return patterns


def _build_initial_patterns(histogram: np.ndarray) -> np.ndarray:
    """Build one pattern per length. Each exhausts a length that no later pattern contains, so they form a basis."""
    remaining = histogram.astype(float)
    patterns = np.eye(len(histogram))
    while remaining.any():
        pattern = _build_greedy_pattern(np.ceil(remaining))
        lengths = np.flatnonzero(pattern)
        exhausted = lengths[np.argmin(remaining[lengths] / pattern[lengths])]
        remaining -= remaining[exhausted] / pattern[exhausted] * pattern
        remaining[exhausted] = 0
        remaining[remaining < TOLERANCE] = 0
        patterns[exhausted] = pattern
    return patterns[histogram > 0]


def _build_greedy_pattern(available: np.ndarray) -> np.ndarray:
    """Build a pattern longest piece first, completing it with one or two pieces that fit exactly if possible."""
    pattern = np.zeros(len(available), np.int64)
    free_capacity = len(available) - 1
    while (unused := (available - pattern)[: free_capacity + 1]).any():
        length = np.flatnonzero(unused)[-1]
        if (
            pattern.any()
            and length < free_capacity
            and (pairs := np.minimum(unused, unused[::-1])).any()
        ):
            length = free_capacity - pairs.argmax()
        pattern[length] += 1
        free_capacity -= length
    return pattern
