"""Solve the cutting-stock problem for a histogram of sizes by column generation (Gilmore and Gomory, 1961).

A pattern holds the number of items of each size in one bin. Runtime depends on the number of distinct sizes and
on the capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9
_MAX_PRICINGS, _PIVOTS_PER_PRICING = 200, 24


def solve(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly ``demand`` items of each of the ascending ``sizes``.

    The LP relaxation's solution is rounded down, and the few remaining items are packed greedily, largest first.
    """
    patterns, bin_counts = solve_lp_relaxation(sizes, demand, capacity)
    remaining, plan = demand.copy(), []

    def add_pattern(pattern: np.ndarray, max_bins: float) -> None:
        if (
            num_bins := int(
                min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
            )
        ) > 0:
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    for pattern, bin_count in zip(patterns, bin_counts):
        add_pattern(pattern, bin_count + 1e-6)
    while remaining.any():
        add_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.05
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional bin counts, within ``gap`` bins of optimal if iterations allow.

    Uses the revised simplex method. The dual prices are the item values of a knapsack subproblem, whose solutions
    are the candidate entering columns. Every iterate is feasible, so hitting the iteration limit cannot drop items.
    """
    basis, inverse, bin_counts = _build_initial_basis(sizes, demand, capacity)
    lower_bound = sizes @ (demand / capacity)
    for _ in range(min(_MAX_PRICINGS, 8 * len(sizes))):
        prices = inverse.sum(axis=0)
        columns = _find_best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (columns @ prices).max())
        if bin_counts.sum() <= lower_bound + gap:
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gains = columns @ prices - 1
            if gains[entering := gains.argmax()] <= _TOLERANCE:
                break
            nonzero = np.flatnonzero(columns[entering])
            direction = inverse[:, nonzero] @ columns[entering, nonzero]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (
                    (bin_counts[eligible_rows] + _TOLERANCE) / direction[eligible_rows]
                ).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step_size = bin_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - step_size * direction, 0)
            basis[leaving], inverse[leaving], bin_counts[leaving] = (
                columns[entering],
                pivot_row,
                step_size,
            )
            prices = prices - gains[entering] * pivot_row
    return basis, bin_counts


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a basis of greedy patterns, its inverse and bin counts. Each pattern exhausts a size that later ones omit.

    The basis is thus triangular and is inverted by substitution. LAPACK's threaded inversion can hang after a fork.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    bin_counts = np.zeros(len(sizes))
    remaining = demand.astype(np.float64)
    max_counts = np.full(len(sizes), capacity)
    # ``bin_counts`` and ``remaining`` as linear functions of the demand.
    inverse = np.zeros(basis.shape)
    remaining_coeffs = np.eye(len(sizes))
    for row in range(len(sizes)):
        pattern = basis[row] = _build_greedy_pattern(sizes, max_counts, capacity)
        nonzero = np.flatnonzero(pattern)
        exhausted = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        bin_counts[row], inverse[row] = (
            remaining[exhausted] / pattern[exhausted],
            remaining_coeffs[exhausted] / pattern[exhausted],
        )
        remaining, max_counts[exhausted] = (
            np.maximum(remaining - bin_counts[row] * pattern, 0),
            0,
        )
        remaining_coeffs[nonzero] -= np.outer(pattern[nonzero], inverse[row])
    return basis, inverse, bin_counts


def _find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for space, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if num_fitting:
            candidate_values = (
                prices[:num_fitting] + best_value[space - sizes[:num_fitting]]
            )
            if candidate_values[best := candidate_values.argmax()] > 0:
                best_value[space], best_item[space] = candidate_values[best], best
    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(best_item[free_space] >= 0)):
        next_items = best_item[free_space[unfilled]]
        patterns[unfilled, next_items] += 1
        free_space[unfilled] -= sizes[next_items]
    return patterns


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(available)
    free_space = capacity
    while len(
        candidates := np.flatnonzero((available > pattern) & (sizes <= free_space))
    ):
        pattern[candidates[-1]] = min(
            available[candidates[-1]], free_space // sizes[candidates[-1]]
        )
        free_space = capacity - pattern @ sizes
    return pattern
