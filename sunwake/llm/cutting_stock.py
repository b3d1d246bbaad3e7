"""Bin packing over a histogram of item sizes by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share a bin. A linear program chooses how often to
use each known pattern; its dual prices define a knapsack subproblem, whose best solutions become
the next candidate patterns. The cost depends only on the capacity, not on the number of items.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_PRICING_ROUNDS = 400
# Stop once the solution is provably within this relative gap, or half a bin, of the optimum.
RELATIVE_GAP = 1e-4
EPSILON = 1e-9


class Pattern(NamedTuple):
    """The item count per size in a bin, and the number of bins packed that way."""

    items: dict[int, int]
    repeats: int


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return one row per size: the highest-value pattern containing it. Sizes must be ascending."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for space in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, space, side="right")
        candidate_values = values[space - sizes[:n_feasible]] + prices[:n_feasible]
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            values[space], patterns[space] = (
                candidate_values[best],
                patterns[space - sizes[best]],
            )
            patterns[space, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_space = capacity
    for i in np.flatnonzero(remaining)[::-1]:
        pattern[i] = min(remaining[i], free_space // sizes[i])
        free_space -= pattern[i] * sizes[i]
    return pattern


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build greedy patterns that each exhaust one size, which makes them linearly independent."""
    patterns = np.zeros((len(sizes), len(sizes)))
    repeats = np.zeros(len(sizes))
    remaining = demand.astype(float)
    max_per_bin = capacity // sizes
    for i in range(len(sizes)):
        patterns[i] = pattern = _build_greedy_pattern(sizes, max_per_bin, capacity)
        ratios = np.where(pattern > 0, remaining / np.maximum(pattern, 1), np.inf)
        repeats[i], max_per_bin[ratios.argmin()] = ratios.min(), 0
        remaining = np.maximum(remaining - repeats[i] * pattern, 0)
    return patterns, repeats


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pattern rows and fractional repeats that meet the demand exactly in the fewest bins.

    Solves the LP relaxation with the revised simplex method. Every pivot preserves feasibility, so
    the plan is valid even if the iteration limit is hit before reaching the lower bound.
    """
    patterns, repeats = _build_initial_basis(sizes, demand, capacity)
    inverse = np.linalg.inv(patterns.T)
    prices = inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        candidates = price_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, prices @ demand / (candidates @ prices).max())
        if repeats.sum() - lower_bound <= max(0.5, RELATIVE_GAP * lower_bound):
            break
        for _ in sizes:
            savings = candidates @ prices - 1
            if savings.max() <= EPSILON:
                break
            entering = candidates[savings.argmax()]
            direction = inverse @ entering
            ratios = np.where(
                direction > 1e-7, repeats / np.maximum(direction, 1e-7), np.inf
            )
            leaving = ratios.argmin()
            row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, row)
            repeats = np.maximum(repeats - ratios[leaving] * direction, 0)
            prices -= savings.max() * row
            patterns[leaving], inverse[leaving], repeats[leaving] = (
                entering,
                row,
                ratios[leaving],
            )
    return patterns.astype(np.int64), repeats


def plan_bins(histogram: dict[int, int], capacity: int) -> Iterator[Pattern]:
    """Yield patterns that pack exactly the items in a histogram of sizes from 1 to ``capacity``.

    The LP solution is rounded down, and the few remaining items are packed greedily, largest first.
    """
    if not histogram:
        return
    sizes, remaining = np.array(sorted(histogram.items())).T

    def apply_pattern(pattern: np.ndarray, max_repeats: float) -> Pattern:
        mask = pattern > 0
        repeats = int(
            min(max_repeats + EPSILON, (remaining[mask] // pattern[mask]).min())
        )
        remaining[mask] -= repeats * pattern[mask]
        items = zip(sizes[mask].tolist(), pattern[mask].tolist(), strict=True)
        return Pattern(dict(items), repeats)

    rounded = map(apply_pattern, *solve_relaxation(sizes, remaining, capacity))
    yield from (pattern for pattern in rounded if pattern.repeats)
    while remaining.any():
        yield apply_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
