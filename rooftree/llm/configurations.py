"""Column generation for the bin packing configuration LP (Gilmore and Gomory, 1961), for a few distinct sizes.

A configuration specifies how many items of each size share one bin. The LP chooses how often to use each one so that
all items are packed in the fewest bins. Runtime depends on the number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

import numpy as np

MAX_PRICING_PASSES = 200
# Stop once the solution is provably within this relative gap of the minimum bin count.
OPTIMALITY_GAP = 1e-4
_TOLERANCE = 1e-9


def choose_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return (configuration, bin count) pairs, where a configuration lists indices into the ascending `sizes`.

    The fractional optimum is rounded down, so some items remain unpacked: less than one bin's worth per size.
    """
    if not len(sizes):
        return []
    # Perturb the demand so that the simplex method does not stall on degenerate pivots.
    demand = counts + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    items_per_bin = capacity // sizes
    basis = [
        [size_index] * num_items
        for size_index, num_items in enumerate(items_per_bin.tolist())
    ]
    basis_inverse = np.diag(1.0 / items_per_bin)
    bin_counts = demand / items_per_bin
    lower_bound = demand @ sizes / capacity

    for _ in range(MAX_PRICING_PASSES):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        size_indices = np.concatenate(candidates)
        offsets = np.cumsum([0, *map(len, candidates[:-1])])
        lower_bound = max(
            lower_bound,
            bin_counts.sum()
            / np.add.reduceat(dual_prices[size_indices], offsets).max(),
        )
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in candidates:
            gains = np.add.reduceat(dual_prices[size_indices], offsets) - 1
            entering = gains.argmax()
            if gains[entering] <= _TOLERANCE:
                break
            leaving = _pivot(basis_inverse, bin_counts, candidates[entering])
            basis[leaving] = candidates[entering]
            dual_prices -= gains[entering] * basis_inverse[leaving]
    return _round_down(basis, bin_counts, counts)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> list[list[int]]:
    """Solve an unbounded knapsack and return, for each size, the highest-priced configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), dual_prices.tolist())):
        while (
            improved := best_value[:-size] + price > best_value[size:] + _TOLERANCE
        ).any():
            best_value[size:][improved] = best_value[:-size][improved] + price
            last_added[size:][improved] = index

    def backtrack(index: int) -> list[int]:
        configuration, remaining_capacity = [], capacity
        while index >= 0:
            configuration.append(index)
            remaining_capacity -= sizes[index]
            index = int(last_added[remaining_capacity])
        return configuration

    return [backtrack(index) for index in range(len(sizes))]


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, configuration: list[int]
) -> int:
    """Pivot a configuration into the basis in place and return the index of the leaving row."""
    direction = basis_inverse[:, configuration].sum(axis=1)
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving = eligible_rows[
        (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
    ]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    step_size = bin_counts[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    bin_counts -= direction * step_size
    basis_inverse[leaving], bin_counts[leaving] = pivot_row, step_size
    return leaving


def _round_down(
    basis: list[list[int]], bin_counts: np.ndarray, counts: np.ndarray
) -> list[tuple[list[int], int]]:
    selected, remaining = [], counts.copy()
    for configuration, fractional_bins in zip(basis, bin_counts):
        size_indices, multiplicities = np.unique(configuration, return_counts=True)
        num_bins = int(
            min(
                fractional_bins + 0.05,
                (remaining[size_indices] // multiplicities).min(),
            )
        )
        if num_bins > 0:
            remaining[size_indices] -= num_bins * multiplicities
            selected.append((configuration, num_bins))
    return selected
