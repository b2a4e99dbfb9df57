"""Select item counts per size so that the total size is as close as possible to a budget."""

import numpy as np

# Budget reserved for the exact solver, in addition to twice the largest size.
RESERVE = 1 << 15


def fit_budget(sizes: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """Return the item count to select for each of the ascending ``sizes``, up to ``available``.

    Most of a large budget is allocated proportionally, which preserves the size distribution.
    Dynamic programming fits the remainder, so the DP table scales with the largest size rather
    than with the budget.
    """
    reserve = RESERVE + 2 * int(sizes.max(initial=0))
    selected = _allocate_proportionally(sizes, available, budget - reserve)
    return selected + solve_bounded_knapsack(
        sizes, available - selected, budget - int(selected @ sizes)
    )


def solve_bounded_knapsack(
    sizes: np.ndarray, available: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total size is closest to the budget; ties go to the lower total."""
    # A total of twice the budget or more is no closer than selecting nothing.
    capacity = budget + min(budget, int(sizes.max(initial=0)))
    reachable = np.zeros(capacity + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(capacity + 1, np.int32)
    bundles = _binary_split_counts(sizes, available, capacity)
    for bundle_idx, (size_idx, count) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = count * sizes[size_idx]
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros(len(sizes), np.int64)
    while total:
        size_idx, count = bundles[backpointers[total]]
        selected[size_idx] += count
        total -= count * sizes[size_idx]
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, available: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each size within the budget, carrying rounding error forward."""
    selected = np.zeros(len(sizes), np.int64)
    total = int(sizes @ available)
    cumulative_size = allocated = 0
    for size_idx, (size, count) in enumerate(zip(sizes.tolist(), available.tolist())):
        if size and budget > 0:
            cumulative_size += size * count
            selected[size_idx] = min(
                (cumulative_size * budget // total - allocated) // size, count
            )
            allocated += size * int(selected[size_idx])
    return selected


def _binary_split_counts(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> list[tuple[int, int]]:
    """Split each size's items into bundles of 1, 2, 4, ... that can be combined into any count.

    The bundles are shuffled with a fixed seed to avoid biasing the search toward any size range.
    """
    bundles = []
    for size_idx, (size, count) in enumerate(zip(sizes.tolist(), available.tolist())):
        remaining = min(count, capacity // size) if size else 0
        step = 1
        while remaining:
            bundles.append((size_idx, min(step, remaining)))
            remaining = remaining - min(step, remaining)
            step = 2 * step
    return [bundles[i] for i in np.random.RandomState(0).permutation(len(bundles))]
