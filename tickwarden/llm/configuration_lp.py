"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP chooses how often to use each configuration to
meet the demand for every length with the fewest bins. Its size depends only on the bin capacity, not on the number
of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The lengths in one bin, in descending order.
Configuration = tuple[int, ...]

# Thresholds to try for rounding up the fractional solution; 1.0 always rounds down.
_ROUNDING_POINTS = (1.0, 0.5, 0.25)
# Inverse temperature schedule: start by tolerating a few percent of waste per bin, end at single-token resolution.
_FIRST_SHARPNESS = 30
_LAST_SHARPNESS_PER_TOKEN = 8
# Prune a configuration from the pool when its usage falls below this fraction of the item count.
_EPSILON = 1e-9


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return the bin count per configuration, given `demand[length]` items of each length up to the capacity."""
    usage = solve_relaxation(demand)
    return min(
        (_round_solution(usage, demand, threshold) for threshold in _ROUNDING_POINTS),
        key=Counter.total,
    )


def solve_relaxation(
    demand: np.ndarray, rounds: int = 30, steps: int = 60
) -> dict[Configuration, float]:
    """Solve the LP relaxation by multiplicative weights and return the fractional usage of each configuration.

    Every length has a dual price in bins and the weight `exp(sharpness * price)`. A configuration's usage is
    proportional to the product of its items' weights. Each step multiplies a length's weight by a power of its
    demand-to-coverage ratio. Each round adds configurations (column generation) and raises the sharpness (inverse
    temperature), until only those priced at a full bin remain in use, as in an optimal solution. The pool is
    initialized with the best-fit decreasing configurations, which cover all lengths.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    prices = np.arange(capacity + 1) / capacity
    initial_usage = usage = dict.fromkeys(
        best_fit_decreasing(Counter(), demand.tolist()), 0.0
    )
    for sharpness in np.geomspace(
        _FIRST_SHARPNESS,
        _LAST_SHARPNESS_PER_TOKEN * capacity,
        rounds if initial_usage else 0,
    ):
        pool = list(
            {
                **initial_usage,
                **usage,
                **dict.fromkeys(best_configurations(prices, demand)),
            }
        )
        entries = [
            (row, length, n)
            for row, items in enumerate(pool)
            for length, n in Counter(items).items()
        ]
        rows, columns, counts = np.array(entries).T.copy()
        sizes = np.bincount(rows, counts)[rows]
        for _ in range(steps):
            surplus = np.bincount(rows, counts * prices[columns]) - 1
            amounts = demand.sum() * np.exp(np.clip(sharpness * surplus, -200, 20))
            contributions = counts * amounts[rows]
            coverage = np.bincount(columns, contributions)[lengths]
            # All items in a bin update its usage at once, so divide the step by the mean number of items per bin.
            items_per_bin = (
                np.bincount(columns, contributions * sizes)[lengths] / coverage
            )
            prices[lengths] += (
                np.log(demand[lengths] / coverage).clip(-3, 1)
                / items_per_bin
                / sharpness
            )
        usage = {
            items: amount
            for items, amount in zip(pool, amounts)
            if amount > _EPSILON * demand.sum()
        }
    return usage


def best_configurations(prices: np.ndarray, demand: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each demanded length, by solving one unbounded knapsack."""
    capacity = len(demand) - 1
    values = np.where(demand > 0, prices, -1.0)
    best_values = np.zeros(capacity + 1)
    choices = [0] * (capacity + 1)
    for residual in range(1, capacity + 1):
        candidates = values[residual:0:-1] + best_values[:residual]
        if candidates[remainder := int(candidates.argmax())] > 0:
            best_values[residual], choices[residual] = (
                candidates[remainder],
                residual - remainder,
            )

    configurations = []
    for length in np.flatnonzero(demand).tolist():
        items, residual = [length], capacity - length
        while choices[residual]:
            items.append(choices[residual])
            residual -= choices[residual]
        configurations.append(tuple(sorted(items, reverse=True)))
    return configurations


def _round_solution(
    usage: dict[Configuration, float], demand: np.ndarray, threshold: float
) -> Counter[Configuration]:
    """Round usage to whole bins, most used first and capped by remaining demand, then pack the rest by best fit."""
    remaining, bins = demand.tolist(), Counter()
    for configuration, amount in sorted(usage.items(), key=lambda entry: -entry[1]):
        if amount < threshold:
            break
        required = Counter(configuration)
        bins[configuration] = min(
            int(amount + 1 - threshold),
            *(remaining[length] // n for length, n in required.items()),
        )
        for length, n in required.items():
            remaining[length] -= n * bins[configuration]
    return best_fit_decreasing(+bins, remaining)


def best_fit_decreasing(
    bins: Counter[Configuration], demand: list[int]
) -> Counter[Configuration]:
    """Add each item, longest first, to the fullest bin that fits it. Identical bins are filled in bulk."""
    capacity = len(demand) - 1
    bins_by_residual: dict[int, list[tuple[Configuration, int]]] = defaultdict(
        list, {capacity: [((), sum(demand))]}
    )
    for configuration, count in bins.items():
        bins_by_residual[capacity - sum(configuration)].append((configuration, count))
    residuals = sorted(bins_by_residual)
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            residual = residuals[bisect_left(residuals, length)]
            configuration, count = bins_by_residual[residual].pop()
            per_bin = min(residual // length, remaining)
            n_filled = min(count, remaining // per_bin)
            remaining -= n_filled * per_bin
            if n_filled < count:
                bins_by_residual[residual].append((configuration, count - n_filled))
            elif not bins_by_residual[residual]:
                residuals.remove(residual)
            if not bins_by_residual[residual - per_bin * length]:
                insort(residuals, residual - per_bin * length)
            bins_by_residual[residual - per_bin * length].append(
                (configuration + (length,) * per_bin, n_filled)
            )

    packed = Counter()
    for residual in residuals:
        for configuration, count in (
            bins_by_residual[residual] if residual < capacity else []
        ):
            packed[tuple(sorted(configuration, reverse=True))] += count
    return packed
