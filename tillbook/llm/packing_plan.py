"""Bin packing from a histogram of lengths, using the configuration linear program (LP).

A configuration is a list of lengths that fit into one sequence. The LP (Gilmore and Gomory, 1961)
minimises total configuration usage while covering the demand for every length. It is solved by
multiplicative weights: a length's price rises while its demand is unmet, and a configuration's
usage rises while the total price of its lengths exceeds its cost of one sequence. New
configurations come from a knapsack over the prices (column generation). Runtime depends on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Configuration = tuple[int, ...]
Plan = Counter[Configuration]

_PRICING_ROUNDS = 30
_UPDATES_PER_ROUND = 30
# Usage decays by a factor of e per round for a configuration priced this far below its cost.
_TEMPERATURE = 0.01
_MAX_GROWTH = 3.0
_TRIAL_SHARE = 0.01
_NEGLIGIBLE_USE = 1e-4
_ROUNDING_FRACTIONS = (1.0, 0.99, 0.97, 0.9, 0.7, 0.4, 0.0)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return the number of sequences per configuration, covering the histogram exactly.

    The fractional solution is rounded down and the remaining pieces are packed by best fit. A
    larger remainder allows more combinations, so several rounding fractions are tried. The last
    leaves every piece to best fit, so the plan is at least as good as best-fit decreasing.
    """
    usage = solve_relaxation(histogram, capacity)
    plans = (
        _round_solution(usage, fraction, histogram, capacity)
        for fraction in _ROUNDING_FRACTIONS
    )
    return min(plans, key=Counter.total)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation and return each configuration's fractional usage."""
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    demand, prices = np.zeros((2, capacity + 1))
    demand[lengths], prices[lengths] = [
        histogram[n] for n in lengths
    ], lengths / capacity
    usage = dict(best_fit(histogram, capacity))

    for _ in range(_PRICING_ROUNDS):
        for candidate in _solve_pricing_knapsack(lengths, prices, capacity):
            if candidate not in usage:
                max_usage = min(
                    histogram[n] / per_sequence
                    for n, per_sequence in Counter(candidate).items()
                )
                usage[candidate] = _TRIAL_SHARE * max_usage
        updated_usage = _apply_multiplicative_updates(usage, prices, demand)
        usage = {
            config: amount
            for config, amount in zip(usage, updated_usage)
            if amount > _NEGLIGIBLE_USE
        }
    return usage


def best_fit(
    histogram: Mapping[int, int], capacity: int, initial_plan: Plan | None = None
) -> Plan:
    """Pack pieces using best-fit decreasing, starting from ``initial_plan`` if given."""
    bins = sorted(
        (capacity - sum(config), config, count)
        for config, count in (initial_plan or {}).items()
    )
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, config, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    config + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if config and n_filled < count:
                insort(bins, (free_space, config, count - n_filled))
            remaining -= per_sequence * n_filled
    plan = Counter()
    for _, config, count in bins:
        plan[tuple(sorted(config, reverse=True))] += count
    return plan


def _solve_pricing_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[Configuration]:
    """Yield the highest-value configuration containing each length, using an unbounded knapsack."""
    # Break ties in favour of the configuration with the fewest pieces.
    item_values = prices[lengths] - 1e-9
    best_values = np.zeros(capacity + 1)
    best_configs = [()] * (capacity + 1)
    for size in range(lengths[0], capacity + 1):
        feasible_lengths = lengths[: lengths.searchsorted(size, side="right")]
        candidate_values = (
            item_values[: len(feasible_lengths)] + best_values[size - feasible_lengths]
        )
        best_index = candidate_values.argmax()
        length = int(feasible_lengths[best_index])
        best_values[size], best_configs[size] = candidate_values[best_index], (
            length,
            *best_configs[size - length],
        )
    for length in lengths.tolist():
        yield tuple(sorted((length, *best_configs[capacity - length]), reverse=True))


def _apply_multiplicative_updates(
    usage: Mapping[Configuration, float], prices: np.ndarray, demand: np.ndarray
):
    """Apply multiplicative updates to ``prices`` in place and return the updated usage."""
    piece_lengths = np.fromiter(
        (length for config in usage for length in config), np.intp
    )
    config_indices = np.repeat(np.arange(len(usage)), list(map(len, usage)))
    initial_usage = np.fromiter(usage.values(), float)
    for _ in range(_UPDATES_PER_ROUND):
        profits = np.bincount(config_indices, prices[piece_lengths]) - 1
        updated_usage = initial_usage * np.exp(
            (profits / _TEMPERATURE).clip(max=_MAX_GROWTH)
        )
        coverage = np.bincount(
            piece_lengths, updated_usage[config_indices], len(demand)
        )
        prices *= (demand / coverage.clip(_NEGLIGIBLE_USE)) ** _TEMPERATURE
    return updated_usage


def _round_solution(
    usage: Mapping[Configuration, float],
    fraction: float,
    histogram: Mapping[int, int],
    capacity: int,
) -> Plan:
    remaining, plan = Counter(histogram), Counter()
    for config in sorted(usage, key=usage.get, reverse=True):
        if (target_count := round(fraction * usage[config])) == 0:
            break
        length_counts = Counter(config)
        if count := min(
            target_count,
            *(
                remaining[length] // per_sequence
                for length, per_sequence in length_counts.items()
            ),
        ):
            plan[config] = count
            remaining.subtract(
                {
                    length: per_sequence * count
                    for length, per_sequence in length_counts.items()
                }
            )
    return best_fit(remaining, capacity, plan)
