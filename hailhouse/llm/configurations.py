"""The configuration linear program (LP) for bin packing, over a histogram of chunk lengths.

A configuration is a list of lengths that fit in one sequence. The LP minimizes the fractional number of
sequences needed to cover the demand for every length. Its size depends only on the capacity.
"""

from collections import Counter, defaultdict
from itertools import chain

import numpy as np

from hailhouse.llm.text import Ragged, lengths_to_offsets

Configuration = tuple[int, ...]

_PRICINGS, _UPDATES_PER_PRICING = 80, 10
# Step sizes for updating a length's dual price from its shortfall, and a configuration's amount from its profit.
_PRICE_RATE, _AMOUNT_RATE = 0.005, 40.0
# Round an amount up when its fractional part reaches the threshold. The best one depends on histogram sparsity.
_ROUNDING_THRESHOLDS = (1.0, 0.75, 0.5, 0.25, 0.05)


def plan_sequences(demand: np.ndarray) -> dict[Configuration, int]:
    """Return the sequence count per configuration needed to pack exactly ``demand[length]`` chunks of each length.

    The capacity is the last index of ``demand``. The LP solution is rounded, and best-fit decreasing packs the rest.
    """
    amounts, _ = solve_fractional(demand)
    return min(
        (
            _round_solution(amounts, demand, threshold)
            for threshold in _ROUNDING_THRESHOLDS
        ),
        key=lambda plan: sum(plan.values()),
    )


def solve_fractional(demand: np.ndarray) -> tuple[dict[Configuration, float], float]:
    """Return a near-optimal LP solution, found by multiplicative weights, and a lower bound on the sequence count.

    A length's dual price increases while its demand is not covered, and a configuration's amount increases while
    the total price of its chunks exceeds its cost of one sequence. Between updates, solving a knapsack at the
    current prices adds new configurations (column generation).
    """
    has_demand = demand > 0
    prices = np.arange(len(demand)) / (len(demand) - 1) * has_demand
    pool, lower_bound = {}, 0.0
    for iteration in range(_PRICINGS if has_demand.any() else 0):
        candidates, best_value = solve_knapsack(prices)
        lower_bound = max(lower_bound, prices @ demand / best_value)
        for candidate in candidates:
            if candidate not in pool:
                pool[candidate] = (
                    min(
                        demand[length] / candidate.count(length)
                        for length in set(candidate)
                    )
                    / (1 + iteration) ** 2
                )
        chunk_lengths = Ragged(
            np.fromiter(chain.from_iterable(pool), np.int64),
            lengths_to_offsets(list(map(len, pool))),
        )
        config_indices, amounts = chunk_lengths.owners(), np.array(list(pool.values()))
        for _ in range(_UPDATES_PER_PRICING):
            coverage = np.bincount(
                chunk_lengths.values, amounts[config_indices], len(demand)
            )
            shortfall = np.log((demand + 1e-9) / (coverage + 1e-9))
            prices *= np.exp(_PRICE_RATE * shortfall.clip(-0.5, 0.5))
            # Applying the shortfall again anticipates the next prices, which keeps prices and amounts from oscillating.
            config_values = np.bincount(
                config_indices,
                (prices * (_AMOUNT_RATE + shortfall))[chunk_lengths.values],
            )
            amounts *= np.exp((config_values - _AMOUNT_RATE).clip(max=1))
        pool = {
            configuration: amount
            for configuration, amount in zip(pool, amounts.tolist())
            if amount > 1e-3
        }
    return pool, lower_bound


def solve_knapsack(prices: np.ndarray) -> tuple[list[Configuration], float]:
    """Return the highest-value configuration containing each length with a nonzero price, and the maximum value.

    A single unbounded knapsack table covers all lengths, since it stores the optimum for every smaller capacity.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    choices = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        values = best_values[:free_space] + prices[free_space:0:-1]
        remainder = int(values.argmax())
        best_values[free_space], choices[free_space] = (
            values[remainder],
            free_space - remainder,
        )

    has_price, candidates = (prices > 0).tolist(), []
    for length in np.flatnonzero(prices).tolist():
        chunk_lengths = [length]
        free_space = capacity - length
        while free_space:
            # A zero-price length represents unused space.
            chunk_lengths += [choices[free_space]] * has_price[choices[free_space]]
            free_space -= choices[free_space]
        candidates.append(tuple(sorted(chunk_lengths, reverse=True)))
    return candidates, best_values[-1]


def best_fit_decreasing(
    plan: dict[Configuration, int], demand: list[int]
) -> dict[Configuration, int]:
    """Return the plan extended with the chunks in ``demand``, placed longest first in the tightest-fitting sequence."""
    capacity = len(demand) - 1
    by_free_space: dict[int, Counter] = defaultdict(Counter)

    def add_sequences(configuration: Configuration, count: int) -> None:
        if configuration and count:
            by_free_space[capacity - sum(configuration)][
                tuple(sorted(configuration, reverse=True))
            ] += count

    for configuration, count in plan.items():
        add_sequences(configuration, count)
    for length in range(capacity, 0, -1):
        remaining, free_space = demand[length], length
        while remaining:
            while free_space < capacity and not by_free_space[free_space]:
                free_space += 1
            configuration, count = (
                by_free_space[free_space].popitem()
                if free_space < capacity
                else ((), remaining)
            )
            chunks_per_sequence = min(free_space // length, remaining)
            filled_count = min(count, remaining // chunks_per_sequence)
            add_sequences(configuration + (length,) * chunks_per_sequence, filled_count)
            add_sequences(configuration, count - filled_count)
            remaining -= chunks_per_sequence * filled_count
    return {
        configuration: count
        for group in by_free_space.values()
        for configuration, count in group.items()
    }


def _round_solution(
    amounts: dict[Configuration, float], demand: np.ndarray, threshold: float
) -> dict[Configuration, int]:
    plan, remaining = Counter(), demand.tolist()
    integer_parts = [
        (configuration, int(amount))
        for configuration, amount in amounts.items()
        if amount >= 1
    ]
    rounded_up = sorted(
        (key for key in amounts if amounts[key] % 1 >= threshold),
        key=lambda key: -(amounts[key] % 1),
    )
    for configuration, count in [
        *integer_parts,
        *((configuration, 1) for configuration in rounded_up),
    ]:
        count = min(
            count,
            *(
                remaining[length] // configuration.count(length)
                for length in set(configuration)
            )
        )
        plan[configuration] += count
        for length in configuration:
            remaining[length] -= count
    return best_fit_decreasing(plan, remaining)
