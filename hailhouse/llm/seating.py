"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Prediction needs only the table count for each dish. These counts are conditionally independent given one
auxiliary Gamma variable per restaurant and the parent's probability of the dish, so each task can resample
its own counts locally.
"""

from typing import NamedTuple

import numpy as np

from hailhouse.llm.text import find_runs, stable_argsort

# Maximum customers per dish for which the table count is sampled exactly, using generalized Stirling numbers.
_LOOKUP_TABLE_SIZE = 1024


class PitmanYorParams(NamedTuple):
    """The ``discount`` (between 0 and 1) and ``strength`` (positive) shared by all restaurants at one level."""

    discount: float
    strength: float

    def openness(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable given its table count, scaled by the discount."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample each dish's table count. ``table_weight`` is the ``openness`` sample times the parent probability.

        The probability of t tables is proportional to ``table_weight ** t`` times the generalized Stirling number,
        which is the total weight of all seating arrangements with t tables.
        """
        tables = np.minimum(customers, 1)
        log_weight = np.log(np.maximum(table_weight, 1e-300))
        small = np.flatnonzero((customers > 1) & (customers <= _LOOKUP_TABLE_SIZE))
        small = small[stable_argsort(customers[small])]
        log_stirling = np.zeros(1)
        for start, end in zip(*find_runs(customers[small])):
            dishes = small[start:end]
            while len(log_stirling) < customers[dishes[0]]:
                log_stirling = self._seat_one_more(log_stirling)
            logits = log_stirling + log_weight[dishes, None] * np.arange(
                len(log_stirling)
            )
            cum_weights = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[dishes] = 1 + (
                cum_weights < cum_weights[:, -1:] * rng.random((len(dishes), 1))
            ).sum(axis=1)
        large = np.flatnonzero(customers > _LOOKUP_TABLE_SIZE)
        tables[large] = 1 + rng.binomial(
            customers[large] - 1, self._table_share(customers[large], log_weight[large])
        )
        return tables

    def seats(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalized probability that the next customer joins one of a dish's existing tables."""
        return customers - self.discount * tables

    def new_seats(self, total_tables: np.ndarray | int) -> np.ndarray:
        """Return the unnormalized probability of opening a new table, whose dish is drawn from the parent."""
        return self.strength + self.discount * total_tables

    def _seat_one_more(self, log_stirling: np.ndarray) -> np.ndarray:
        num_customers = len(log_stirling)
        log_existing = log_stirling + np.log(
            num_customers - self.discount * np.arange(1, num_customers + 1)
        )
        return np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )

    def _table_share(self, customers: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        """Estimate the expected number of tables per customer.

        Uses a saddle-point approximation of the Stirling numbers, which is accurate for large customer counts.
        """
        low = np.full(len(customers), -60.0)
        high = np.full(len(customers), 600.0)
        for _ in range(40):
            logit = (low + high) / 2
            log_complement = -np.logaddexp(0, logit)
            too_low = log_weight + logit + self.discount * log_complement < np.log(
                customers
            )
            low = np.where(too_low, logit, low)
            high = np.where(too_low, high, logit)
        return np.minimum(
            np.exp(log_weight)
            * -np.expm1(self.discount * log_complement)
            / (self.discount * customers),
            1,
        )
