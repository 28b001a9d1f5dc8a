"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend only on the number of tables per dish, so individual seat assignments are
marginalized out (Buntine and Hutter, 2010). Given a restaurant's auxiliary gamma variable g, dishes
are independent, and a dish with c customers and parent probability p has t tables with probability
proportional to ``S(c, t) * (discount * g * p) ** t``. S denotes the generalized Stirling numbers,
the weighted counts of ways to seat c customers at t tables.

Every draw is a deterministic function of a key and a seed, so a dish gets the same sample across
tasks and task retries.
"""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from scoreloom.llm.arrays import CACHE_BLOCK_SIZE, run_offsets, uniform

MAX_EXACT_CUSTOMERS = 64


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float = 0.75
    strength: float = 1.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie in (0, 1) and the strength must be positive"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over existing and new tables."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_appetite(
        self, total_tables: np.ndarray, keys: np.ndarray, seed: int
    ) -> np.ndarray:
        """Sample ``discount * g`` for each restaurant using the Wilson-Hilferty approximation."""
        shape = self.strength / self.discount + total_tables
        cube_root = (
            1 - 1 / (9 * shape) + _sample_normal(keys, seed) / np.sqrt(9 * shape)
        )
        return self.discount * shape * np.maximum(cube_root, 0.01) ** 3

    def draw_tables(
        self, customers: np.ndarray, weight: np.ndarray, keys: np.ndarray, seed: int
    ) -> np.ndarray:
        """Sample each dish's table count; ``weight`` is ``discount * g`` times parent probability.

        Sampling is exact up to `MAX_EXACT_CUSTOMERS`. Larger counts use a saddle-point
        approximation because the Stirling numbers would require quadratic memory.
        """
        tables = np.minimum(customers, 1)
        repeated = np.flatnonzero(customers > 1)
        buckets = np.minimum(customers[repeated], MAX_EXACT_CUSTOMERS + 1).astype(
            np.uint8
        )
        order = np.argsort(buckets, kind="stable")
        boundaries = np.union1d(
            run_offsets(buckets[order]), np.arange(0, len(order), CACHE_BLOCK_SIZE)
        )
        for start, end in pairwise(boundaries):
            block = repeated[order[start:end]]
            sampler = (
                self._exact
                if customers[block[0]] <= MAX_EXACT_CUSTOMERS
                else self._approximate
            )
            tables[block] = sampler(customers[block], weight[block], keys[block], seed)
        return tables

    def _exact(self, customers, weight, keys, seed: int) -> np.ndarray:
        table_counts = np.arange(1, customers[0] + 1)[:, None]
        mass = table_counts.astype(np.float32) * np.log(weight, dtype=np.float32)
        mass += log_stirling(self.discount)[customers[0], table_counts].astype(
            np.float32
        )
        mass -= mass.max(axis=0)
        np.exp(mass, out=mass)
        for prev_row, row in pairwise(mass):
            row += prev_row
        threshold = uniform(keys, 2 * seed).astype(np.float32) * mass[-1]
        return 1 + (mass < threshold).sum(axis=0, dtype=np.uint8)

    def _approximate(self, customers, weight, keys, seed: int) -> np.ndarray:
        # Newton's method finds the tilt z (as log odds) at which the expected customer count
        # matches the observed count.
        discount = self.discount
        extra_customers = customers - 1
        target = np.log(extra_customers / weight)
        tilt = np.where(target > 0, target / (1 - discount), target)
        for _ in range(4):
            softplus = _softplus(tilt)
            tilt -= (tilt - discount * softplus - target) / (
                1 - discount * np.exp(tilt - softplus)
            )
        mean = -weight / discount * np.expm1(-discount * _softplus(tilt))
        variance = mean - extra_customers * np.exp(
            -_softplus(tilt + np.log(1 - discount))
        )
        samples = (
            1 + mean + np.sqrt(np.maximum(variance, 0)) * _sample_normal(keys, seed)
        )
        return np.clip(np.rint(samples), 1, customers)


@cache
def log_stirling(discount: float, size: int = MAX_EXACT_CUSTOMERS) -> np.ndarray:
    """Return a lookup table of log S(c, t) for up to ``size`` customers."""
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, size):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, tables] = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, 1:] = np.logaddexp(
            log_s[customers + 1, 1:], log_s[customers, :-1]
        )
    return log_s


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))


def _sample_normal(keys: np.ndarray, seed: int) -> np.ndarray:
    radius = np.sqrt(-2 * np.log(uniform(keys, 2 * seed)))
    return radius * np.cos(2 * np.pi * uniform(keys, 2 * seed + 1))
