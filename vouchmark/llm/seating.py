"""Pitman-Yor Chinese restaurant process: predictive probabilities and Gibbs sampling of table counts.

Each token is a customer, its word is a *dish*, and it sits at a table serving that dish. Each table is in turn a
customer of the parent restaurant. Predictions depend on the seating arrangement only through its table counts, so a
Gibbs step resamples all customers of a dish at once and stores only the table count. The count is sampled from its
exact conditional distribution, regardless of the number of customers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from vouchmark.llm.arrays import mix64, run_start_mask
from vouchmark.llm.stirling import StirlingCoefficients, log_spaced_nodes

# Stirling numbers are computed by recurrence up to this many customers, and by numerical integration above it.
_MAX_TABULATED = 2_048
# Table counts this many nats below the mode are too improbable for the random numbers' precision to resolve.
_NEGLIGIBLE_LOG_ODDS = 45
_MAX_WINDOW_WIDTH = 500
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(24)

# Maps the current table counts of a set of dishes to the weight of opening a new table for each.
LogWeightFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class RestaurantParams:
    """Hyperparameters shared by all restaurants at one level. ``discount`` must be strictly between 0 and 1."""

    discount: float
    strength: float

    def predict(
        self,
        dish_counts: tuple[np.ndarray, np.ndarray],
        total_counts: tuple[np.ndarray, np.ndarray],
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's probability from its own and its restaurant's (customers, tables) and its parent probability."""
        (customers, tables), (total_customers, total_tables) = dish_counts, total_counts
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_prob: np.ndarray,
        parent_increment: float,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Sample each dish's table count, conditioned on the tables of the other dishes in its restaurant.

        ``parent_prob`` is the dish's parent probability excluding its own tables, each of which adds
        ``parent_increment``. ``seeds`` are hashes used in place of random numbers, so task retries are deterministic.
        """
        other_tables, parent_prob = (
            np.broadcast_to(values, customers.shape)
            for values in (other_tables, parent_prob)
        )

        def make_weight_fn(dishes: np.ndarray) -> LogWeightFunction:
            base_weight = self.strength + self.discount * other_tables[dishes]
            base_prob = parent_prob[dishes]
            return lambda n_tables: (base_weight + self.discount * n_tables) * (
                base_prob + parent_increment * n_tables
            )

        tables = np.minimum(customers, 1)
        repeated_dishes = np.flatnonzero(customers > 1)
        repeated_dishes = repeated_dishes[np.argsort(customers[repeated_dishes])]
        max_count = customers[customers <= _MAX_TABULATED].max(initial=1)
        *dishes_by_count, large_dishes = np.split(
            repeated_dishes,
            np.searchsorted(customers[repeated_dishes], np.arange(3, max_count + 2)),
        )
        # Log generalised Stirling numbers: the total weight of all seating arrangements with 1, 2, ... tables.
        log_stirling = np.zeros(1)
        for n_seated, dishes in enumerate(dishes_by_count, 1):
            log_join_weights = log_stirling + np.log(
                n_seated - self.discount * np.arange(1, n_seated + 1)
            )
            log_stirling = np.logaddexp(
                np.append(log_join_weights, -np.inf), np.append(-np.inf, log_stirling)
            )
            if len(dishes):
                tables[dishes] = 1 + _sample_categorical(
                    _table_count_log_odds(log_stirling, make_weight_fn(dishes)),
                    seeds[dishes],
                )
        coefficients = (
            StirlingCoefficients(self.discount) if len(large_dishes) else None
        )
        run_starts = np.flatnonzero(
            run_start_mask(
                customers[large_dishes],
                other_tables[large_dishes],
                parent_prob[large_dishes],
            )
        )
        for dishes in np.split(large_dishes, run_starts)[1:]:
            min_tables, log_odds = _odds_of_many(
                coefficients, int(customers[dishes[0]]), make_weight_fn(dishes[:1])
            )
            tables[dishes] = min_tables + _sample_categorical(
                log_odds[:, None], seeds[dishes]
            )
        return tables


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model and sampler settings. Predictions are averaged over ``samples`` Gibbs sweeps after ``burn_in`` sweeps."""

    contexts: RestaurantParams = RestaurantParams(discount=0.85, strength=20.0)
    root: RestaurantParams = RestaurantParams(discount=0.7, strength=20.0)
    burn_in: int = 1
    samples: int = 2
    seed: int = 0


def _table_count_log_odds(
    log_stirling: np.ndarray, appeal: LogWeightFunction
) -> np.ndarray:
    """Return the unnormalised log probabilities of 1, 2, ... tables, with one column per dish."""
    cumulative_log_weights = np.log(
        appeal(np.arange(1, len(log_stirling))[:, None])
    ).cumsum(axis=0)
    return log_stirling[:, None] + np.pad(cumulative_log_weights, ((1, 0), (0, 0)))


def _odds_of_many(
    coefficients: StirlingCoefficients, customers: int, appeal: LogWeightFunction
) -> tuple[int, np.ndarray]:
    """Find the range of non-negligible table counts, and return its start and the log odds across it."""

    def log_new_table_weight(tables: np.ndarray) -> np.ndarray:
        return np.log(appeal(tables) / (coefficients.discount * (tables + 1)))

    first, last, narrowed = 1, customers, True
    while narrowed and last - first > _MAX_WINDOW_WIDTH:
        nodes = log_spaced_nodes(first, last)
        log_odds = coefficients.rough_logs(customers, nodes) + np.append(
            0, _approx_interval_sums(log_new_table_weight, nodes).cumsum()
        )
        significant = np.flatnonzero(log_odds > log_odds.max() - _NEGLIGIBLE_LOG_ODDS)
        first, last = nodes[
            np.clip([significant[0] - 1, significant[-1] + 1], 0, len(nodes) - 1)
        ].tolist()
        narrowed = 2 * (last - first) < nodes[-1] - nodes[0]
    cumulative_log_weights = np.append(
        0, log_new_table_weight(np.arange(first, last)).cumsum()
    )
    return (
        first,
        coefficients.logs_between(customers, first, last) + cumulative_log_weights,
    )


def _approx_interval_sums(
    term_fn: Callable[[np.ndarray], np.ndarray], nodes: np.ndarray
) -> np.ndarray:
    """Approximate the sum of a smooth function over each ``[nodes[i], nodes[i + 1])`` by Gauss-Legendre quadrature."""
    widths = np.diff(nodes)
    return (
        term_fn(nodes[:-1, None] - 0.5 + widths[:, None] * (_POINTS + 1) / 2)
        @ _WEIGHTS
        * widths
        / 2
    )


def _sample_categorical(log_odds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample one row index for each column of log odds."""
    cumulative = np.exp(log_odds - log_odds.max(axis=0)).cumsum(axis=0)
    return (cumulative < _hash_to_uniform(seeds) * cumulative[-1]).sum(axis=0)


def _hash_to_uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix64(seeds) >> np.uint64(12)) + 0.5) / 2**52
