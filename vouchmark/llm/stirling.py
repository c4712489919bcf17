"""Compute arbitrarily large generalised Stirling numbers without tabulating the smaller ones.

The total weight of all seating arrangements of ``n`` customers at ``t`` tables is ``n! / (t! d**t)`` times the
*coefficient* of ``z**n`` in ``f(z)**t``, where ``f(z) = 1 - (1 - z)**d``. Cauchy's formula expresses this as a contour
integral around 0. In terms of ``s = -log(z)``, the contour used here is a hyperbola through the saddle point, along
which the integrand decays quickly with little cancellation. A few hundred quadrature points give about eight digits.
"""

from __future__ import annotations

import math

import numpy as np

# Truncate the contour where the integrand has decayed by this many nats.
_DEPTH = 32
# Chebyshev nodes on [0, 1] (denser towards the ends) for sampling a range, and the degree of the fitted polynomial.
_SPREAD = (1 - np.cos(np.linspace(0, np.pi, 24))) / 2
_DEGREE = 14


def log_spaced_nodes(first: int, last: int) -> np.ndarray:
    """Return a small set of distinct integers spanning ``[first, last]`` on a logarithmic scale."""
    return np.unique(np.rint(first * (last / first) ** _SPREAD).astype(np.int64))


class StirlingCoefficients:
    """Evaluates the log coefficients for a fixed discount."""

    def __init__(self, discount: float) -> None:
        self.discount = discount
        # With a larger slope, the contour would enter the sector where f(z)**t grows.
        self._lean = 0.7 * math.tan(math.pi / 2 * min(1 / discount - 1, 0.5))
        self._nodes, self._weights = np.polynomial.legendre.leggauss(
            32 + math.ceil(24 / self._lean)
        )

    def logs(self, customers: int, tables: np.ndarray) -> np.ndarray:
        """Return the log coefficients for integer table counts between 1 and ``customers``."""
        tables = tables[:, None].astype(float)
        saddle, width = self._saddle_point(customers, tables)
        u_max = np.minimum(
            np.arcsinh(np.pi / width), math.acosh(1 + _DEPTH / self._lean)
        )
        u = u_max * (self._nodes + 1) / 2
        offset = width * (1j * np.sinh(u) - self._lean * (np.cosh(u) - 1))
        jacobian = width * (np.cosh(u) + 1j * self._lean * np.sinh(u))
        log_at_saddle, log_on_contour = (
            tables * self._log_f(s) for s in (saddle + 0j, saddle + offset)
        )
        # With few tables, f(z)**t is close to 1. The constant integrates to 0, so subtract it to preserve precision.
        near_one = log_at_saddle.real > -0.5
        shifted_integrand = np.expm1(log_on_contour * near_one) * np.exp(
            customers * offset - log_at_saddle * near_one
        )
        integrand = np.where(
            near_one,
            shifted_integrand,
            np.exp(log_on_contour - log_at_saddle + customers * offset),
        )
        integral = (
            (integrand * jacobian).real @ self._weights * u_max[:, 0] / (2 * np.pi)
        )
        return np.log(integral) + (log_at_saddle.real + customers * saddle)[:, 0]

    def rough_logs(self, customers: int, tables: np.ndarray) -> np.ndarray:
        """Approximate the log coefficients to within a few nats, using only the height and width of the peak."""
        saddle, width = self._saddle_point(customers, tables)
        log_at_saddle = tables * self._log_f(saddle)
        return (
            log_at_saddle
            + customers * saddle
            + np.log(width * np.minimum(-log_at_saddle, 1))
        )

    def logs_between(self, customers: int, first: int, last: int) -> np.ndarray:
        """Return log coefficients for ``[first, last]``, using an overdetermined polynomial fit where it is accurate."""
        nodes = log_spaced_nodes(first, last)
        tables = np.arange(first, last + 1)
        if len(nodes) <= _DEGREE + 4:
            return self.logs(customers, tables)
        # Factor out this falling factorial: like the coefficients, it curves sharply as tables approaches customers.
        log_falling_factorial = np.append(0, np.log(customers - tables[:-1]).cumsum())
        node_values = self.logs(customers, nodes) - log_falling_factorial[nodes - first]
        fitted = np.polynomial.Chebyshev.fit(
            np.log(nodes / first), node_values, _DEGREE
        )(np.log(tables / first))
        if np.abs(fitted[nodes - first] - node_values).max() < 1e-8 + 1e-13 * customers:
            return fitted + log_falling_factorial
        middle = math.isqrt(first * last)
        return np.append(
            self.logs_between(customers, first, middle),
            self.logs_between(customers, middle + 1, last),
        )

    def _saddle_point(
        self, customers: int, tables: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bisect for the ``s`` where the mean table size is ``customers / tables``; return it and the peak width."""
        low = np.full(tables.shape, -math.log(customers))
        span = math.log(64 * customers)
        while span > 0.01 / math.sqrt(customers):
            span /= 2
            low += span * (
                self._table_size(np.exp(low + span)) * tables > customers + 0.5
            )
        saddle = np.exp(low)
        mean = self._table_size(saddle)
        variance = tables * mean * (1 - mean + (1 - self.discount) / np.expm1(saddle))
        return saddle, np.minimum(saddle, variance**-0.5)

    def _table_size(self, s: np.ndarray) -> np.ndarray:
        expm1_s = np.expm1(s)
        return self.discount / (
            expm1_s * np.expm1(self.discount * np.log1p(1 / expm1_s))
        )

    def _log_f(self, s: np.ndarray) -> np.ndarray:
        """Return ``log(f(z))``. For numerical stability, ``log(1 - z)`` uses different formulas for z near 1 and 0."""
        z = np.exp(-s)
        log_one_minus_z = np.where(
            s.real < 1, np.log(-np.expm1(-s)), -2 * np.arctanh(z / (2 - z))
        )
        return np.log(-np.expm1(self.discount * log_one_minus_z))
