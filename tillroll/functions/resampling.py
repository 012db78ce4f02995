"""Weighted likelihoods of the lifetime-value models, for refits on resampled customers.

Each function takes one parameter vector and NumPy columns of customers with
their weights, and returns the log-likelihood followed by its slopes.
"""

from __future__ import annotations

import math

import numpy as np

# chance of at most 0, 1, 2, ... draws of one customer when as many are drawn as there are
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def draw_weights(keys: np.ndarray, draw: int) -> np.ndarray:
    """How often resample ``draw`` holds each customer: Poisson counts fixed by the customer's 64-bit key.

    Every task and every retry finds the same counts, so no resample is stored.
    """
    h = keys ^ np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWS, (h ^ (h >> np.uint64(31))) / 2.0**64, side="right").astype(float)


def log_gamma(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln Γ and its slope for positive numbers: eight steps up, then the asymptotic series."""
    steps = v[..., None] + np.arange(8)
    y = v + 8.0
    i = 1.0 / (y * y)
    value = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + (1 / 12 - i * (1 / 360 - i * (1 / 1260 - i / 1680))) / y
    slope = np.log(y) - 0.5 / y - i * (1 / 12 - i * (1 / 120 - i * (1 / 252 - i / 240)))
    return value - np.log(steps).sum(axis=-1), slope - (1.0 / steps).sum(axis=-1)


def purchase_likelihood(theta: np.ndarray, x: np.ndarray, t_x: np.ndarray, age: np.ndarray, w: np.ndarray) -> np.ndarray:
    """BG/NBD log-likelihood of repeat customers and its slopes in r, alpha, a and b."""
    r, alpha, a, b = theta
    total = w.sum()
    by_x = np.bincount(x.astype(int), w)
    at = np.flatnonzero(by_x)
    (g_r, d_r), (g_b, d_b), (g_ab, d_ab) = (log_gamma(v + at) for v in (r, b, a + b))
    (r0, s_r), (b0, s_b), (ab0, s_ab) = (log_gamma(np.array(v)) for v in (r, b, a + b))
    n = by_x[at]
    log_age, log_last = np.log(alpha + age), np.log(alpha + t_x)
    active, gone = -(r + x) * log_age, math.log(a) - np.log(b + x - 1.0) - (r + x) * log_last
    either = np.logaddexp(active, gone)
    p_active, p_gone = np.exp(active - either), np.exp(gone - either)
    common = total * s_ab - n @ d_ab
    return np.array([
        n @ (g_r + g_b - g_ab) + total * (ab0 - r0 - b0 + r * math.log(alpha)) + w @ either,
        n @ d_r + total * (math.log(alpha) - s_r) - w @ (p_active * log_age + p_gone * log_last),
        total * r / alpha - w @ ((r + x) * (p_active / (alpha + age) + p_gone / (alpha + t_x))),
        common + w @ p_gone / a,
        common + n @ d_b - total * s_b - w @ (p_gone / (b + x - 1.0))])


def spend_likelihood(theta: np.ndarray, x: np.ndarray, m: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gamma-Gamma log-likelihood of customers with spend and its slopes in p, q and gamma."""
    p, q, g = theta
    total = w.sum()
    by_x = np.bincount(x.astype(int), w)
    at = np.flatnonzero(by_x)
    n = by_x[at]
    (g_all, d_all), (g_own, d_own) = log_gamma(p * at + q), log_gamma(p * at)
    q0, s_q = log_gamma(np.array(q))
    logs, spent = np.log(g + x * m), np.log(x * m)
    return np.array([
        n @ (g_all - g_own) + total * (q * math.log(g) - q0) + w @ (p * x * spent - np.log(m) - (p * x + q) * logs),
        n @ (at * (d_all - d_own)) + w @ (x * (spent - logs)),
        n @ d_all + total * (math.log(g) - s_q) - w @ logs,
        total * q / g - w @ ((p * x + q) / (g + x * m))])
