"""Special functions for the lifetime-value models, vectorised with NumPy.

Spark SQL has no log-gamma, digamma or Gauss hypergeometric function. These
helpers run inside Arrow-batched pandas UDFs (one NumPy pass per batch, never
per row) or on the driver over small histograms of model inputs.
"""

from __future__ import annotations

import math

import numpy as np


def digamma(x: float) -> float:
    """ψ(x) for x > 0: recurrence up to 6, then the asymptotic series."""
    result = 0.0
    while x < 6.0:
        result -= 1.0 / x
        x += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return result + math.log(x) - 0.5 * inv - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (
        1.0 / 240 - inv2 / 132))))


def log_hyp2f1(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray,
               tol: float = 1e-16) -> np.ndarray:
    """ln ₂F₁(a, b; c; z) for a, b, c > 0 and 0 ≤ z < 1, element-wise.

    Every series term is positive, so terms are accumulated in log space: the
    sum cannot overflow even when single terms are astronomically large (many
    repeat purchases). Each element runs until the remaining tail, bounded by
    a geometric series, is below ``tol`` of the sum; elements that converge
    leave the active set, so a batch costs as many passes as its slowest row.
    """
    a, b, c, z = (np.asarray(v, dtype=float) for v in (a, b, c, z))
    n = a.shape[0]
    log_u = np.zeros(n)
    log_s = np.zeros(n)
    active = np.nonzero(z > 0)[0]
    log_z = np.log(np.where(z > 0, z, 1.0))
    j = 0
    while active.size:
        aa, bb, cc = a[active], b[active], c[active]
        log_ratio = np.log((aa + j) * (bb + j) / ((cc + j) * (j + 1.0))) + log_z[active]
        log_u[active] += log_ratio
        log_s[active] = np.logaddexp(log_s[active], log_u[active])
        ratio = np.maximum(np.exp(log_ratio), z[active])
        capped = np.minimum(ratio, 1.0 - 1e-12)
        tail_ok = (ratio < 1.0) & (log_u[active] + np.log(capped) - np.log1p(-capped) - log_s[active] < math.log(tol))
        active = active[~tail_ok]
        j += 1
    return log_s


def expected_by_dropout(shape: np.ndarray, b: np.ndarray, odds_of_time: np.ndarray, a: float) -> np.ndarray:
    """Mean of (1 − (1 + k·p)^−s)/p over a dropout chance p ~ Beta(a, b), element-wise in s, b and k.

    These are the purchases expected of a customer known to be active. In
    u = ln(p/(1−p)) the integrand is smooth and falls off exponentially on
    both sides, so equally spaced points give nearly all digits.
    """
    result = np.empty(len(shape))
    step = min(0.125, 0.5 / math.sqrt(1.0 + a))
    low = -40.0 / a - np.log1p(b.max(initial=0.0)) - np.log1p((shape * odds_of_time).max(initial=0.0))
    u = np.arange(low, 40.0 / b.min(initial=40.0) + 5.0, step)
    log_p, log_rest = -np.logaddexp(0.0, -u), -np.logaddexp(0.0, u)
    p = np.exp(log_p)
    rows = max(1, 1_000_000 // len(u))
    for start in range(0, len(shape), rows):
        s, k, other = (v[start:start + rows, None] for v in (shape, odds_of_time, b))
        log_w = a * log_p + other * log_rest
        weight = np.exp(log_w - log_w.max(axis=1, keepdims=True))
        # below 1e-300 the quotient equals its limit
        value = np.where(p > 1e-300, -np.expm1(-s * np.log1p(k * p)) / np.maximum(p, 1e-300), s * k)
        result[start:start + rows] = (weight * value).sum(axis=1) / weight.sum(axis=1)
    return result


def expected_if_active(x: np.ndarray, big_t: np.ndarray, t: np.ndarray, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """The numerator of ``bgnbd_expected``, the same for all last purchase days."""
    shape = r + x
    c = a + b + x - 1.0
    z = t / (alpha + big_t + t)
    series = (c > 0) & (z <= 0.9) & (abs(a - 1.0) > 1e-3)
    active = np.empty(x.shape)
    log_f = log_hyp2f1(shape[series], (b + x)[series], c[series], z[series])
    active[series] = c[series] / (a - 1.0) * -np.expm1(shape[series] * np.log1p(-z[series]) + log_f)
    active[~series] = expected_by_dropout(shape[~series], (b + x)[~series], (t / (alpha + big_t))[~series], a)
    return active


def dropout_odds(x: np.ndarray, t_x: np.ndarray, big_t: np.ndarray, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Odds that a customer has dropped out by now; 0 without repeat purchases."""
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        return np.where(x > 0, a / (b + x - 1.0) * np.exp((r + x) * (np.log(alpha + big_t) - np.log(alpha + t_x))), 0.0)


def bgnbd_expected(x, t_x, big_t, t, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Expected purchases in the next ``t`` periods under BG/NBD (Fader, Hardie and Lee 2005, eq. 10).

    Y(t) = (a+b+x−1)/(a−1) · [1 − (1−z)^(r+x) ₂F₁(r+x, b+x; a+b+x−1; z)]
           / [1 + δ(x>0)·a/(b+x−1)·((α+T)/(α+t_x))^(r+x)],   z = t/(α+T+t).

    The series is slow for z near 1 and loses digits for a near 1; the
    numerator is then integrated over the dropout chance instead.
    """
    x, t_x, big_t, t = (np.asarray(v, dtype=float) for v in (x, t_x, big_t, t))
    return expected_if_active(x, big_t, t, r, alpha, a, b) / (1.0 + dropout_odds(x, t_x, big_t, r, alpha, a, b))


def gamma_gamma_expected(x, m, p: float, q: float, gamma: float) -> np.ndarray:
    """Conditional mean spend per purchase (Fader and Hardie 2013); NaN when p·x + q ≤ 1."""
    x, m = np.asarray(x, dtype=float), np.asarray(m, dtype=float)
    den = p * x + q - 1.0
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(den > 0, p * (gamma + x * m) / den, np.nan)


def discounted_clv(x, t_x, big_t, m, bg: dict, gg: dict, months: int = 12, discount: float = 0.01,
                   month_days: float = 30.0) -> np.ndarray:
    """Σ_k E[M] · (Y(30k) − Y(30(k−1))) / (1+d)^k for k = 1..months; 0 when x = 0."""
    x = np.asarray(x, dtype=float)
    spend = gamma_gamma_expected(x, m, gg["p"], gg["q"], gg["gamma"])
    total = np.zeros(x.shape)
    previous = np.zeros(x.shape)
    for k in range(1, months + 1):
        current = bgnbd_expected(x, t_x, big_t, np.full(x.shape, month_days * k), bg["r"], bg["alpha"], bg["a"], bg["b"])
        total += spend * (current - previous) / (1.0 + discount) ** k
        previous = current
    return np.where(x > 0, total, 0.0)
