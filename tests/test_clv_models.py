"""Lifetime-value models: expected purchases, spend, CLV and the likelihood fits."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillroll.functions import special
from tillroll.operators import clv

# CDNOW estimates of Fader, Hardie and Lee (2005)
CDNOW = dict(r=0.243, alpha=4.414, a=0.793, b=2.426)


@pytest.mark.parametrize("x, t_x, big_t, t, expected", [
    (2, 30.43, 38.86, 39, 1.226028), (0, 0, 38.86, 39, 0.195098), (200, 700, 720, 360, 40.734410),
    (1, 1, 1, 360, 10.550980), (2500, 3000, 3001, 3600, 2137.299202)])
def test_expected_purchases_reference_values(x, t_x, big_t, t, expected):
    y = special.bgnbd_expected(np.array([x]), np.array([t_x]), np.array([big_t]), np.array([t]), **CDNOW)[0]
    assert y == pytest.approx(expected, abs=5e-7)


def test_expected_purchases_rise_with_horizon():
    ts = np.array([1.0, 30, 90, 365, 3650])
    y = special.bgnbd_expected(np.full(5, 3.0), np.full(5, 100.0), np.full(5, 200.0), ts, **CDNOW)
    assert np.all(np.diff(y) > 0)


def test_digamma_matches_finite_difference_of_lgamma():
    for x in (0.3, 1.0, 2.5, 17.0, 250.0):
        h = 1e-6
        numeric = (math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h)
        assert special.digamma(x) == pytest.approx(numeric, rel=1e-6)


def test_clv_and_spend_on_a_summary(spark):
    summary = spark.createDataFrame([(1, 3, 200, 300, 50.0), (2, 0, 0, 100, 0.0)],
                                    "customer_id long, x long, t_x int, T int, m double")
    bg = dict(r=2.0, alpha=500.0, a=0.8, b=12.0)
    gg = dict(p=2.5, q=10.0, gamma=250000.0)
    values = {r["customer_id"]: r["predicted_clv"] for r in clv.predicted_clv(summary, bg, gg).collect()}
    assert values[2] == 0.0
    spend = 2.5 * (250000 + 3 * 50.0) / (2.5 * 3 + 10 - 1)
    ys = [special.bgnbd_expected(np.array([3.0]), np.array([200.0]), np.array([300.0]), np.array([30.0 * k]),
                                 2.0, 500.0, 0.8, 12.0)[0] if k else 0.0 for k in range(13)]
    expected = sum(spend * (ys[k] - ys[k - 1]) / 1.01 ** k for k in range(1, 13))
    assert values[1] == pytest.approx(round(expected, 2), abs=0.011)
    assert clv.expected_spend(summary, gg).collect()[0]["expected_spend"] == pytest.approx(spend)


def _simulate_bgnbd(rng, n, r, alpha, a, b, horizon):
    rows = []
    for i in range(n):
        lam = rng.gamma(r, 1.0 / alpha)
        p = rng.beta(a, b)
        t, last, x, alive = 0.0, 0.0, 0, True
        while alive:
            t += rng.exponential(1.0 / lam)
            if t > horizon:
                break
            x += 1
            last = t
            alive = rng.random() > p
        rows.append((i, x, last, horizon))
    return rows


def test_bgnbd_fit_is_a_maximum(spark):
    rng = np.random.default_rng(11)
    rows = _simulate_bgnbd(rng, 4000, 0.8, 40.0, 0.6, 3.0, 300.0)
    summary = spark.createDataFrame([(i, x, float(tx), float(tt), 1.0) for i, x, tx, tt in rows],
                                    "customer_id long, x long, t_x double, T double, m double")
    fit = clv.bgnbd_fit(summary)
    assert fit.converged and not fit.at_bound
    # the fit uses repeat customers only (a truncated sample), so the check is
    # that the returned point is a maximum whose likelihood is reported exactly
    repeat = [(x, tx, tt) for _, x, tx, tt in rows if x > 0]

    def ll(r, alpha, a, b):
        total = 0.0
        for x, tx, tt in repeat:
            l1 = -(r + x) * math.log(alpha + tt)
            l2 = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(alpha + tx)
            total += (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b)
                      + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x) + np.logaddexp(l1, l2))
        return total
    best = ll(**fit.params)
    assert best == pytest.approx(fit.log_likelihood, rel=1e-9)
    for name in fit.params:
        for factor in (0.98, 1.02):
            moved = dict(fit.params, **{name: fit.params[name] * factor})
            assert ll(**moved) <= best + 1e-6


def test_gamma_gamma_fit_recovers_parameters(spark):
    rng = np.random.default_rng(5)
    p, q, gamma = 6.0, 4.0, 15.0
    rows = []
    for i in range(3000):
        x = int(rng.integers(1, 10))
        nu = rng.gamma(q, 1.0 / gamma)
        m = float(np.mean(rng.gamma(p, 1.0 / nu, size=x)))
        rows.append((i, x, 0, 0, m))
    summary = spark.createDataFrame(rows, "customer_id long, x long, t_x int, T int, m double")
    fit = clv.gamma_gamma_fit(summary)
    assert fit.converged
    assert fit.params["p"] == pytest.approx(p, rel=0.25)
    assert fit.params["q"] == pytest.approx(q, rel=0.35)


def test_probability_alive_matches_formula(spark):
    rows = [(1, 0, 0, 50), (2, 3, 40, 300), (3, 50, 700, 720), (4, 2000, 10, 3000)]
    summary = spark.createDataFrame(rows, "customer_id long, x long, t_x int, T int")
    got = {r["customer_id"]: r["p_alive"] for r in clv.probability_alive(summary, CDNOW).collect()}
    r, alpha, a, b = CDNOW["r"], CDNOW["alpha"], CDNOW["a"], CDNOW["b"]
    for cid, x, t_x, big_t in rows:
        if x == 0:
            expected = 1.0
        else:
            log_odds = math.log(a / (b + x - 1)) + (r + x) * (math.log(alpha + big_t) - math.log(alpha + t_x))
            expected = 0.0 if log_odds > 700 else 1 / (1 + math.exp(log_odds))
        assert got[cid] == pytest.approx(expected, rel=1e-12, abs=1e-300)


def test_expected_purchases_far_ahead_match_closed_form_and_series():
    # for a = 2 and b = 1 the mean over the dropout chance has a closed form
    for ahead in (10.0, 1e3, 3e5, 1e9):
        k, shape = ahead / 10.0, 1.5
        exact = 2 * (1 - (1 - (1 + k) ** (1 - shape)) / (k * (shape - 1)))
        got = special.bgnbd_expected([0.0], [0.0], [5.0], [ahead], r=shape, alpha=5.0, a=2.0, b=1.0)[0]
        assert abs(got / exact - 1) < 1e-9
    x = np.array([0.0, 1.0, 7.0, 300.0, 4000.0])
    for a, b, r in ((0.8, 12.0, 2.0), (0.793, 2.426, 0.243), (0.05, 0.3, 0.5), (30.0, 40.0, 3.0)):
        shape, k = r + x, np.full(5, 1.5)
        c, z = a + b + x - 1, k / (1 + k)
        keep = c > 0
        series = c / (a - 1) * -np.expm1(shape * np.log1p(-z) + special.log_hyp2f1(shape[keep], (b + x)[keep], c[keep], z[keep])) if keep.all() else None
        direct = special.expected_by_dropout(shape, b + x, k, a)
        assert series is None or np.allclose(direct, series, rtol=1e-8)
        assert (direct > 0).all()
