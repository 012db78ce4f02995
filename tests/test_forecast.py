"""Revenue forecast: weighted likelihoods, refits on resamples, and sums against plain loops."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.functions import resampling, special
from tillroll.operators import clv, forecast

SCHEMA = "customer_id long, x long, t_x int, T int, m double"


def drawn_customers(count: int) -> list[tuple]:
    """Made-up customers with one-timers, heavy buyers and one without spend."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(count):
        age = int(rng.integers(30, 700))
        x = int(min(rng.geometric(0.15) - 1, age))
        last = int(rng.integers(x, age + 1)) if x else 0
        rows.append((i, x, last, age, float(rng.gamma(6, 1 / rng.gamma(4, 1 / 15.0))) if x else 0.0))
    return [*rows, (count, 2, 30, 60, 0.0)]


def total(rows, bg, gg, months):
    x, t_x, age, m = (np.array(c, float) for c in list(zip(*rows))[1:])
    return special.discounted_clv(x, t_x, age, m, bg, gg, months).sum()


def test_slopes_match_small_steps():
    rng = np.random.default_rng(1)
    x, w, m = rng.integers(1, 60, 200).astype(float), rng.poisson(1, 200).astype(float), rng.gamma(3, 10, 200)
    age = x + rng.integers(5, 600, 200)
    for likelihood, theta, columns in ((resampling.purchase_likelihood, np.array([0.7, 40.0, 0.8, 3.0]), (x, x + 2, age, w)),
                                       (resampling.spend_likelihood, np.array([2.5, 4.0, 30.0]), (x, m, w))):
        slopes = likelihood(theta, *columns)[1:]
        for k, slope in enumerate(slopes):
            step = np.zeros(len(theta))
            step[k] = 1e-5 * theta[k]
            numeric = (likelihood(theta + step, *columns)[0] - likelihood(theta - step, *columns)[0]) / (2 * step[k])
            assert slope == pytest.approx(numeric, rel=1e-4, abs=1e-3)


def test_forecast_sums_customers_and_refits_resamples(spark):
    rows = drawn_customers(600)
    summary = spark.createDataFrame(rows, SCHEMA)
    found = forecast.revenue_forecast(summary, draws=20).collect()
    bg, gg = clv.bgnbd_fit(summary).params, clv.gamma_gamma_fit(summary).params
    assert [r.month for r in found] == list(range(1, 13))
    for r in (found[0], found[11]):
        assert r.expected_revenue == pytest.approx(total(rows, bg, gg, r.month), rel=1e-6)
    for before, after in zip(found, found[1:]):
        assert before.low <= after.low and before.high <= after.high and before.expected_revenue <= after.expected_revenue
    assert all(r.low <= r.high for r in found)

    # a resample written out row by row leads to the same revenue
    repeat = summary.where("x > 0").selectExpr("xxhash64(customer_id) as key", "x", "t_x", "T", "m")
    start = np.array([*bg.values(), *gg.values()])
    fitted = forecast._refit(repeat, start, 1)[0]
    times = resampling.draw_weights(np.array([r.key for r in repeat.collect()]).view(np.uint64), 0).astype(int)
    drawn = [row for row, n in zip([r for r in rows if r[1] > 0], times) for _ in range(n)]
    assert 0.85 < len(drawn) / len(times) < 1.15
    again = spark.createDataFrame(drawn, SCHEMA)
    expected = total(rows, clv.bgnbd_fit(again).params, clv.gamma_gamma_fit(again).params, 12)
    got = total(rows, dict(zip(("r", "alpha", "a", "b"), fitted)), dict(zip(("p", "q", "gamma"), fitted[4:])), 12)
    assert got == pytest.approx(expected, rel=1e-3)


def test_refits_ask_for_few_likelihoods(spark, monkeypatch):
    repeat = spark.createDataFrame(drawn_customers(600), SCHEMA).where("x > 0")
    start = np.array([*clv.bgnbd_fit(repeat).params.values(), *clv.gamma_gamma_fit(repeat).params.values()])
    asked, sums = [], clv.partition_sums

    def counted(customers, partial, points):
        asked.append(sum(map(len, points.values())))
        return sums(customers, partial, points)

    monkeypatch.setattr(clv, "partition_sums", counted)
    forecast._refit(repeat.selectExpr("xxhash64(customer_id) as key", "x", "t_x", "T", "m"), start, 20)
    # each reads all customers; there are 20 refits of two models
    assert sum(asked) < 12 * 40


def test_forecast_without_repeat_customers_is_zero(spark):
    for rows in ([], [(1, 0, 0, 50, 0.0)]):
        found = forecast.revenue_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
        assert [tuple(r) for r in found] == [(k, 0.0, 0.0, 0.0) for k in range(1, 13)]
