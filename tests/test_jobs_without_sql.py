"""Jobs whose output is not fixed by SQL, checked against brute force and their laws on the odd tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_rows
from tillroll.plans import customers, lines, reporting
from tillroll.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def clean_lines(odd):
    """Clean lines with their landed source order, computed with pandas."""
    raw = pd.read_parquet(f"{odd}/invoice_lines.parquet")
    latest = raw.groupby("source_file")["loaded_at"].transform("max")
    landed = raw[raw["loaded_at"] == latest].drop_duplicates()
    pattern = r"-?[0-9]+(\.[0-9]+)?"
    ok = lambda s: s.fillna("").str.fullmatch(pattern)
    keep = (ok(landed["customer_id"]) & ~landed["invoice"].str.startswith("C") & ok(landed["quantity"])
            & ok(landed["price"]))
    kept = landed[keep].copy()
    kept = kept[(kept["quantity"].astype(float) > 0) & (kept["price"].astype(float) > 0)]
    kept["customer_id"] = kept["customer_id"].astype(float).astype("int64")
    return kept.sort_values(["loaded_at", "source_file", "source_row"])


def test_dim_customer_matches_source_order(spark, odd, clean_lines):
    got = {r["customer_id"]: (r["country"], r["first_purchase_date"]) for r in lines.dim_customer(spark, odd).collect()}
    expected = {}
    for cid, group in clean_lines.groupby("customer_id"):
        named = group["country"].dropna()
        first_day = group["invoicedate"].min()
        expected[cid] = (named.iloc[0] if len(named) else None, None if pd.isna(first_day) else first_day.date())
    assert got == expected


def test_dim_product_keeps_first_description(spark, odd, clean_lines):
    got = {r["product_id"]: r["description"] for r in lines.dim_product(spark, odd).collect()}
    first = clean_lines.groupby("stockcode", sort=False).head(1).set_index("stockcode")["description"]
    expected = {k: (None if pd.isna(v) else v[:4000]) for k, v in first.items()}
    assert got == expected
    assert all(v is None or len(v) <= 4000 for v in got.values())


def test_monthly_reach_within_three_percent(spark, odd, clean_lines):
    dated = clean_lines.dropna(subset=["invoicedate"])
    exact = dated.groupby(dated["invoicedate"].dt.to_period("M"))["customer_id"].nunique()
    lines_per_month = dated.groupby(dated["invoicedate"].dt.to_period("M")).size()
    got = {pd.Period(r["month"], "M"): (r["lines"], r["customers_estimate"])
           for r in lines.approx_monthly_reach(spark, odd).collect()}
    assert set(got) == set(exact.index)
    for month, n in exact.items():
        assert got[month][0] == lines_per_month[month]
        assert abs(got[month][1] - n) <= 0.03 * n


def test_basket_value_quantiles_rank_error(spark, odd):
    sales_sql = reference_sql()["country_revenue"]
    head = sales_sql[: sales_sql.index("per AS (")].rstrip().rstrip(",")
    _, orders = duckdb_rows(odd, head + """
        SELECT country, invoice_id, CAST(sum(total_amount) AS DOUBLE) AS v FROM sales
        WHERE invoice_id IS NOT NULL GROUP BY ALL""")
    by_country = {}
    for country, _, v in orders:
        by_country.setdefault(country, []).append(v)
    for row in reporting.basket_value_quantiles(spark, odd).collect():
        values = sorted(by_country[row["country"]])
        n = len(values)
        assert row["orders"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for p, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _bgnbd_ll(params, rows):
    r, alpha, a, b = (params[k] for k in ("r", "alpha", "a", "b"))
    total = 0.0
    for x, t_x, big_t in rows:
        l1 = -(r + x) * math.log(alpha + big_t)
        l2 = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(alpha + t_x)
        total += (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b)
                  + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x) + np.logaddexp(l1, l2))
    return total


def test_fits_report_their_likelihood_at_a_maximum(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, summary = duckdb_rows(folder, reference_sql()["clv_summary"])
    repeat = [(x, t_x, big_t) for _, x, t_x, big_t, _ in summary if x > 0]
    fit = customers.bgnbd_fit(spark, folder).first().asDict()
    assert fit["customers"] == len(repeat) and fit["converged"]
    params = {k: fit[k] for k in ("r", "alpha", "a", "b")}
    best = _bgnbd_ll(params, repeat)
    assert best == pytest.approx(fit["log_likelihood"], rel=1e-9)
    for name in params:
        for factor in (0.99, 1.01):
            assert _bgnbd_ll(dict(params, **{name: params[name] * factor}), repeat) <= best + 1e-7

    gg = customers.gamma_gamma_fit(spark, folder).first().asDict()
    spend = [(x, m) for _, x, _, _, m in summary if x > 0 and m > 0]

    def ll(p, q, g):
        return sum(math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(g)
                   + (p * x - 1) * math.log(m) + p * x * math.log(x) - (p * x + q) * math.log(g + x * m)
                   for x, m in spend)
    top = ll(gg["p"], gg["q"], gg["gamma"])
    assert top == pytest.approx(gg["log_likelihood"], rel=1e-9)
    for name in ("p", "q", "gamma"):
        for factor in (0.99, 1.01):
            moved = {k: gg[k] for k in ("p", "q", "gamma")}
            moved[name] *= factor
            assert ll(moved["p"], moved["q"], moved["gamma"]) <= top + 1e-7


def test_holdout_actuals_are_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sales_sql = reference_sql()["clv_summary"]
    head = sales_sql[: sales_sql.index("daily AS (")].rstrip().rstrip(",")
    _, rows = duckdb_rows(folder, head + """
        SELECT customer_id,
               count(DISTINCT invoice_date) FILTER (WHERE invoice_date > DATE '2011-06-30') AS purchases,
               coalesce(sum(total_amount) FILTER (WHERE invoice_date > DATE '2011-06-30'), 0) AS spend
        FROM sales GROUP BY customer_id HAVING min(invoice_date) <= DATE '2011-06-30'""")
    expected = {cid: (n, float(s)) for cid, n, s in rows}
    result = customers.clv_holdout_validation(spark, folder).collect()
    got = {r["customer_id"]: (r["actual_purchases"], float(r["actual_spend"])) for r in result}
    assert got == expected
    predicted = sum(r["predicted_purchases"] for r in result)
    actual = sum(n for n, _ in expected.values())
    # held-out accuracy: the models are acceptable within 25% on summed purchases
    assert actual > 0 and abs(predicted - actual) <= 0.25 * actual
