"""Laws that tie jobs together, on the sf0.01 and odd tables."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F
from tillroll.plans import customers, reporting


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_revenue_agrees_across_reports(spark, folder):
    kpi = reporting.kpi_overview(spark, folder).first()
    trend = reporting.revenue_trend(spark, folder).agg(F.sum("revenue")).first()[0]
    months = reporting.monthly_seasonality(spark, folder).agg(F.sum("revenue")).first()[0]
    days = reporting.weekday_revenue(spark, folder).agg(F.sum("revenue")).first()[0]
    assert kpi["revenue"] == trend == months == days
    for grain in ("day", "week", "quarter"):
        rows = reporting.revenue_trend(spark, folder, grain).orderBy("period_start").collect()
        assert sum((r["revenue"] for r in rows), decimal.Decimal(0)) == kpi["revenue"]
        assert len({r["period_start"] for r in rows}) == len(rows)


def test_customer_measures_agree(spark, folder):
    metrics = customers.rfm_metrics(spark, folder)
    scores = customers.rfm_scores(spark, folder)
    n = metrics.count()
    assert scores.count() == n
    assert customers.segment_distribution(spark, folder).agg(F.sum("customers")).first()[0] == n
    monetary = metrics.agg(F.sum("monetary")).first()[0]
    countries = reporting.country_revenue(spark, folder)
    assert countries.agg(F.sum("revenue")).first()[0] == monetary
    assert countries.agg(F.sum("customers")).first()[0] == n
    shares = countries.agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)
    for row in scores.select("r_score", "f_score", "m_score").collect():
        assert all(1 <= s <= 5 for s in row)


def test_cohort_laws(spark, folder):
    cohorts = customers.cohort_analysis(spark, folder, publish=False)
    assert cohorts.where("cohort_index < 1").count() == 0
    metrics = customers.rfm_metrics(spark, folder)
    with_country = metrics.where(F.col("country").isNotNull()).count()
    assert cohorts.where("cohort_index = 1").agg(F.sum("active_customers")).first()[0] == with_country
    retention = customers.cohort_retention(spark, folder)
    assert retention.where("cohort_index = 1 AND retention != 1.0").count() == 0
    assert retention.where("retention < 0 OR retention > 1").count() == 0
    per_cohort = retention.groupBy("cohort_month").agg(F.max("cohort_index").alias("hi"), F.count("*").alias("n"))
    assert per_cohort.where("hi != n").count() == 0
    curve = customers.retention_curve(spark, folder).orderBy("cohort_index").collect()
    assert [r["cohort_index"] for r in curve] == list(range(1, 13)) and curve[0]["retention"] == 1.0
