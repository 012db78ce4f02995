"""Retention by country agrees with the cohort table it refines."""

from __future__ import annotations

from tillroll.plans import customers


def test_retention_by_country_refines_the_cohort_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = customers.cohort_retention_by_country(spark, folder).collect()
    active = {(r.country, r.cohort_month, r.cohort_index): r.active_customers for r in rows if r.active_customers}
    w = customers.warehouse(spark, folder)
    table = customers.cohorts.cohort_analysis(w.invoice_sales).collect()
    assert active == {(r.country, r.cohort_month, r.cohort_index): r.active_customers for r in table}
    assert all(r.retention == 1 for r in rows if r.cohort_index == 1)
    assert all(0 <= r.retention <= 1 for r in rows)


def test_churn_risk_comes_highest_first(spark, data_dir):
    risks = [r.churn_risk for r in customers.customer_churn_risk(spark, f"{data_dir}/sf0.01").collect()]
    assert risks and risks == sorted(risks, reverse=True) and all(0 <= r <= 1 for r in risks)
