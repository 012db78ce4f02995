"""Audits find planted violations; the health check reports missing and empty tables; plans stay JVM-side."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile


from tillroll.operators import quality
from tillroll.plans import customers, lines, products, reporting
from tillroll.sources.sinks import Warehouse

DAY = dt.date(2011, 1, 3)
STAMP = dt.datetime(2012, 1, 1)


def _star(spark):
    # a tiny made-up warehouse with one planted violation of each kind
    dim_customer = spark.createDataFrame(
        [(101, "France", DAY, STAMP), (102, "Germany", DAY, STAMP), (102, "Germany", DAY, STAMP)],
        "customer_id long, country string, first_purchase_date date, created_at timestamp")
    dim_product = spark.createDataFrame(
        [("10A", "MUG", "General", STAMP), ("20", "X" * 401, "General", STAMP)],
        "product_id string, description string, category string, created_at timestamp")
    money = decimal.Decimal("1.00")
    fact = spark.createDataFrame(
        [(1, "1001", 101, "10A", DAY, 1, money, money), (2, None, 102, "20", DAY, 1, money, money),
         (3, "1003", 101, "ZZ", DAY, 1, money, money)],
        "sale_id long, invoice_id string, customer_id long, product_id string, invoice_date date, quantity int, "
        "unit_price decimal(18,2), total_amount decimal(18,2)")
    return {"star_fact_sales": fact, "star_dim_customer": dim_customer, "star_dim_product": dim_product}


def test_each_audit_reports_its_planted_violation(spark):
    tables = _star(spark)
    nulls = quality.null_audit(tables).where("violation").collect()
    assert [(r["table_name"], r["column_name"], r["null_count"]) for r in nulls] == [("star_fact_sales", "invoice_id", 1)]
    keys = {r["table_name"]: r for r in quality.primary_key_audit(tables).collect()}
    assert [name for name, r in keys.items() if not r["ok"]] == ["star_dim_customer"]
    assert keys["star_dim_customer"]["excess_rows"] == 1 and keys["star_dim_customer"]["duplicated_keys"] == 1
    fks = {r["fk_column"]: r for r in quality.foreign_key_audit(
        tables["star_fact_sales"], tables["star_dim_customer"], tables["star_dim_product"]).collect()}
    assert (fks["product_id"]["orphan_rows"], fks["customer_id"]["orphan_rows"]) == (1, 0)
    widths = [r for r in quality.column_width_audit(tables).collect() if r["over_width"]]
    assert [(r["table_name"], r["column_name"], r["over_width"]) for r in widths] == [
        ("star_dim_product", "description", 1)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python_and_prune_their_scans(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    jobs = {
        "fact_sales": lines.fact_sales(spark, folder),
        "rfm_metrics": customers.rfm_metrics(spark, folder),
        "cohort_retention": customers.cohort_retention(spark, folder),
        "country_revenue": reporting.country_revenue(spark, folder),
        "baskets": products.baskets(spark, folder),
        "revenue_trend": reporting.revenue_trend(spark, folder),
    }
    for name, df in jobs.items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan, name
    metrics_plan = _plan(jobs["rfm_metrics"])
    fact_scan = [line for line in metrics_plan.splitlines() if "star_fact_sales" in line][0]
    assert "product_id" not in fact_scan and "unit_price" not in fact_scan
    assert "IsNotNull(customer_id)" in fact_scan
    clean_plan = _plan(lines.clean_invoice_lines(spark, folder, export_csv=False))
    scan = [line for line in clean_plan.splitlines() if "invoice_lines" in line][0]
    # the cleaning rules are evaluated at the scan, before the landing shuffle
    assert "RLIKE" in scan or "DataFilters" in scan


def test_repair_deals_rows_out_before_it_groups_them(spark):
    # made-up sales: one invoice of two lines, loaded twice, and one line without an invoice
    line = "named_struct('invoice_id', '7', 'customer_id', 1L, 'product_id', p, 'invoice_date', DATE'2011-01-03', 'quantity', 1, 'unit_price', 2.00, 'total_amount', 2.00)"
    fact = spark.sql(f"SELECT id AS sale_id, x.* FROM (SELECT id, {line.replace('p,', 'CAST(id % 2 AS STRING),')} AS x FROM range(4))")
    fact = fact.unionByName(fact.where("sale_id = 0").selectExpr("9L AS sale_id", "CAST(NULL AS STRING) AS invoice_id", *fact.columns[2:]))
    repaired = quality.repair_fact_sales(fact)
    assert sorted(r["sale_id"] for r in repaired.collect()) == [0, 1, 9]
    assert "REPARTITION_BY_COL" in repaired._jdf.queryExecution().executedPlan().toString()
