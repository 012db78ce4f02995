"""Dashboard jobs over the warehouse snapshot: headline figures, trends and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clv, reports
from tillroll.plans.inputs import AS_OF, SCORING_BGNBD, SCORING_GAMMA_GAMMA, warehouse


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: revenue, customers, orders, lines, average order value, total predicted value."""
    w = warehouse(spark, folder)
    predicted = clv.predicted_clv(clv.clv_summary(w.invoice_sales, AS_OF), SCORING_BGNBD, SCORING_GAMMA_GAMMA)
    return reports.kpi_overview(w.fact, predicted)


def revenue_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Revenue, orders and lines per day, ISO week, month or quarter, empty periods included."""
    return reports.revenue_trend(warehouse(spark, folder).fact, grain)


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month of the year across all years, share and rank."""
    return reports.monthly_seasonality(warehouse(spark, folder).fact)


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders by day of the week, ranked to show the busiest day."""
    return reports.weekday_revenue(warehouse(spark, folder).fact)


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, share of total, customers and rank per customer country."""
    return reports.country_revenue(warehouse(spark, folder).invoice_sales)


def country_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer and average order value per customer country."""
    return reports.country_customer_value(warehouse(spark, folder).invoice_sales)


def basket_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per customer country.

    Order values are exact sums per (country, invoice); the quantiles come
    from ``percentile_approx``, whose rank error is at most orders/accuracy.
    """
    sales = warehouse(spark, folder).invoice_sales.where(F.col("invoice_id").isNotNull())
    orders = sales.groupBy("country", "invoice_id").agg(F.sum("total_amount").cast("double").alias("value"))
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("country")
            .agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("q"))
            .select("country", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
