"""Dashboard measures: revenue overview, trends, seasonality, countries and best sellers.

Money is summed as exact decimals (``decimal(28,2)``) so totals and ranks do
not depend on summation order. Rankings that cover a fixed domain (12
months, 7 weekdays, a few dozen countries) use a window over that small
aggregate; top-k lists use Spark's distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import english_day_name, iso_day_number

GRAINS = ("day", "week", "month", "quarter")


def _share_and_rank(per_group: DataFrame) -> DataFrame:
    """Add share of the grand total and rank = 1 + groups with strictly higher revenue.

    ``per_group`` covers a small fixed domain (months, weekdays, countries), so
    a window over all of its rows is cheap.
    """
    everything = Window.partitionBy()
    by_revenue = Window.orderBy(F.desc("revenue"))
    total = F.sum("revenue").over(everything)
    return (per_group
            .withColumn("share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")))
            .withColumn("rank", F.rank().over(by_revenue).cast("int")))


def kpi_overview(fact: DataFrame, predicted_clv: DataFrame) -> DataFrame:
    """One row of headline figures over all fact rows, plus total predicted customer value."""
    total_clv = predicted_clv.agg(F.sum("predicted_clv")).first()[0]
    totals = fact.agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"))
    return totals.select(
        "revenue", "customers", "orders", "lines",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")).alias("average_order_value"),
        F.lit(total_clv).cast("double").alias("total_predicted_clv"))


def period_start(grain: str, d: F.Column) -> F.Column:
    if grain == "day":
        return d
    if grain == "week":
        return F.to_date(F.date_trunc("week", d))  # Monday of the ISO week
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "quarter":
        return F.trunc(d, "quarter")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def _period_step(grain: str) -> F.Column:
    return {"day": F.expr("INTERVAL 1 DAY"), "week": F.expr("INTERVAL 7 DAY"),
            "month": F.expr("INTERVAL 1 MONTH"), "quarter": F.expr("INTERVAL 3 MONTH")}[grain]


def revenue_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue, orders and lines per period from the first to the last, empty periods included."""
    per_period = (fact.withColumn("period_start", period_start(grain, F.col("invoice_date")))
                  .groupBy("period_start")
                  .agg(F.sum("total_amount").alias("revenue"),
                       F.count_distinct("invoice_id").alias("orders"),
                       F.count(F.lit(1)).alias("lines")))
    bounds = per_period.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", _period_step(grain))).alias("period_start"))
    return (spine.join(per_period, "period_start", "left")
            .select("period_start",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


def monthly_seasonality(fact: DataFrame) -> DataFrame:
    per_month = (fact.groupBy(F.month("invoice_date").alias("month"))
                 .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
                 .where(F.col("month").isNotNull()))
    return _share_and_rank(per_month).select("month", "revenue", "share", "rank")


def weekday_revenue(fact: DataFrame) -> DataFrame:
    per_day = (fact.where(F.col("invoice_date").isNotNull())
               .groupBy(iso_day_number(F.col("invoice_date")).cast("int").alias("weekday_number"))
               .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
                    F.count_distinct("invoice_id").alias("orders"),
                    F.first(english_day_name(F.col("invoice_date"))).alias("day_of_week")))
    by_revenue = Window.orderBy(F.desc("revenue"))
    return per_day.select("day_of_week", "weekday_number", "revenue", "orders",
                          F.rank().over(by_revenue).cast("int").alias("rank"))


def country_revenue(sales: DataFrame) -> DataFrame:
    per_country = sales.groupBy("country").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))
    return _share_and_rank(per_country).select("country", "revenue", "share", "customers", "rank")


def country_customer_value(sales: DataFrame) -> DataFrame:
    per_country = sales.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_id").alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    return per_country.select(
        "country", "customers", "orders", "revenue",
        (F.col("revenue").cast("double") / F.col("customers")).alias("revenue_per_customer"),
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")).alias("average_order_value"))


def _top_products(fact: DataFrame, dim_product: DataFrame, k: int, by: str) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    top = per_product.orderBy(F.desc(by), F.asc("product_id")).limit(k)
    # k rows: numbering them needs no partitioning
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(by), F.asc("product_id"))).cast("int"))
    return numbered.join(dim_product.select("product_id", "description"), "product_id", "left")


def top_products_by_quantity(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    return (_top_products(fact, dim_product, k, "quantity")
            .select("rank", "product_id", "description", "quantity", "revenue"))


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    return (_top_products(fact, dim_product, k, "revenue")
            .select("rank", "product_id", "description", "revenue", "quantity"))


def top_clv_customers(predicted: DataFrame, metrics: DataFrame, scores: DataFrame, k: int = 5) -> DataFrame:
    top = predicted.orderBy(F.desc("predicted_clv"), F.asc("customer_id")).limit(k)
    numbered = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("predicted_clv"), F.asc("customer_id"))).cast("int"))
    return (numbered.join(metrics.select("customer_id", "monetary", "country"), "customer_id", "left")
            .join(scores.select("customer_id", "segment"), "customer_id", "left")
            .select("rank", "customer_id", "predicted_clv", "segment", "monetary", "country"))


def favourite_products(sales: DataFrame) -> DataFrame:
    """Per customer: distinct products bought and the product with the most units.

    Units are summed per (customer, product) first; picking the favourite is
    a ``max_by`` aggregate that combines map-side.
    """
    per_pair = sales.groupBy("customer_id", "product_id").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    # most units first, then the smallest product code
    preference = F.struct(F.lit(0) - F.col("units"), F.col("product_id"))
    return per_pair.groupBy("customer_id").agg(
        F.count("product_id").alias("products"),
        F.min_by("product_id", preference).alias("top_product_id"))


def customer_360(sales: DataFrame, metrics: DataFrame, scores: DataFrame, predicted: DataFrame,
                 invoice_sales: DataFrame | None = None) -> DataFrame:
    """One profile row per customer: RFM, segment, cohort, predicted value and favourite product.

    ``sales`` may be the fact itself: products are summed per (customer,
    product) before anything is joined, and the left joins from ``metrics``
    keep only the customers it holds.
    """
    from tillroll.operators.cohorts import customer_cohorts

    return (metrics
            .join(customer_cohorts(invoice_sales if invoice_sales is not None else sales), "customer_id", "left")
            .join(scores.select("customer_id", "segment"), "customer_id", "left")
            .join(predicted.select("customer_id", "predicted_clv"), "customer_id", "left")
            .join(favourite_products(sales), "customer_id", "left")
            .select("customer_id", "country", "cohort_month", "first_purchase_date", "last_purchase_date",
                    "frequency", "monetary", "segment", "predicted_clv", "products", "top_product_id"))
