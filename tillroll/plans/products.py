"""Product jobs over the warehouse snapshot: baskets, itemsets, rules and best sellers.

Each job takes ``(spark, folder)``, where ``folder`` holds the warehouse
star tables. Baskets are persisted once per job, because FP-Growth, the basket
count and rule expansion all read them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import basket, reports, rfm
from tillroll.plans.inputs import AS_OF, warehouse
from tillroll.session import reliable_checkpoint
from tillroll.sources.sinks import Warehouse

log = logging.getLogger(__name__)

MIN_SUPPORT = 0.01
RULE_CONFIDENCE = 0.1
STRONG_CONFIDENCE = 0.5
STRONG_LIFT = 1.0


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct product descriptions bought on each invoice."""
    w = warehouse(spark, folder)
    return basket.baskets(w.fact, w.dim_product)


def _mined(spark: SparkSession, folder: str, min_support=MIN_SUPPORT):
    items = baskets(spark, folder).persist()
    n = items.count()
    itemsets = basket.frequent_itemsets(items, min_support, basket_count=n).persist()
    itemsets.count()
    items.unpersist()
    return itemsets, n


def frequent_itemsets(spark: SparkSession, folder: str, min_support=MIN_SUPPORT) -> DataFrame:
    """Every itemset, of any size, contained in at least ``min_support`` of the baskets."""
    itemsets, _ = _mined(spark, folder, min_support)
    return itemsets


def association_rules(spark: SparkSession, folder: str, min_support=MIN_SUPPORT,
                      min_confidence=RULE_CONFIDENCE) -> DataFrame:
    """Every rule split from a frequent itemset (multi-item consequents too) with twelve measures."""
    itemsets, n = _mined(spark, folder, min_support)
    return basket.association_rules(itemsets, n, min_confidence).drop("n_a", "n_c", "n_ac")


def _strong(spark: SparkSession, folder: str, min_support=MIN_SUPPORT, min_confidence=STRONG_CONFIDENCE,
            min_lift=STRONG_LIFT) -> DataFrame:
    itemsets, n = _mined(spark, folder, min_support)
    rules = basket.association_rules(itemsets, n, min(basket.exact_fraction(RULE_CONFIDENCE),
                                                      basket.exact_fraction(min_confidence)))
    return basket.strong_rules(rules, n, min_confidence, min_lift)


def strong_rules(spark: SparkSession, folder: str, min_support=MIN_SUPPORT, min_confidence=STRONG_CONFIDENCE,
                 min_lift=STRONG_LIFT) -> DataFrame:
    """Rules with confidence of at least 0.5 and lift above 1, tested on exact counts."""
    return (_strong(spark, folder, min_support, min_confidence, min_lift)
            .select("antecedents", "consequents", "support", "confidence", "lift"))


def market_basket_rules(spark: SparkSession, folder: str, root: str | None = None, publish: bool = True,
                        min_support=MIN_SUPPORT, min_confidence=STRONG_CONFIDENCE, min_lift=STRONG_LIFT) -> DataFrame:
    """Mine strong rules, publish the five-column rules table and its CSV, log the top five."""
    w = warehouse(spark, folder)
    return rules_table(spark, w.fact, w.dim_product, root, publish, min_support, min_confidence, min_lift)


def rules_table(spark: SparkSession, fact: DataFrame, dim_product: DataFrame, root: str | None = None,
                publish: bool = True, min_support=MIN_SUPPORT, min_confidence=STRONG_CONFIDENCE,
                min_lift=STRONG_LIFT) -> DataFrame:
    """The five-column strong-rules table from a fact and product dimension, optionally published."""
    items = basket.baskets(fact, dim_product).persist()
    n = items.count()
    itemsets = basket.frequent_itemsets(items, min_support, basket_count=n).persist()
    rules = basket.association_rules(itemsets, n, min(basket.exact_fraction(RULE_CONFIDENCE),
                                                      basket.exact_fraction(min_confidence)))
    strong = basket.strong_rules(rules, n, min_confidence, min_lift).persist()
    items.unpersist()
    table = basket.format_rules(strong)
    ordered = table.orderBy(F.desc("_lift"), F.desc("_confidence"), "Product_A", "Product_B")
    five = ordered.drop("_lift", "_confidence")
    if not publish:
        return five
    wh = Warehouse(spark, root)
    wh.publish("market_basket_rules", five)
    wh.publish("exports/market_basket_rules_csv", five, fmt="csv")
    top = basket.top_rules(strong).collect()
    log.info("strong rules: %s", top[0]["rule_count"] if top else 0)
    for row in top:
        log.info("rule %s: %s -> %s (lift %s)", row["rank"], row["Product_A"], row["Product_B"], row["lift"])
    strong.unpersist()
    itemsets.unpersist()
    return wh.read("market_basket_rules")


def top_rules(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The strong-rule count and the ``k`` rules with the highest lift, formatted as the rules table."""
    return basket.top_rules(_strong(spark, folder), k)


def _pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Strong rules between two single items, kept as a table of their own."""
    items = baskets(spark, folder).persist()
    try:
        n = items.count()
        rules = basket.pair_rules(basket.frequent_pairs(items, n, MIN_SUPPORT), items, n)
        return reliable_checkpoint(basket.strong_rules(rules, n, STRONG_CONFIDENCE, STRONG_LIFT))
    finally:
        items.unpersist()


def bought_together(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each product's best companions from one-to-one strong rules, for cross-selling."""
    return basket.bought_together(_pair_rules(spark, folder), k)


def _single_consequent_rules(spark: SparkSession, folder: str) -> DataFrame:
    itemsets, n = _mined(spark, folder)
    return basket.strong_rules(basket.association_rules(itemsets, n, STRONG_CONFIDENCE, most_consequents=1), n, STRONG_CONFIDENCE, STRONG_LIFT)


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer, the products that strong rules suggest from past purchases and that they have not bought."""
    w = warehouse(spark, folder)
    owned = w.fact.where("invoice_id is not null").join(w.dim_product.where("description is not null"), "product_id").select(
        "customer_id", F.col("description").alias("item"))
    return basket.recommendations(_single_consequent_rules(spark, folder), owned)


def stock_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Products that sell together, directly or through others, to be restocked together."""
    return basket.stock_groups(_pair_rules(spark, folder))


def approx_frequent_pairs(spark: SparkSession, folder: str, min_support=MIN_SUPPORT) -> DataFrame:
    """Item pairs bought together in at least ``min_support`` of baskets, with their counts."""
    items = baskets(spark, folder).persist()
    try:
        # no more pairs than the support allows
        return reliable_checkpoint(basket.frequent_pairs(items, items.count(), min_support))
    finally:
        items.unpersist()


def country_basket_rules(spark: SparkSession, folder: str, min_baskets: int = 200) -> DataFrame:
    """Strong rules mined within each customer country's baskets."""
    w = warehouse(spark, folder)
    products = w.dim_product.where(F.col("description").isNotNull()).select("product_id", "description")
    lines = (w.fact.where(F.col("invoice_id").isNotNull()).select("invoice_id", "customer_id", "product_id")
             .join(products, "product_id")
             .join(w.current_dim.where(F.col("country").isNotNull()).select("customer_id", "country"), "customer_id"))
    group_baskets = (lines.groupBy("country", "invoice_id")
                     .agg(F.array_sort(F.collect_set("description")).alias("items"))
                     .persist())
    return basket.grouped_strong_rules(group_baskets, "country", min_baskets)


def segment_basket_rules(spark: SparkSession, folder: str, min_baskets: int = 200) -> DataFrame:
    """Strong rules mined within the baskets of each RFM segment (segments as of the end date)."""
    w = warehouse(spark, folder)
    scores = rfm.rfm_scores(rfm.rfm_metrics(w.fact, w.current_dim, AS_OF)).select("customer_id", "segment")
    products = w.dim_product.where(F.col("description").isNotNull()).select("product_id", "description")
    lines = (w.fact.where(F.col("invoice_id").isNotNull()).select("invoice_id", "customer_id", "product_id")
             .join(products, "product_id")
             .join(scores, "customer_id"))
    group_baskets = (lines.groupBy("segment", "invoice_id")
                     .agg(F.array_sort(F.collect_set("description")).alias("items"))
                     .persist())
    return basket.grouped_strong_rules(group_baskets, "segment", min_baskets)


def basket_rules_by_month(spark: SparkSession, folder: str, min_baskets: int = 200) -> DataFrame:
    """Strong rules mined within each calendar quarter, all years together, and in how many quarters each rule holds."""
    w = warehouse(spark, folder)
    products = w.dim_product.where(F.col("description").isNotNull()).select("product_id", "description")
    lines = w.fact.where(F.col("invoice_id").isNotNull()).select("invoice_id", "product_id", F.quarter("invoice_date").alias("quarter"))
    group_baskets = (lines.join(products, "product_id").groupBy("quarter", "invoice_id")
                     .agg(F.array_sort(F.collect_set("description")).alias("items")).persist())
    rules = basket.grouped_strong_rules(group_baskets, "quarter", min_baskets)
    return rules.withColumn("strong_quarters", F.count("*").over(Window.partitionBy("antecedents", "consequents")).cast("int"))


def top_products_by_quantity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units, with description and revenue."""
    w = warehouse(spark, folder)
    return reports.top_products_by_quantity(w.fact, w.dim_product, k)


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue, with description and units."""
    w = warehouse(spark, folder)
    return reports.top_products_by_revenue(w.fact, w.dim_product, k)
