"""Cleaning of landed invoice lines.

A line is kept when it names a customer, is not a cancellation (invoice
starting with upper-case ``C``; a lower-case ``c`` is a typing slip and
stays), and its quantity and price both parse as numbers greater than zero.
Business-identical lines are all kept. Every rule is a row-local expression,
so cleaning runs without a shuffle and the rules push down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import parse_customer_id, parse_number
from tillroll.operators.dealing import dealt

# Cleaning rules in the order they are tested; a removed line is reported
# under the first rule it fails.
RULES = ["no_customer", "cancelled", "bad_quantity", "bad_price",
         "non_positive_quantity", "non_positive_price"]

CLEAN_COLUMNS = ["source_file", "source_row", "invoice", "stockcode", "description", "quantity",
                 "invoicedate", "price", "customer_id", "country", "total_amount", "date_only"]


def classify_lines(landed: DataFrame) -> DataFrame:
    """Landed lines with parsed ``_q``, ``_p``, ``_c`` and the first failed rule as ``reason``.

    Each text is parsed once per row; the rule chain and every later use read
    the parsed columns.
    """
    parsed = (landed.withColumn("_q", parse_number(F.col("quantity")))
              .withColumn("_p", parse_number(F.col("price")))
              .withColumn("_c", parse_customer_id(F.col("customer_id"))))
    reason = (F.when(F.col("_c").isNull(), F.lit("no_customer"))
              .when(F.coalesce(F.col("invoice").startswith("C"), F.lit(False)), F.lit("cancelled"))
              .when(F.col("_q").isNull(), F.lit("bad_quantity"))
              .when(F.col("_p").isNull(), F.lit("bad_price"))
              .when(F.col("_q") <= 0, F.lit("non_positive_quantity"))
              .when(F.col("_p") <= 0, F.lit("non_positive_price")))
    return parsed.withColumn("reason", reason)


def typed_lines(landed: DataFrame) -> DataFrame:
    """Clean lines with typed columns, keeping ``loaded_at`` for source order."""
    return (classify_lines(landed).where(F.col("reason").isNull())
            .select("source_file", "source_row", "loaded_at", "invoice", "stockcode", "description",
                    F.col("_q").alias("quantity"), "invoicedate", F.col("_p").alias("price"),
                    F.col("_c").alias("customer_id"), "country",
                    # kept as text too, so money can be computed exactly from what was typed
                    F.col("quantity").alias("quantity_text"), F.col("price").alias("price_text"))
            .withColumn("total_amount", F.col("quantity") * F.col("price"))
            .withColumn("date_only", F.to_date("invoicedate")))


def clean_invoice_lines(landed: DataFrame) -> DataFrame:
    """The published clean lines: source position, typed values, line total and date."""
    return typed_lines(landed).select(*CLEAN_COLUMNS)


def reject_invoice_lines(landed: DataFrame) -> DataFrame:
    """Every removed line with its raw text and the first rule it fails."""
    return (classify_lines(landed).where(F.col("reason").isNotNull())
            .select("source_file", "source_row", "loaded_at", "invoice", "quantity", "price",
                    "customer_id", "reason"))


def cleaning_audit(landed: DataFrame) -> DataFrame:
    """One row: lines in and out, share removed and removed lines per first failed rule."""
    reason = F.col("reason")
    counts = [F.count_if(reason == F.lit(rule)).alias(rule) for rule in RULES]
    agg = classify_lines(landed).agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(reason.isNull()).alias("rows_out"),
                            *counts)
    return agg.select(
        "rows_in", "rows_out",
        F.when(F.col("rows_in") > 0,
               (F.col("rows_in") - F.col("rows_out")).cast("double") / F.col("rows_in")).alias("removed_share"),
        *RULES)


DUPLICATE_KEY = ["invoice", "stockcode", "description", "quantity", "price", "invoicedate",
                 "customer_id", "country"]


def duplicate_line_report(clean: DataFrame, rows: int | None = None) -> DataFrame:
    """Groups of at least two business-identical clean lines.

    Grouping treats nulls as equal, as the report requires. Few lines have an
    equal one, so they are dealt out before they are grouped; ``rows`` says
    about how many there are and is counted if not given.
    """
    lines = dealt(clean.select(*DUPLICATE_KEY), clean.count() if rows is None else rows, *DUPLICATE_KEY)
    return (lines.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def description_conflicts(typed: DataFrame) -> DataFrame:
    """Stock codes whose clean lines carry two or more distinct non-null descriptions."""
    from tillroll.operators.landing import source_order_struct

    per_code = (typed.groupBy("stockcode")
                .agg(F.count_distinct("description").alias("descriptions"),
                     F.count(F.lit(1)).alias("lines"),
                     F.min_by(F.struct(F.col("description").alias("d")), source_order_struct())["d"]
                     .alias("kept_description")))
    return per_code.where(F.col("descriptions") >= 2)


def customer_country_conflicts(typed: DataFrame) -> DataFrame:
    """Customers whose clean lines name two or more distinct countries."""
    from tillroll.operators.star import first_country_by_source_order

    per_customer = (typed.groupBy("customer_id")
                    .agg(F.array_sort(F.collect_set("country")).alias("countries"),
                         F.count(F.lit(1)).alias("lines"),
                         first_country_by_source_order().alias("kept_country")))
    return per_customer.where(F.size("countries") >= 2)
