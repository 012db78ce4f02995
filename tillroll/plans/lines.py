"""Jobs over the landed invoice lines: landing, cleaning, star dimensions and line audits.

Each job takes ``(spark, folder)``, where ``folder`` holds ``invoice_lines``,
and returns a DataFrame. Jobs that publish tables write them through
:class:`tillroll.sources.sinks.Warehouse` (under the session's warehouse
directory unless a root is given) and return what they published.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, engagement, landing, returns, star
from tillroll.plans.inputs import landed_lines, typed_lines
from tillroll.schemas import CLEAN_LINES
from tillroll.session import reliable_checkpoint
from tillroll.sources import tables, workbooks
from tillroll.sources.sinks import Warehouse

log = logging.getLogger(__name__)


def ingest_invoice_lines(spark: SparkSession, folder: str, root: str | None = None,
                         publish: bool = True) -> DataFrame:
    """Land deliveries as one current row per (source_file, source_row) and publish the landed table."""
    landed = landed_lines(spark, folder)
    if publish:
        wh = Warehouse(spark, root)
        wh.publish("landed_invoice_lines", landed)
        return wh.read("landed_invoice_lines")
    return landed


def land_workbooks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lines of all delivered workbooks in the layout of ``invoice_lines``, published as ``workbook_lines``.

    Workbooks that cannot be used are listed with the reason in the published
    table ``rejected_workbooks``; the others land all the same.
    """
    wh = Warehouse(spark, root)
    # read twice (lines and rejected workbooks), decoded once
    decoded = workbooks.decode_workbooks(tables.read_table(spark, folder, "workbook_files")).persist(StorageLevel.DISK_ONLY)
    try:
        wh.publish("rejected_workbooks", decoded.where("problem is not null").select("source_file", "loaded_at", "problem"))
        wh.publish("workbook_lines", decoded.where("problem is null").drop("problem"))
    finally:
        decoded.unpersist()
    return wh.read("workbook_lines")


def clean_invoice_lines(spark: SparkSession, folder: str, root: str | None = None,
                        export_csv: bool = True) -> DataFrame:
    """Clean the landed lines, publish them, export them as a CSV folder and log counts before and after.

    Landing runs once: the clean lines are written as a Parquet table, the
    CSV export and the returned DataFrame read that table.
    """
    landed = landed_lines(spark, folder)
    if not export_csv:
        return cleaning.clean_invoice_lines(landed)
    wh = Warehouse(spark, root)
    # read twice (clean table and line count); spills to disk when large
    landed = landed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marker = wh.publish("clean_invoice_lines", cleaning.clean_invoice_lines(landed))
        rows_in = landed.count()
    finally:
        landed.unpersist()
    clean = wh.read("clean_invoice_lines", CLEAN_LINES)
    wh.publish("exports/cleaned_lines_csv", clean, fmt="csv", rows=marker["rows"])
    log.info("cleaning: %s landed lines, %s clean lines", rows_in, marker["rows"])
    return clean


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed and clean line counts, share removed, and removed lines per first failed rule."""
    return cleaning.cleaning_audit(landed_lines(spark, folder))


def reject_invoice_lines(spark: SparkSession, folder: str, root: str | None = None,
                         publish: bool = True) -> DataFrame:
    """Quarantine every removed line with the first rule it fails."""
    rejects = cleaning.reject_invoice_lines(landed_lines(spark, folder))
    if publish:
        wh = Warehouse(spark, root)
        wh.publish("rejected_invoice_lines", rejects)
        return wh.read("rejected_invoice_lines")
    return rejects


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: first named country in source order and earliest purchase date per customer."""
    return star.dim_customer(typed_lines(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: each stock code's first description in source order, cut to 4,000 characters."""
    return star.dim_product(typed_lines(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension: every day from the first to the last sale day with its calendar attributes."""
    return star.dim_date(typed_lines(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per clean line, numbered in source order, money at two decimals."""
    # landed and cleaned once, then read to count the lines and to number them
    typed = typed_lines(spark, folder).drop("description", "country", "price", "total_amount", "invoicedate")
    return star.fact_sales(reliable_checkpoint(typed))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of business-identical clean lines, which cleaning keeps, for review as real repeats."""
    clean = cleaning.clean_invoice_lines(landed_lines(spark, folder))
    return cleaning.duplicate_line_report(clean, tables.invoice_lines(spark, folder).count())


def description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes whose clean lines carry several descriptions, with the one the product dimension keeps."""
    return cleaning.description_conflicts(typed_lines(spark, folder))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose clean lines name several countries, with the one the customer dimension keeps."""
    return cleaning.customer_country_conflicts(typed_lines(spark, folder))


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Units and money returned per product, netted against its sales."""
    return returns.product_returns(landed_lines(spark, folder))


def matched_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each returned unit paired with the sale it most likely came from."""
    return returns.matched_returns(landed_lines(spark, folder))


def customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """The countries of each customer with the dates they were valid, and the sales of each period."""
    return engagement.customer_country_history(typed_lines(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook file: landed lines and those that arrived more than a week after their invoice date."""
    return landing.late_line_report(landed_lines(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files delivered more than once, and how many rows the last delivery changed."""
    return landing.redelivered_files(tables.invoice_lines(spark, folder))


def approx_monthly_reach(spark: SparkSession, folder: str, relative_sd: float = 0.005) -> DataFrame:
    """Clean lines and approximately distinct buying customers per month (HyperLogLog++)."""
    clean = cleaning.clean_invoice_lines(landed_lines(spark, folder)).where(F.col("invoicedate").isNotNull())
    return (clean.groupBy(F.trunc(F.to_date("invoicedate"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_id", relative_sd).cast("long").alias("customers_estimate")))
