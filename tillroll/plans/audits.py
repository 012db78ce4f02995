"""Audit jobs over the warehouse snapshot: nulls, keys, references, widths and reloads."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.plans.inputs import warehouse
from tillroll.sources import tables
from tillroll.sources.sinks import Warehouse


def _star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    w = warehouse(spark, folder)
    return {"star_fact_sales": w.fact, "star_dim_customer": w.dim_customer, "star_dim_product": w.dim_product}


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the warehouse tables, flagging NOT NULL and primary-key columns."""
    return quality.null_audit(_star_tables(spark, folder))


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate and null primary keys of the warehouse tables."""
    return quality.primary_key_audit(_star_tables(spark, folder))


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer or product has no dimension row."""
    w = warehouse(spark, folder)
    return quality.foreign_key_audit(w.fact, w.dim_customer, w.dim_product)


def column_width_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than the warehouse's declared column widths."""
    return quality.column_width_audit(_star_tables(spark, folder))


def first_purchase_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose recorded first purchase date disagrees with their earliest fact sale."""
    w = warehouse(spark, folder)
    return quality.first_purchase_audit(w.fact, w.current_dim)


def repeated_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows repeated with new sale ids, the trace of a reload without clearing."""
    return quality.repeated_load_report(warehouse(spark, folder).fact)


def repair_fact_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The warehouse fact without the rows that reloads appended again, published as ``repaired_fact_sales``."""
    wh = Warehouse(spark, root)
    wh.publish("repaired_fact_sales", quality.repair_fact_sales(warehouse(spark, folder).fact))
    return wh.read("repaired_fact_sales")


def table_health(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whether the tables behind the dashboards exist and hold rows.

    Fact and customers are those of the warehouse snapshot, the others as they
    were last published. Nothing is computed or written, and a table that is
    missing or can't be read is reported as such.
    """
    wh = Warehouse(spark, root)
    snapshot = {"fact_sales": tables.star_fact_sales, "dim_customer": tables.star_dim_customer}

    def rows(name: str) -> int | None:
        try:
            return snapshot[name](spark, folder).count() if name in snapshot else wh.read(name).count()
        except (PySparkException, FileNotFoundError):
            return None

    return quality.table_health(spark, {name: rows(name) for name in quality.HEALTH_TABLES})
