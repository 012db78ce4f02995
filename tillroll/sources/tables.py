"""Readers for the landed deliveries and the warehouse snapshot.

A location is either a folder, where every table is one Parquet dataset
``<folder>/<name>.parquet`` read with its declared schema, or
``catalog:<database>``, where tables come from the session catalog (Hive
metastore, Delta or any catalog the cluster configures) through
``spark.table``; ``catalog:`` alone uses the current database. Either way
column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    if folder.startswith(CATALOG_PREFIX):
        database = folder[len(CATALOG_PREFIX):].strip()
        df = spark.table(f"{database}.{name}" if database else name)
        # keep the declared column order and types whatever the catalog stores
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if schema is not None else df
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed deliveries: every delivered workbook row, repeats included."""
    return read_table(spark, folder, "invoice_lines", schemas.INVOICE_LINES)


def star_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_fact_sales", schemas.FACT_SALES)


def star_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_dim_customer", schemas.DIM_CUSTOMER)


def star_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_dim_product", schemas.DIM_PRODUCT)
