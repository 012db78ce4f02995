"""Declared schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed workbook rows: every business column is text as typed.
INVOICE_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("price", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Business columns of a workbook row, in workbook order.
WORKBOOK_COLUMNS = ["invoice", "stockcode", "description", "quantity", "invoicedate",
                    "price", "customer_id", "country"]

CLEAN_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("date_only", T.DateType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("first_purchase_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week_of_year", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

FACT_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("total_amount", T.DecimalType(18, 2)),
])

# Warehouse snapshot tables carry the same schemas as the tables this library builds.
STAR_TABLES = {
    "star_fact_sales": FACT_SALES,
    "star_dim_customer": DIM_CUSTOMER,
    "star_dim_product": DIM_PRODUCT,
}

# Declared widths (characters) of the warehouse text columns.
DECLARED_WIDTHS = [
    ("star_dim_customer", "country", 100),
    ("star_dim_product", "product_id", 50),
    ("star_dim_product", "description", 400),
    ("star_dim_product", "category", 100),
    ("star_fact_sales", "invoice_id", 50),
    ("star_fact_sales", "product_id", 50),
]

# Columns the warehouse declares NOT NULL or primary key.
REQUIRED_COLUMNS = {
    ("star_fact_sales", "sale_id"),
    ("star_fact_sales", "invoice_id"),
    ("star_dim_customer", "customer_id"),
    ("star_dim_product", "product_id"),
}

PRIMARY_KEYS = {
    "star_fact_sales": "sale_id",
    "star_dim_customer": "customer_id",
    "star_dim_product": "product_id",
}
