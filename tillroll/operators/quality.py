"""Data-quality audits of the warehouse star tables.

Parquet tables do not enforce keys, references or widths, so each declared
constraint becomes a query that counts its violations. Fact-side checks
aggregate per key value before joining a dimension, so a key that holds a
large share of the fact is reduced map-side first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dealing import dealt
from tillroll.schemas import DECLARED_WIDTHS, PRIMARY_KEYS, REQUIRED_COLUMNS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of each table, with NOT NULL / primary-key columns flagged."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                         F.lit((name, c) in REQUIRED_COLUMNS).alias("required"))
                for i, c in enumerate(df.columns)]
        frames.append(counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("c"))
                      .select(F.lit(name).alias("table_name"), "c.column_name", "rows", "c.null_count", "c.required"))
    return (_union_all(frames)
            .withColumn("violation", F.col("required") & (F.col("null_count") > 0)))


def primary_key_audit(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    frames = []
    for name, df in tables.items():
        key = keys[name]
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        summary = per_key.agg(
            F.sum("_n").alias("rows"),
            F.count_if(F.col("_k").isNotNull()).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("duplicated_keys"))
        frames.append(summary.select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            "distinct_keys", F.col("null_keys").cast("long").alias("null_keys"), "duplicated_keys"))
    out = _union_all(frames)
    return (out.withColumn("excess_rows", F.col("rows") - F.col("distinct_keys") - F.col("null_keys"))
            .withColumn("ok", (F.col("null_keys") == 0) & (F.col("excess_rows") == 0)))


def foreign_key_audit(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows whose non-null customer or product has no dimension row."""
    frames = []
    for column, dim in (("customer_id", dim_customer), ("product_id", dim_product)):
        per_value = fact.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        known = dim.select(column).distinct().withColumn("_known", F.lit(True))
        flagged = per_value.join(known, column, "left")
        orphan = F.col(column).isNotNull() & F.col("_known").isNull()
        frames.append(flagged.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"))
            .select(F.lit(column).alias("fk_column"), "orphan_rows", "orphan_values", "null_rows"))
    return _union_all(frames)


def column_width_audit(tables: dict[str, DataFrame], widths=DECLARED_WIDTHS) -> DataFrame:
    """Per declared text column: longest value (code points) and values over the width."""
    frames = []
    for name, df in tables.items():
        cols = [(c, w) for t, c, w in widths if t == name]
        if not cols:
            continue
        agg = df.agg(*[F.max(F.length(c)).alias(f"_m{i}") for i, (c, _) in enumerate(cols)],
                     *[F.count_if(F.length(c) > w).alias(f"_o{i}") for i, (c, w) in enumerate(cols)])
        rows = [F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("declared_width"),
                         F.col(f"_m{i}").cast("int").alias("max_length"), F.col(f"_o{i}").alias("over_width"))
                for i, (c, w) in enumerate(cols)]
        frames.append(agg.select(F.explode(F.array(*rows)).alias("c"))
                      .select(F.lit(name).alias("table_name"), "c.*"))
    return _union_all(frames)


def first_purchase_audit(fact: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Customers whose recorded first purchase date differs from their earliest fact sale."""
    earliest = (fact.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.min("invoice_date").alias("earliest_sale")))
    joined = earliest.join(current_dim.select("customer_id", "first_purchase_date"), "customer_id")
    return (joined.where(F.col("first_purchase_date").isNull() |
                         (F.col("first_purchase_date") != F.col("earliest_sale")))
            .select("customer_id", "first_purchase_date", "earliest_sale",
                    F.datediff("first_purchase_date", "earliest_sale").alias("days_off")))


REPEAT_KEY = ["invoice_id", "customer_id", "product_id", "invoice_date", "quantity", "unit_price", "total_amount"]


def repeated_load_report(fact: DataFrame) -> DataFrame:
    """Fact rows equal in every column but ``sale_id``: traces of a reload without clearing."""
    return (fact.groupBy(*REPEAT_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("sale_id").alias("first_sale_id"))
            .where(F.col("copies") >= 2))


def repair_fact_sales(fact: DataFrame) -> DataFrame:
    """The fact with one load of each invoice: the rows that a reload appended again are left out.

    An invoice was loaded as often as the greatest number that divides the
    counts of all its different lines. That share of each group of equal lines
    stays, by the smallest sale ids. Only invoices loaded more than once are
    sorted; rows without an invoice all stay.
    """
    lines = dealt(fact.where("invoice_id is not null"), fact.count(), *REPEAT_KEY)
    groups = lines.groupBy(*REPEAT_KEY).agg(F.count("*").alias("n"))
    counts = groups.groupBy("invoice_id").agg(F.collect_set("n").alias("counts"), F.min("n").alias("least")).where("least > 1")
    divides = F.filter(F.sequence(F.lit(1).cast("long"), F.col("least")), lambda k: F.forall("counts", lambda n: n % k == 0))
    loads = counts.select("invoice_id", F.array_max(divides).alias("loads")).where("loads > 1")
    alike = Window.partitionBy(*REPEAT_KEY)
    repeated = (fact.join(loads, "invoice_id")
                .withColumns({"_place": F.row_number().over(alike.orderBy("sale_id")), "_n": F.count("*").over(alike)})
                .where(F.col("_place") * F.col("loads") <= F.col("_n")))
    return fact.join(loads, "invoice_id", "left_anti").select(*fact.columns).unionByName(repeated.select(*fact.columns))


# Tables the health check expects to be filled.
HEALTH_TABLES = ["fact_sales", "dim_customer", "rfm_segmentation", "market_basket_rules", "cohort_analysis"]


def table_health(spark, counts: dict[str, int | None]) -> DataFrame:
    """Row count and status per table; ``None`` marks a missing table.

    ``counts`` holds one scalar per table (row counts are computed by the
    caller with Spark); the verdict ``all_ok`` is true only when every table
    is present and non-empty.
    """
    rows = []
    for name, n in counts.items():
        status = "missing" if n is None else ("empty" if n == 0 else "ok")
        rows.append((name, n, status))
    df = spark.createDataFrame(rows, "table_name string, row_count bigint, status string")
    all_ok = all(n is not None and n > 0 for n in counts.values())
    return df.withColumn("all_ok", F.lit(all_ok))
