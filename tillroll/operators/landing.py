"""Landing: turn raw workbook deliveries into one current row per workbook row.

A delivery is one ``(source_file, loaded_at)`` pair. A file may be delivered
again later (the later delivery replaces the earlier one) and landing retries
may copy rows exactly. The source order of a landed line, used by every job
that keeps "the first line", is ``(loaded_at, source_file, source_row)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dealing import dealt
from tillroll.schemas import INVOICE_LINES, WORKBOOK_COLUMNS

SOURCE_ORDER = ["loaded_at", "source_file", "source_row"]


def source_order_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in SOURCE_ORDER])


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep each file's latest delivery, with exact landing-retry copies counted once.

    The per-file maximum is a small aggregate (one row per file) joined back on
    ``source_file``; adaptive execution broadcasts it when it is small. Rows
    of one delivery that share a row key are exact copies, so removing copies
    is a hash ``distinct`` (one shuffle, no hot keys) rather than a sort-based
    first-row aggregate. Few rows are copies, so they are dealt out first.
    """
    latest = lines.groupBy("source_file").agg(F.max("loaded_at").alias("_latest"))
    current = (lines.join(latest, "source_file")
               .where(F.col("loaded_at") == F.col("_latest"))
               .select(*[f.name for f in INVOICE_LINES.fields]))
    return dealt(current, lines.count(), "source_file", "source_row").distinct()


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once and how the last delivery differs from the first.

    Works on the distinct rows of every delivery; the comparison joins the
    first and last delivery of each repeated file on ``source_row`` with
    null-safe equality of every business column.
    """
    # rows equal in (source_file, loaded_at, source_row) are exact copies
    rows = lines.distinct()
    deliveries = (lines.groupBy("source_file")
                  .agg(F.count_distinct("loaded_at").alias("deliveries"),
                       F.min("loaded_at").alias("first_loaded_at"),
                       F.max("loaded_at").alias("last_loaded_at"))
                  .where(F.col("deliveries") >= 2))
    first = (rows.join(deliveries.select("source_file", "first_loaded_at"), "source_file")
             .where(F.col("loaded_at") == F.col("first_loaded_at"))
             .select("source_file", "source_row",
                     *[F.col(c).alias(f"f_{c}") for c in WORKBOOK_COLUMNS]))
    last = (rows.join(deliveries.select("source_file", "last_loaded_at"), "source_file")
            .where(F.col("loaded_at") == F.col("last_loaded_at"))
            .select("source_file", "source_row",
                    *[F.col(c).alias(f"l_{c}") for c in WORKBOOK_COLUMNS]))
    same = F.lit(True)
    for c in WORKBOOK_COLUMNS:
        same = same & F.col(f"f_{c}").eqNullSafe(F.col(f"l_{c}"))
    compared = (first.withColumn("_in_first", F.lit(True))
                .join(last.withColumn("_in_last", F.lit(True)), ["source_file", "source_row"], "full"))
    changed = (F.col("_in_first").isNull() | F.col("_in_last").isNull() | ~same)
    per_file = (compared.groupBy("source_file")
                .agg(F.count_if(F.col("_in_first").isNotNull()).alias("first_rows"),
                     F.count_if(F.col("_in_last").isNotNull()).alias("last_rows"),
                     F.count_if(changed).alias("changed_rows")))
    return (deliveries.join(per_file, "source_file")
            .select("source_file", F.col("deliveries").cast("long"), "first_loaded_at", "last_loaded_at",
                    "first_rows", "last_rows", "changed_rows"))


def late_line_report(landed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per file: landed lines, lines that arrived more than a week after their invoice date."""
    days_late = F.datediff(F.to_date("loaded_at"), F.to_date("invoicedate"))
    late = F.coalesce(days_late > late_after_days, F.lit(False))
    return (landed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.max(F.when(late, days_late)).cast("int").alias("max_days_late")))
