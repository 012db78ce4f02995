"""Send re-engagement emails while deliveries land: one to each customer who has stayed away for some days.

Emails go out on every date with a delivery, by what is known once all of that
date has arrived. Each micro-batch adds its clean purchase days to one table,
with the delivery they came from; a newer delivery of a file replaces the
older one from its date on. A date is closed when a later one begins. Its
emails are then settled for good, also when a correction later shows that one
was needless. Those of the newest date are worked out when they are read.

The tables of a batch and its number become current in the same moment, so a
batch that was stopped is replayed from the previous state, and one that was
finished is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import INVOICE_LINES
from tillroll.sources.sinks import Warehouse
from tillroll.streaming.activity import line_contributions

DAYS = 60
VISITS = "reengagement_visits"
EMAILS = "reengagement_emails_sent"
PROGRESS = "reengagement_progress"
# a table of more parts than this is written as one again
PARTS = 50


def landed_visits(rows: DataFrame) -> DataFrame:
    """``source_file, loaded_at, customer_id, day``: purchase days of clean lines, and one row without customer per delivery."""
    deliveries = rows.select("source_file", "loaded_at", F.lit(None).cast("long").alias("customer_id"), F.lit(None).cast("date").alias("day"))
    visits = line_contributions(rows).where("date_only is not null").select(
        "source_file", "loaded_at", F.col("customer_id").cast("long").alias("customer_id"), F.col("date_only").alias("day"))
    return deliveries.unionByName(visits).distinct()


def emails_due(visits: DataFrame, dates: list[dt.date], days: int = DAYS) -> DataFrame:
    """``customer_id, last_purchase_date, sent_on``: the first of ``dates`` on which each absence is long enough.

    ``dates`` has an entry per delivery date, so the rows that a purchase day
    is unfolded into are bounded by the calendar.
    """
    by_age = Window.partitionBy("source_file").orderBy("loaded_at")
    deliveries = visits.where("customer_id is null").select("source_file", "loaded_at").distinct().withColumn("replaced", F.lead("loaded_at").over(by_age))
    known = (visits.where("customer_id is not null").join(deliveries, ["source_file", "loaded_at"])
             .select("customer_id", "day", F.to_date("loaded_at").alias("since"), F.to_date("replaced").alias("until")).distinct())
    counts = F.filter(F.lit(dates).cast("array<date>"), lambda on: (on >= F.col("since")) & (on > F.col("day"))
                      & (F.col("until").isNull() | (on < F.col("until"))))
    last = known.select("customer_id", "day", F.explode(counts).alias("on")).groupBy("customer_id", "on").agg(F.max("day").alias("last_purchase_date"))
    return (last.where(F.date_add("last_purchase_date", days) < F.col("on"))
            .groupBy("customer_id", "last_purchase_date").agg(F.min("on").alias("sent_on")))


def _unsent(due: DataFrame, wh: Warehouse) -> DataFrame:
    return due.join(wh.read(EMAILS), ["customer_id", "last_purchase_date"], "left_anti") if wh.exists(EMAILS) else due


def _stage_rows(wh: Warehouse, name: str, rows: DataFrame) -> dict:
    """Further rows of a table, which starts with them or is written as one when it has many parts."""
    marker = wh.current_version(name)
    if marker is None:
        return wh.stage(name, rows)
    if len(marker.get("earlier") or []) >= PARTS:
        return wh.stage(name, wh.read(name).unionByName(rows))
    return wh.stage_more(name, rows)


def apply_batch(batch: DataFrame, batch_id: int, wh: Warehouse, days: int = DAYS) -> None:
    """Add one micro-batch of landed rows and settle the emails of every date that it closes."""
    progress = wh.read(PROGRESS).first() if wh.exists(PROGRESS) else None
    if progress and progress["batch"] >= batch_id:
        return
    landed = _stage_rows(wh, VISITS, landed_visits(batch))
    visits = wh.read_staged(landed)
    dates = sorted(r["on"] for r in visits.select(F.to_date("loaded_at").alias("on")).distinct().collect())
    if not dates:
        return
    closed = [on for on in dates[:-1] if progress is None or on >= progress["newest"]]
    staged = [landed]
    if closed:
        staged.append(_stage_rows(wh, EMAILS, _unsent(emails_due(visits, closed, days), wh)))
    state = wh.spark.createDataFrame([(batch_id, dates[-1])], "batch long, newest date")
    wh.commit(*staged, wh.stage(PROGRESS, state.coalesce(1)))


def start(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, files_per_trigger: int = 1000, days: int = DAYS) -> StreamingQuery:
    """Start the stream over delivery files that land in ``landing_dir`` in the order of their dates."""
    wh = Warehouse(spark, root)
    return (spark.readStream.schema(INVOICE_LINES).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
            .writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, wh, days))
            .option("checkpointLocation", checkpoint).start())


def read_emails(spark: SparkSession, root: str, days: int = DAYS) -> DataFrame:
    """Every email sent so far, those of the newest delivery date by what is known now."""
    wh = Warehouse(spark, root)
    newest = _unsent(emails_due(wh.read(VISITS), [wh.read(PROGRESS).first()["newest"]], days), wh)
    return wh.read(EMAILS).unionByName(newest) if wh.exists(EMAILS) else newest
