"""Keep daily revenue and customer activity current as workbook deliveries land.

Deliveries arrive as files in a landing folder and are read with Structured
Streaming; each micro-batch is merged with ``foreachBatch``:

1. Within the batch, each file's newest delivery is kept, retry copies once.
   Lines are cleaned and cut to what is kept of them before they are shuffled.
2. ``stream_files`` records, per source file, the delivery that is current and
   the line tables that hold its rows. A newer delivery replaces the current
   one, an older one changes nothing, and further rows of the current one are
   added, each source row once: a delivery may arrive over several batches.
3. The rows that become current are written as the batch's own version of
   ``stream_lines``; the rows they replace are read back only from the
   versions that hold them.
4. Net contributions (+ new rows, − replaced rows) are added as further rows
   of two invoice-grain tables in exact decimals: ``stream_day_invoices``
   (day, invoice) and ``stream_customer_invoices`` (customer, invoice, invoice
   time). From these, the days and customers that the batch touched are worked
   out again; the others stay as they are.

A batch therefore shuffles and writes its own rows, the rows it replaces and
what is known of the days and customers it touches, not every line or invoice
ever landed. All tables of a
batch become current together, when the one marker of ``stream_state`` is
written. A batch stopped before that is replayed from the previous state, and
one stopped after it is skipped: restarts are exactly-once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import PRICE_DECIMAL, QUANTITY_DECIMAL, parse_decimal
from tillroll.operators import cleaning
from tillroll.schemas import INVOICE_LINES
from tillroll.sources.sinks import Warehouse

STATE = "stream_state"
FILES = "stream_files"
LINES = "stream_lines"
DAY_INVOICES = "stream_day_invoices"
CUSTOMER_INVOICES = "stream_customer_invoices"
DAILY = "streaming_daily_revenue"
CUSTOMERS = "streaming_customer_activity"
AMOUNT = "decimal(38,12)"
# an invoice-grain table of more parts than this is summed up and written as one again
PARTS = 50


def line_contributions(rows: DataFrame) -> DataFrame:
    """Per landed row: whether cleaning keeps it and what it adds to the aggregates (exact amount)."""
    clean = F.col("reason").isNull()
    amount = parse_decimal(F.col("quantity"), QUANTITY_DECIMAL) * parse_decimal(F.col("price"), PRICE_DECIMAL)
    return cleaning.classify_lines(rows).where(clean).select(
        "source_file", "source_row", "loaded_at", "invoice", F.col("_c").alias("customer_id"),
        "invoicedate", F.to_date("invoicedate").alias("date_only"), amount.cast(AMOUNT).alias("amount"))


def _net(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Signed contributions summed by key, without keys whose line count is zero."""
    return (parts.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("amount").cast(AMOUNT).alias("amount"))
            .where(F.col("lines") != 0))


def _stage_contributions(wh: Warehouse, before: dict | None, name: str, delta: DataFrame, keys: list[str], tag: str) -> tuple[dict, DataFrame]:
    """Write a batch's contributions as further rows of the table ``before``; returns its marker and those rows."""
    added = wh.stage(name, delta.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("amount").cast(AMOUNT).alias("amount")),
                     tag=tag, count=False)
    earlier = [*(before.get("earlier") or []), before["version"]] if before else []
    staged = added | {"earlier": earlier}
    if len(earlier) >= PARTS:
        staged = wh.stage(name, _net(wh.read_staged(staged), keys), tag=tag, count=False)
    return staged, wh.read_staged(added)


def _updated(old: DataFrame | None, invoices: DataFrame, added: DataFrame, key: str, keys: list[str], summed_up) -> DataFrame:
    """The table ``old`` with the rows of every ``key`` in ``added`` summed up again from ``invoices``."""
    touched = added.select(key).distinct()
    again = summed_up(_net(invoices.join(touched, key, "left_semi"), keys))
    return again if old is None else old.join(touched, key, "left_anti").unionByName(again)


def daily_revenue(day_invoices: DataFrame) -> DataFrame:
    live = day_invoices.where(F.col("date_only").isNotNull())
    return live.groupBy("date_only").agg(F.sum("amount").alias("revenue"), F.sum("lines").alias("lines"),
                                         F.count(F.lit(1)).alias("invoices"))


def customer_activity(customer_invoices: DataFrame) -> DataFrame:
    return customer_invoices.groupBy("customer_id").agg(
        F.min("invoicedate").alias("first_purchase_at"), F.max("invoicedate").alias("last_purchase_at"),
        F.sum("lines").alias("lines"), F.count_distinct("invoice").alias("invoices"),
        F.sum("amount").alias("spend"))


def _batch_done(wh: Warehouse, batch_id: int) -> bool:
    marker = wh.current_version(STATE)
    return marker is not None and marker["version"].endswith(f"-b{batch_id:012d}")


def _current_tables(wh: Warehouse) -> dict[str, dict]:
    """Markers of the stream's tables as the last complete batch left them, by name."""
    return {row["name"]: row.asDict() for row in wh.read(STATE).collect()} if wh.exists(STATE) else {}


def _lines_of(wh: Warehouse, held: DataFrame) -> DataFrame | None:
    """Rows of the deliveries in ``held`` (source_file, version), read only from the versions that hold them."""
    parts = [wh.read_staged({"name": LINES, "version": row["version"], "fmt": "parquet"})
             .join(held.where(F.col("version") == row["version"]).select("source_file"), "source_file", "left_semi")
             for row in held.select("version").distinct().collect()]
    return reduce(DataFrame.unionByName, parts) if parts else None


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                wh: Warehouse | None = None) -> None:
    """Merge one micro-batch of landed rows into the stream's tables."""
    wh = wh or Warehouse(spark, root)
    if _batch_done(wh, batch_id):
        return
    tag = f"b{batch_id:012d}"
    markers = _current_tables(wh)
    files, daily, customers = (wh.read_staged(markers[name]) if name in markers else None for name in (FILES, DAILY, CUSTOMERS))
    if files is None:
        files = spark.createDataFrame([], "source_file string, loaded_at timestamp, version string")
    offered = batch.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    known = files.select("source_file", F.col("loaded_at").alias("_current")).distinct()
    accepted = (offered.join(known, "source_file", "left")
                .where(F.col("_current").isNull() | (F.col("loaded_at") >= F.col("_current")))
                .select("source_file", "loaded_at", F.coalesce(F.col("loaded_at") == F.col("_current"), F.lit(False)).alias("continued"))
                .persist())
    try:
        accepted.count()  # with its size known, it is joined to the lines without a shuffle
        held = files.select("source_file", "version").join(accepted, "source_file")
        replaced = _lines_of(wh, held.where("not continued"))
        present = _lines_of(wh, held.where("continued"))
        new_rows = line_contributions(batch.join(accepted, ["source_file", "loaded_at"], "left_semi")).distinct()
        if present is not None:
            new_rows = new_rows.join(present.select("source_file", "source_row"), ["source_file", "source_row"], "left_anti")
        lines = wh.stage(LINES, new_rows, tag=tag, count=False)
        signed = wh.read_staged(lines).withColumn("sign", F.lit(1))
        if replaced is not None:
            signed = signed.unionByName(replaced.withColumn("sign", F.lit(-1)))
        delta = signed.select(
            "date_only", "invoice", "customer_id", "invoicedate",
            F.col("sign").cast("long").alias("lines"), (F.col("amount") * F.col("sign")).cast(AMOUNT).alias("amount"))
        day_keys, customer_keys = ["date_only", "invoice"], ["customer_id", "invoice", "invoicedate"]
        days, new_days = _stage_contributions(wh, markers.get(DAY_INVOICES), DAY_INVOICES, delta, day_keys, tag)
        custs, new_custs = _stage_contributions(wh, markers.get(CUSTOMER_INVOICES), CUSTOMER_INVOICES, delta, customer_keys, tag)
        kept = files.join(accepted.where("not continued"), "source_file", "left_anti")
        files_now = kept.unionByName(accepted.select("source_file", "loaded_at", F.lit(lines["version"]).alias("version")))
        written = [days, custs, wh.stage(FILES, files_now, tag=tag, count=False),
                   wh.stage(DAILY, _updated(daily, wh.read_staged(days), new_days, "date_only", day_keys, daily_revenue), tag=tag, count=False),
                   wh.stage(CUSTOMERS, _updated(customers, wh.read_staged(custs), new_custs, "customer_id", customer_keys, customer_activity),
                            tag=tag, count=False)]
        state = spark.createDataFrame([(t["name"], t["version"], t["fmt"], t.get("earlier")) for t in written],
                                      "name string, version string, fmt string, earlier array<string>")
        wh.commit(wh.stage(STATE, state.coalesce(1), tag=tag, count=False))
    finally:
        accepted.unpersist()


def start(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
          files_per_trigger: int = 1) -> StreamingQuery:
    """Start the stream over delivery files in ``landing_dir``; state and outputs go under ``root``."""
    source = (spark.readStream.schema(INVOICE_LINES)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    # one warehouse handle for the whole run: it remembers the versions it committed
    wh = Warehouse(spark, root)
    return (source.writeStream
            .foreachBatch(lambda batch, batch_id: apply_batch(spark, root, batch, batch_id, wh))
            .option("checkpointLocation", checkpoint)
            .start())


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return wh.read_staged(_current_tables(wh)[name])


def read_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, DAILY).select(
        "date_only", F.col("revenue").cast("double").alias("revenue"), F.col("lines").cast("long").alias("lines"),
        F.col("invoices").cast("long").alias("invoices"))


def read_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, CUSTOMERS).select(
        "customer_id", "first_purchase_at", "last_purchase_at", F.col("lines").cast("long").alias("lines"),
        F.col("invoices").cast("long").alias("invoices"), F.col("spend").cast("double").alias("spend"))
