"""Re-engagement emails from a stream, against a day-by-day replay in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.schemas import INVOICE_LINES
from tillroll.sources.sinks import Warehouse
from tillroll.streaming import reengagement


def replayed(lines, days: int = 60) -> set:
    """Emails by going through the delivery dates one by one."""
    clean = cleaning.classify_lines(lines).where("reason is null").select(
        "source_file", "loaded_at", F.col("_c").cast("long").alias("customer"), F.to_date("invoicedate").alias("day"))
    bought = defaultdict(set)
    for r in clean.where("day is not null").distinct().collect():
        bought[r.source_file, r.loaded_at].add((r.customer, r.day))
    landed = defaultdict(list)
    for r in lines.select("source_file", "loaded_at").distinct().collect():
        landed[r.loaded_at.date()].append((r.loaded_at, r.source_file))
    current, sent = {}, {}
    for on in sorted(landed):
        for loaded_at, file in sorted(landed[on]):
            current[file] = bought[file, loaded_at]
        last = {}
        for customer, day in set().union(*current.values()):
            if day < on:
                last[customer] = max(day, last.get(customer, day))
        for customer, day in last.items():
            if day + dt.timedelta(days) < on:
                sent.setdefault((customer, day), on)
    return {(customer, day, on) for (customer, day), on in sent.items()}


@pytest.mark.parametrize("scale, parts", [("sf0.001", 3), ("odd", 2)])
def test_emails_match_a_replay_whatever_the_batches(spark, data_dir, warehouse_root, scale, parts):
    lines = spark.read.schema(INVOICE_LINES).parquet(f"{data_dir}/{scale}/invoice_lines.parquet")
    expected = replayed(lines)
    times = sorted(r[0] for r in lines.select("loaded_at").distinct().collect())
    size = -(-len(times) // parts)
    earlier = set()
    for i in range(0, len(times), size):
        # parts end between deliveries, which can be within a date
        lines.where(F.col("loaded_at").between(times[i], times[min(i + size, len(times)) - 1])).write.parquet(f"{warehouse_root}/landing/{i:05d}")
        query = reengagement.start(spark, f"{warehouse_root}/landing/*", f"{warehouse_root}/out", f"{warehouse_root}/checkpoint")
        query.processAllAvailable()
        query.stop()
        settled = Warehouse(spark, f"{warehouse_root}/out")
        found = {tuple(r) for r in settled.read(reengagement.EMAILS).collect()} if settled.exists(reengagement.EMAILS) else set()
        assert earlier <= found <= expected
        earlier = found
    rows = [tuple(r) for r in reengagement.read_emails(spark, f"{warehouse_root}/out").collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 0


def test_replayed_and_corrected_deliveries(spark, warehouse_root):
    def line(file, loaded, customer, day):
        # a made-up sale of one mug
        return (file, 2, dt.datetime.fromisoformat(loaded), "1", "10A", "MUG", "1", dt.datetime.fromisoformat(day), "2.50", customer, "UK")

    batches = [[line("a", "2011-03-07", "7", "2011-03-01"), line("b", "2011-03-07", "8", "2011-03-01")],
               # the correction of b comes too late for its email; exactly 60 days are not enough for a later purchase
               [line("c", "2011-05-01", "9", "2011-04-30"), line("d", "2011-05-02", "7", "2011-05-01")],
               [line("b", "2011-05-09", "8", "2011-04-29"), line("e", "2011-06-30", "9", "2011-06-29")]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second time, the batch is known to be done
            reengagement.apply_batch(spark.createDataFrame(rows, INVOICE_LINES), number, Warehouse(spark, warehouse_root))
    found = sorted(tuple(map(str, r)) for r in reengagement.read_emails(spark, warehouse_root).collect())
    assert found == [("7", "2011-03-01", "2011-05-01"), ("8", "2011-03-01", "2011-05-01"), ("8", "2011-04-29", "2011-06-30")]
