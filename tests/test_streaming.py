"""Streaming daily revenue and customer activity: redeliveries, late files and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tillroll.schemas import INVOICE_LINES
from tillroll.streaming import activity

D1 = dt.datetime(2011, 1, 10, 3, 0)
D2 = dt.datetime(2011, 1, 17, 3, 0)


def _row(file, row, loaded, invoice, qty, price, day, customer="101.0"):
    return (file, row, loaded, invoice, "10A", "MUG", qty, dt.datetime(2011, 1, day, 9, 0), price, customer, "UK")


def test_stream_merges_redeliveries_and_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    # made-up deliveries: file a.xlsx is delivered twice, the second time with one row changed
    first = [_row("a.xlsx", 2, D1, "1", "2", "1.50", 3), _row("a.xlsx", 3, D1, "1", "1", "4.00", 3),
             _row("b.xlsx", 2, D1, "2", "5", "1.00", 4), _row("b.xlsx", 2, D1, "2", "5", "1.00", 4)]
    second = [_row("a.xlsx", 2, D2, "1", "3", "1.50", 3), _row("a.xlsx", 3, D2, "1", "1", "4.00", 3),
              _row("c.xlsx", 2, D2, "3", "1", "2.00", 5, None)]
    spark.createDataFrame(first, INVOICE_LINES).coalesce(1).write.parquet(f"{base}/landing/00001")
    query = activity.start(spark, f"{base}/landing/*", f"{base}/out", f"{base}/checkpoint")
    query.processAllAvailable()
    query.stop()
    spark.createDataFrame(second, INVOICE_LINES).coalesce(1).write.parquet(f"{base}/landing/00002")
    # an old delivery of a.xlsx arriving late changes nothing
    spark.createDataFrame([_row("a.xlsx", 2, D1, "1", "99", "9.00", 3)], INVOICE_LINES) \
        .coalesce(1).write.parquet(f"{base}/landing/00003")
    query = activity.start(spark, f"{base}/landing/*", f"{base}/out", f"{base}/checkpoint")
    query.processAllAvailable()
    query.stop()
    daily = {r["date_only"]: (r["revenue"], r["lines"], r["invoices"])
             for r in activity.read_daily_revenue(spark, f"{base}/out").collect()}
    assert daily == {dt.date(2011, 1, 3): (8.5, 2, 1), dt.date(2011, 1, 4): (5.0, 1, 1)}
    customers = activity.read_customer_activity(spark, f"{base}/out").collect()
    assert [(r["customer_id"], r["lines"], r["invoices"], r["spend"]) for r in customers] == [(101, 3, 2, 13.5)]


def test_split_deliveries_and_stopped_batches_count_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    # made-up delivery of four lines that arrives over two batches, one line in both
    rows = [_row("a.xlsx", n, D1, "1", "1", "2.00", 3) for n in range(2, 6)]
    newer = [_row("a.xlsx", 2, D2, "1", "7", "2.00", 3)]
    commit = activity.Warehouse.commit

    def stopped(*_):
        raise RuntimeError("stopped")

    def lines_after(batch, batch_id):
        batch = spark.createDataFrame(batch, INVOICE_LINES)
        # a stop before the marker, the replay, and a replay after the marker
        monkeypatch.setattr(activity.Warehouse, "commit", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            activity.apply_batch(spark, root, batch, batch_id)
        monkeypatch.setattr(activity.Warehouse, "commit", commit)
        activity.apply_batch(spark, root, batch, batch_id)
        activity.apply_batch(spark, root, batch, batch_id)
        return [(r["lines"], r["revenue"]) for r in activity.read_daily_revenue(spark, root).collect()]

    assert lines_after(rows[:2], 0) == [(2, 4.0)]
    assert lines_after(rows[1:], 1) == [(4, 8.0)]
    # a newer delivery replaces the rows of both batches
    assert lines_after(newer, 2) == [(1, 14.0)]


def test_a_batch_writes_only_its_own_invoices_and_updates_touched_days(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    monkeypatch.setattr(activity, "PARTS", 2)
    # made-up deliveries: 20 invoices on one day, then one invoice at a time on another day, the last replaced by nothing sold
    batches = [[_row("a.xlsx", n, D1, str(n), "1", "2.00", 3) for n in range(2, 22)],
               [_row("b.xlsx", 2, D1, "90", "1", "5.00", 4)], [_row("c.xlsx", 2, D1, "91", "1", "1.00", 4, "102")],
               [_row("c.xlsx", 2, D2, "91", "0", "1.00", 4, "102")]]
    written, daily = [], []
    for batch_id, batch in enumerate(batches):
        activity.apply_batch(spark, root, spark.createDataFrame(batch, INVOICE_LINES), batch_id)
        marker = activity._current_tables(activity.Warehouse(spark, root))[activity.DAY_INVOICES]
        written.append(spark.read.parquet(f"{root}/{marker['name']}/{marker['version']}").count())
        daily.append({r["date_only"].day: (r["revenue"], r["lines"], r["invoices"]) for r in activity.read_daily_revenue(spark, root).collect()})
    # the third part makes one table of all again
    assert written == [20, 1, 22, 1]
    assert daily == [{3: (40.0, 20, 20)}, {3: (40.0, 20, 20), 4: (5.0, 1, 1)}, {3: (40.0, 20, 20), 4: (6.0, 2, 2)},
                     {3: (40.0, 20, 20), 4: (5.0, 1, 1)}]
    assert [r["customer_id"] for r in activity.read_customer_activity(spark, root).collect()] == [101]


def test_a_batch_keeps_no_whole_lines_in_memory(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    frame = type(spark.range(0))
    persist, held = frame.persist, []
    monkeypatch.setattr(frame, "persist", lambda self, *level: held.extend(self.columns) or persist(self, *level))
    # made-up delivery: one line twice, as a landing retry leaves it, and an older delivery of the same file
    rows = [_row("a.xlsx", 2, D2, "1", "2", "1.50", 3)] * 2 + [_row("a.xlsx", 3, D1, "1", "9", "1.50", 3)]
    activity.apply_batch(spark, root, spark.createDataFrame(rows, INVOICE_LINES), 0)
    assert not {"description", "quantity", "price", "invoice"} & set(held)
    assert [(r["lines"], r["revenue"]) for r in activity.read_daily_revenue(spark, root).collect()] == [(1, 3.0)]
