"""Returns netted against sales and matched with them, against plain loops over the lines."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tillroll.operators import returns
from tillroll.plans import lines
from tillroll.plans.inputs import landed_lines
from tillroll.schemas import INVOICE_LINES

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def number(text):
    return Decimal(text) if text is not None and NUMBER.fullmatch(text) else None


def relevant(rows):
    """Sales and returns among landed rows, as (row, returned, quantity, price)."""
    for row in rows:
        quantity, price = number(row.quantity), number(row.price)
        if quantity is None or price is None or price <= 0:
            continue
        cancelled = row.invoice.startswith("C")
        if quantity > 0 and not cancelled and number(row.customer_id) is not None:
            yield row, False, quantity, price
        elif quantity < 0 and cancelled and row.customer_id is not None:
            yield row, True, -quantity, price


def matched(rows):
    """The units of every return by walking back through the earlier sales one by one."""
    order = lambda x: (x[0].invoicedate, x[1], x[0].loaded_at, x[0].source_file, x[0].source_row)
    found, sold = {}, defaultdict(list)
    dated = sorted((x for x in relevant(rows) if x[0].invoicedate), key=order)
    for row, returned, quantity, price in dated + [x for x in relevant(rows) if not x[0].invoicedate and x[1]]:
        pair = (int(Decimal(row.customer_id)), row.stockcode)
        if not returned:
            sold[pair].append([row, quantity, price])
            continue
        for sale in reversed(sold[pair] if row.invoicedate else []):
            taken = min(quantity, sale[1])
            if taken:
                days = (row.invoicedate.date() - sale[0].invoicedate.date()).days
                found[row.source_file, row.source_row, sale[0].source_file, sale[0].source_row] = (float(taken), float(sale[2]), float(price), days)
                quantity, sale[1] = quantity - taken, sale[1] - taken
        if quantity:
            found[row.source_file, row.source_row, None, None] = (float(quantity), None, float(price), None)
    return found


def as_found(df):
    return {(r.return_file, r.return_row, r.sale_file, r.sale_row): (r.quantity, r.sale_price, r.return_price, r.days_kept) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_returns_of_landed_lines(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = landed_lines(spark, folder).collect()
    totals = defaultdict(lambda: [Decimal(0)] * 4)
    for row, returned, quantity, price in relevant(rows):
        of = totals[row.stockcode]
        totals[row.stockcode] = [of[i] + ((quantity, quantity * price)[i % 2] if i // 2 == returned else 0) for i in range(4)]
    pence = lambda amount: amount.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    expected = {code: (float(sold), float(back), pence(gross), pence(refund), pence(gross) - pence(refund)) for code, (sold, gross, back, refund) in totals.items()}
    found = lines.product_returns(spark, folder).collect()
    assert {r.stockcode: tuple(r)[1:6] for r in found} == expected and len(found) == len(expected)
    assert all(r.return_rate == (r.returned_quantity / r.sold_quantity if r.sold_quantity else None) for r in found)
    pairs = lines.matched_returns(spark, folder)
    assert as_found(pairs) == matched(rows)
    back = defaultdict(float)
    for r in pairs.collect():
        back[r.stockcode] += r.quantity
    assert {c: v[1] for c, v in expected.items() if v[1]} == pytest.approx(dict(back))


def test_returns_take_the_latest_units_first(spark):
    def line(row, day, invoice, quantity, customer="7", code="A"):
        moment = dt.datetime(2011, 5, day, 9) if day else None
        return ("w.xlsx", row, dt.datetime(2011, 6, 1), invoice, code, None, quantity, moment, "2.50", customer, None)

    rows = [line(2, 1, "1", "5"), line(3, 2, "2", "3"), line(4, 3, "C1", "-4"), line(5, 4, "C2", "-2.5"), line(6, 5, "3", "1"), line(7, 6, "C3", "-4"),
            line(8, None, "C4", "-1"), line(9, 6, "C5", "-1", "8"), line(10, 6, "C6", "-1", code="a"), line(11, None, "4", "9")]
    landed = spark.createDataFrame(rows, INVOICE_LINES).repartition(4)
    found = {key[1::2]: value[::3] for key, value in as_found(returns.matched_returns(landed)).items()}
    assert found == {(4, 3): (3.0, 1), (4, 2): (1.0, 2), (5, 2): (2.5, 3), (7, 6): (1.0, 1), (7, 2): (1.5, 5), (7, None): (1.5, None),
                     (8, None): (1.0, None), (9, None): (1.0, None), (10, None): (1.0, None)}
    assert returns.matched_returns(landed.limit(0)).collect() == []
