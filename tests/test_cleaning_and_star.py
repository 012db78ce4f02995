"""The dirty-lines case: cleaning rules, star tables, RFM inputs and cohorts on hand-made rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from tillroll.operators import cleaning, landing
from tillroll.schemas import INVOICE_LINES

LOADED = dt.datetime(2011, 2, 7, 3, 0)

# Made-up workbook rows for the test: one per cleaning outcome.
ROWS = [
    ("1001", "10A", "MUG", "6", "2010-12-30 12:00", "2.55", "101.0", None),
    ("1001", "20", None, "2", "2010-12-30 12:00", "3.00", "101.0", "France"),
    ("1001", "20", "BOWL", "2", "2010-12-30 12:00", "3.00", "101.0", "France"),
    ("C1002", "10A", "MUG", "1", "2010-12-31 08:00", "2.55", "101.0", "France"),
    ("1003", "10A", "MUG", "1", "2010-12-31 09:00", "2.55", None, "France"),
    ("1004", "10A", "MUG", "abc", "2010-12-31 10:00", "2.55", "102.0", "Germany"),
    ("1005", "10A", "MUG", "-3", "2010-12-31 11:00", "2.55", "102.0", "Germany"),
    ("1006", "10A", "MUG", "1", "2010-12-31 12:00", "0", "102.0", "Germany"),
    ("1007", "10A", "MUG", "1", "2010-12-31 13:00", "NaN", "102.0", "Germany"),
    ("c1008", "30", "PAD", "10", "2011-01-02 10:00", "0.001", "102.0", "Germany"),
    ("1009", "10A", "MUG V2", "1", "2011-02-01 09:00", "2.55", "101.0", "Spain"),
    ("1009", "10A", "MUG V2", "1", "2011-02-01 09:00", "2.55", "101.0", "Spain"),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [("sales_2011w05_b000.xlsx", i + 2, LOADED, inv, code, desc, q, dt.datetime.fromisoformat(d), p, c, country)
            for i, (inv, code, desc, q, d, p, c, country) in enumerate(ROWS)]
    # a landing-retry copy of the first row and an older delivery of the same file
    rows.append(rows[0])
    rows.append(("sales_2011w05_b000.xlsx", 2, dt.datetime(2011, 2, 1), "9999", "X", "OLD", "1", None, "1", "1", "UK"))
    return landing.latest_deliveries(spark.createDataFrame(rows, INVOICE_LINES))


def test_landing_keeps_latest_delivery_once(landed):
    assert landed.count() == len(ROWS)


def test_cleaning_audit_counts_first_failed_rule(landed):
    audit = cleaning.cleaning_audit(landed).first().asDict()
    assert audit["rows_in"] == 12 and audit["rows_out"] == 6
    assert {k: audit[k] for k in cleaning.RULES} == {
        "no_customer": 1, "cancelled": 1, "bad_quantity": 1, "bad_price": 1,
        "non_positive_quantity": 1, "non_positive_price": 1}
    reasons = {r["source_row"]: r["reason"] for r in cleaning.reject_invoice_lines(landed).collect()}
    assert reasons == {5: "cancelled", 6: "no_customer", 7: "bad_quantity", 8: "non_positive_quantity",
                       9: "non_positive_price", 10: "bad_price"}


def test_duplicate_lines_are_reported(landed):
    report = cleaning.duplicate_line_report(cleaning.clean_invoice_lines(landed)).collect()
    assert [(r["invoice"], r["copies"]) for r in report] == [("1009", 2)]
