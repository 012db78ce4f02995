"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as typed in a workbook cell: optional minus sign, digits, optional
# decimal fraction (for example -12, 6.0, 0.001). Anything else is not a number.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Exact decimal types used when money is computed from typed text.
QUANTITY_DECIMAL = "decimal(20,6)"
PRICE_DECIMAL = "decimal(20,6)"

# English day names, Monday first, as the calendar dimension stores them.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def is_number_text(c: Column) -> Column:
    """True when the text is a plain decimal number; false for null or junk."""
    return F.coalesce(c.rlike(NUMBER_TEXT), F.lit(False))


def parse_number(c: Column) -> Column:
    """Parsed double of a number text, null when the text is not a number."""
    return F.when(is_number_text(c), c.cast("double"))


def parse_decimal(c: Column, decimal_type: str) -> Column:
    """Exact decimal value of a number text, null when it is not a number."""
    return F.when(is_number_text(c), c.try_cast(decimal_type))


def parse_customer_id(c: Column) -> Column:
    """Integer part of a customer number typed as ``12345`` or ``12345.0``."""
    return F.when(is_number_text(c), c.try_cast("decimal(38,6)").cast("long"))


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def money(c: Column) -> Column:
    """Round a decimal to pence, halves away from zero, as decimal(18,2)."""
    return F.round(c, 2).cast("decimal(18,2)")


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def iso_day_number(c: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(c) + F.lit(1)


def english_day_name(c: Column) -> Column:
    return F.date_format(c, "EEEE")


def months_between_index(later: Column, earlier: Column) -> Column:
    """One-based month index of ``later`` counted from ``earlier``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier)) + 1).cast("int")


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as double, null when den is zero or null (ANSI division raises)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
