"""Returned goods: what came back per product, and which sale each returned unit belongs to.

A return is a cancelled line of a known customer with a negative quantity and
a positive price; sales are the lines that cleaning keeps.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import QUANTITY_DECIMAL, parse_decimal, safe_divide
from tillroll.operators.cleaning import classify_lines


def sales_and_returns(landed: DataFrame) -> DataFrame:
    """Landed lines that sell or return goods, with ``returned`` and the parsed ``_q``, ``_p`` and ``_c``."""
    is_return = F.col("customer_id").isNotNull() & F.col("invoice").startswith("C") & (F.col("_q") < 0) & (F.col("_p") > 0)
    return (classify_lines(landed).withColumn("returned", F.coalesce(is_return, F.lit(False)))
            .where(F.col("reason").isNull() | F.col("returned")))


def _exact_amount() -> F.Column:
    """|quantity| × price from the typed texts, with no digit lost: whole quantities leave them all to the price."""
    quantity, price = F.col("quantity"), F.col("price")
    pieces = parse_decimal(quantity, "decimal(10,0)")
    whole = F.when(pieces == parse_decimal(quantity, QUANTITY_DECIMAL), pieces * parse_decimal(price, "decimal(27,18)"))
    return F.abs(F.coalesce(whole, parse_decimal(quantity, "decimal(18,6)") * parse_decimal(price, "decimal(19,12)")))


def product_returns(landed: DataFrame) -> DataFrame:
    """Per stock code: units and money sold and returned, the difference and the share of units returned."""
    lines = sales_and_returns(landed).select("stockcode", "returned", F.abs("_q").alias("units"), _exact_amount().alias("amount"))
    of = lambda value, returned: F.coalesce(F.sum(F.when(F.col("returned") == returned, F.col(value))), F.lit(0))
    money = lambda returned: F.bround(of("amount", returned), 2).cast("decimal(28,2)")
    return (lines.groupBy("stockcode")
            .agg(of("units", False).cast("double").alias("sold_quantity"), of("units", True).cast("double").alias("returned_quantity"),
                 money(False).alias("gross_revenue"), money(True).alias("returned_revenue"))
            .withColumn("net_revenue", (F.col("gross_revenue") - F.col("returned_revenue")).cast("decimal(28,2)"))
            .withColumn("return_rate", safe_divide(F.col("returned_quantity"), F.col("sold_quantity"))))


MATCHED = ("return_file string, return_row long, sale_file string, sale_row long, customer_id long, stockcode string, "
           "quantity double, sale_price double, return_price double, days_kept int")


def matched_returns(landed: DataFrame) -> DataFrame:
    """Every returned unit with the latest earlier sale of that customer and product that still has one.

    One row per return line and sale line it takes units from, and one more for
    units that no sale accounts for. Only customers and products with a return
    are sorted by time. Their lines stream through, and what is held is the
    sales of one customer and product that nothing has been returned from yet.
    """
    lines = sales_and_returns(landed).select(
        F.col("_c").alias("customer"), "stockcode", F.to_date("invoicedate").alias("day"), "invoicedate", "returned", "loaded_at", "source_file",
        "source_row", F.abs(parse_decimal(F.col("quantity"), QUANTITY_DECIMAL)).alias("units"), F.col("_p").alias("unit_price"))
    pair = ["customer", "stockcode"]
    concerned = lines.where("returned").select(*pair).distinct()
    # returns without a known customer or a date match nothing, but are listed
    single = lines.where("returned and (customer is null or invoicedate is null)")
    dated = lines.where("customer is not null and invoicedate is not null").join(concerned, pair, "left_semi")
    ordered = (dated.unionByName(single).repartition(*pair)
               .sortWithinPartitions(*pair, "invoicedate", "returned", "loaded_at", "source_file", "source_row"))

    def match(batches):
        current, open_sales = None, []
        for batch in batches:
            found = []
            for line in batch.to_pylist():
                key = line["customer"], line["stockcode"]
                if key != current:
                    current, open_sales = key, []
                place, left = (line["source_file"], line["source_row"]), line["units"]
                if not line["returned"]:
                    open_sales.append([place, left, line["unit_price"], line["day"]])
                    continue
                matching = open_sales if line["customer"] is not None and line["day"] is not None else []
                while left and matching:
                    sale = matching[-1]
                    taken = min(left, sale[1])
                    found.append((*place, *sale[0], *key, float(taken), sale[2], line["unit_price"], (line["day"] - sale[3]).days))
                    left -= taken
                    sale[1] -= taken
                    if not sale[1]:
                        matching.pop()
                if left > Decimal(0):
                    found.append((*place, None, None, *key, float(left), None, line["unit_price"], None))
            columns = list(zip(*found)) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = [field.split()[0] for field in MATCHED.split(", ")]
    arrow = {"string": pa.string(), "long": pa.int64(), "double": pa.float64(), "int": pa.int32()}
    kinds = [arrow[field.split()[1]] for field in MATCHED.split(", ")]
    return ordered.select(*pair, "day", "returned", "source_file", "source_row", "units", "unit_price").mapInArrow(match, MATCHED)
