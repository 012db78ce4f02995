"""How long customers stay away: re-engagement emails, waits until the next purchase, and countries over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.rfm import DEFAULT_AS_OF, _as_date
from tillroll.operators.star import first_country_by_source_order


def purchase_days(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``customer_id, day, number, next_day``: each customer's purchase days up to ``as_of``, numbered from 1.

    A customer has no more of them than the calendar has days, so the window
    over a customer stays small however many lines there are.
    """
    days = sales.where(F.col("invoice_date") <= _as_date(as_of)).select("customer_id", F.col("invoice_date").alias("day")).distinct()
    by_day = Window.partitionBy("customer_id").orderBy("day")
    return days.withColumns({"number": F.row_number().over(by_day), "next_day": F.lead("day").over(by_day)})


def reengagement_emails(sales: DataFrame, as_of=DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """One row per email due: no purchase in the ``days`` days after one, and when the customer came back."""
    due = F.date_add("day", days)
    gap = (F.col("next_day").isNull() | (F.col("next_day") > due)) & (due <= _as_date(as_of))
    return purchase_days(sales, as_of).where(gap).select(
        "customer_id", F.col("day").alias("last_purchase_date"), due.alias("due_date"), F.col("next_day").alias("returned_on"),
        F.datediff("next_day", "day").alias("days_away"))


def repurchase_curve(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of customers still away so many days after their n-th purchase day, by the product-limit estimate.

    Waits without a next purchase last until ``as_of`` and count as long as
    they are known to have gone on. The windows run over counts per length of
    wait, as many as the calendar has days.
    """
    waits = purchase_days(sales, as_of).select(
        F.col("number").alias("purchase_number"), F.datediff(F.coalesce("next_day", _as_date(as_of)), "day").alias("days"),
        F.col("next_day").isNotNull().alias("ended"))
    lengths = waits.groupBy("purchase_number", "days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("returned"))
    longest_first = Window.partitionBy("purchase_number").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("purchase_number").orderBy("days")
    return (lengths.withColumn("waiting", F.sum("waits").over(longest_first)).where("returned > 0")
            .withColumn("share_away", F.product(1 - F.col("returned") / F.col("waiting")).over(shortest_first))
            .select("purchase_number", "days", "waiting", "returned", "share_away"))


def customer_country_history(typed: DataFrame) -> DataFrame:
    """Periods of each customer in one country, without gaps, with the lines and revenue that fall in them.

    A day takes the country of its first line in source order that names one;
    a day without any belongs to the period it falls in. Lines are summed per
    day before the windows, so those see a customer's days and not the lines.
    """
    days = typed.where("date_only is not null").groupBy("customer_id", "date_only").agg(
        first_country_by_source_order().alias("named"), F.count("*").alias("lines"), F.sum("total_amount").alias("revenue"))
    by_day = Window.partitionBy("customer_id").orderBy("date_only")
    known = F.coalesce(F.last("named", ignorenulls=True).over(by_day),
                       F.first("named", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    placed = days.withColumn("country", known)
    moved = ~F.lag("country").over(by_day).eqNullSafe(F.col("country")) & (F.row_number().over(by_day) > 1)
    periods = (placed.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(by_day))
               .groupBy("customer_id", "period", "country")
               .agg(F.min("date_only").alias("valid_from"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.select("customer_id", "country", "valid_from", F.date_sub(following, 1).alias("valid_to"), "lines", "revenue")
