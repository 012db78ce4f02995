"""Recency, frequency and monetary (RFM) metrics, quintile scores and segments.

Sales are warehouse fact rows whose customer is known to the customer
dimension, each taking the country of that customer's current dimension row.
Metrics aggregate the fact per customer before joining the dimension, so the
join sees one row per customer instead of one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordinal_rank

DEFAULT_AS_OF = dt.date(2011, 12, 31)

# Segment rules, tested in this order; the first that holds names the segment.
# Each entry: label, then the allowed (min, max) of r_score, f_score, m_score.
SEGMENT_RULES = [
    ("Champions",          (5, 5), (5, 5), (5, 5)),
    ("Loyal Customers",    (5, 5), (4, 5), (4, 5)),
    ("Potential Loyalist", (4, 5), (5, 5), (5, 5)),
    ("Lost",               (1, 1), (1, 1), (1, 1)),
    ("Can't Lose Them",    (1, 1), (4, 5), (4, 5)),
    ("Recent Users",       (4, 5), (1, 1), (1, 1)),
    ("Promising",          (4, 5), (3, 5), (3, 5)),
    ("Needs Attention",    (2, 2), (3, 5), (3, 5)),
    ("About To Sleep",     (3, 5), (2, 2), (2, 2)),
    ("Hibernating",        (3, 5), (2, 5), (2, 5)),
]
DEFAULT_SEGMENT = "Price Sensitive"
SEGMENT_LABELS = [rule[0] for rule in SEGMENT_RULES] + [DEFAULT_SEGMENT]


def _as_date(as_of) -> F.Column:
    if isinstance(as_of, F.Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def current_dim_customer(dim: DataFrame) -> DataFrame:
    """One row per customer: the row with the greatest ``created_at``, unchanged."""
    cols = dim.columns
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("created_at"))
    return dim.groupBy("customer_id").agg(latest.alias("_row")).select("_row.*")


def warehouse_sales(fact: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Fact rows with a known customer, each with the customer's current country.

    Adaptive execution picks the join strategy at run time and splits the
    partition of a customer holding a large share of all lines.
    """
    return fact.join(current_dim.select("customer_id", "country"), "customer_id")


def invoice_sales(fact: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Sales at invoice grain: lines of one customer, invoice and day summed, with the country.

    Same columns as :func:`warehouse_sales` (plus ``lines``), for every
    measure that needs no product detail. The fact is reduced map-side before
    the join, so the join sees one row per invoice-day instead of one per line.
    """
    per_invoice = (fact.where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", "invoice_id", "invoice_date")
                   .agg(F.sum("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("lines")))
    return per_invoice.join(current_dim.select("customer_id", "country"), "customer_id")


def rfm_metrics(fact: DataFrame, current_dim: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: last purchase date, distinct invoices, total spend, country, recency."""
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max("invoice_date").alias("last_purchase_date"),
                         F.count_distinct("invoice_id").alias("frequency"),
                         F.sum("total_amount").alias("monetary")))
    return (per_customer.join(current_dim.select("customer_id", "country"), "customer_id")
            .select("customer_id", "last_purchase_date", "frequency",
                    F.col("monetary").cast("decimal(28,2)").alias("monetary"), "country",
                    F.datediff(_as_date(as_of), F.col("last_purchase_date")).alias("recency")))


def quintile_bucket(rank: F.Column, n: F.Column) -> F.Column:
    """max(1, ceil(5·(rank − 1)/(n − 1))) in integers; 1 when n = 1."""
    return F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor((F.lit(5) * (rank - 1) + n - 2) / (n - 1)).cast("int")))


def segment_label(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    expr = None
    for label, (rl, rh), (fl, fh), (ml, mh) in SEGMENT_RULES:
        cond = r.between(rl, rh) & f.between(fl, fh) & m.between(ml, mh)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def rfm_scores(metrics: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Quintile scores by (value, customer_id) rank and the segment label.

    The three rankings run as one distributed rank over a long table
    ``(metric, value, customer_id)``; ``group_cols`` (for example an as-of
    date) rank independent populations in the same pass.
    """
    gcols = list(group_cols)
    long = metrics.select(
        *gcols, "customer_id",
        F.explode(F.array(
            F.struct(F.lit("r").alias("metric"), F.col("recency").cast("decimal(38,2)").alias("value")),
            F.struct(F.lit("f").alias("metric"), F.col("frequency").cast("decimal(38,2)").alias("value")),
            F.struct(F.lit("m").alias("metric"), F.col("monetary").cast("decimal(38,2)").alias("value")),
        )).alias("kv")).select(*gcols, "customer_id", "kv.metric", "kv.value")
    ranked = ordinal_rank(long, ["value", "customer_id"], "rank", group_cols=[*gcols, "metric"])
    sizes = ranked.groupBy(*gcols, "metric").agg(F.count(F.lit(1)).alias("n"))
    # one row per population and metric: bounded by the number of groups
    bucketed = (ranked.join(F.broadcast(sizes), [*gcols, "metric"])
                .select(*gcols, "customer_id", "metric", quintile_bucket(F.col("rank"), F.col("n")).alias("b")))
    wide = bucketed.groupBy(*gcols, "customer_id").agg(
        (F.lit(6) - F.max(F.when(F.col("metric") == "r", F.col("b")))).cast("int").alias("r_score"),
        F.max(F.when(F.col("metric") == "f", F.col("b"))).cast("int").alias("f_score"),
        F.max(F.when(F.col("metric") == "m", F.col("b"))).cast("int").alias("m_score"))
    return wide.withColumn("segment", segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def segment_distribution(scores: DataFrame) -> DataFrame:
    return scores.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_audience(metrics: DataFrame, scores: DataFrame,
                     segments=("Champions", "Hibernating")) -> DataFrame:
    """Customers whose segment is one of ``segments`` (exact labels)."""
    chosen = scores.where(F.col("segment").isin(list(segments))).select("customer_id", "segment")
    return (metrics.join(chosen, "customer_id")
            .select("customer_id", "segment", "country", "recency", "frequency", "monetary"))


def segment_profile(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    joined = metrics.join(scores, "customer_id")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("r_score").cast("long").alias("r_score_sum"),
        F.sum("f_score").cast("long").alias("f_score_sum"),
        F.sum("m_score").cast("long").alias("m_score_sum"),
        F.sum("monetary").cast("decimal(28,2)").alias("monetary_sum"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"))


def segment_revenue(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    per_segment = (metrics.join(scores.select("customer_id", "segment"), "customer_id")
                   .groupBy("segment")
                   .agg(F.count(F.lit(1)).alias("customers"),
                        F.sum("monetary").cast("decimal(28,2)").alias("revenue")))
    # eleven segments at most: a window over all of them is cheap
    total = F.sum("revenue").over(Window.partitionBy())
    return per_segment.select("segment", "customers", "revenue",
                              F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"))


def revenue_by_segment_month(sales: DataFrame, scores: DataFrame) -> DataFrame:
    """Monthly revenue of each segment's customers (segments as of the end date)."""
    per_invoice = (sales.withColumn("month", F.trunc("invoice_date", "month"))
                   .groupBy("customer_id", "month", "invoice_id")
                   .agg(F.sum("total_amount").alias("revenue")))
    joined = per_invoice.join(scores.select("customer_id", "segment"), "customer_id")
    return (joined.groupBy("segment", "month")
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                 F.count_distinct("customer_id").alias("active_customers"),
                 F.count_distinct("invoice_id").alias("invoices")))


def sales_as_of(sales: DataFrame, as_of) -> DataFrame:
    return sales.where(F.col("invoice_date") <= _as_date(as_of))


def segment_migration(fact: DataFrame, current_dim: DataFrame,
                      before=dt.date(2011, 6, 30), after=DEFAULT_AS_OF) -> DataFrame:
    """Customers per (segment at ``before``, segment at ``after``); 'New' when absent before."""
    def scores_at(day):
        facts = fact.where(F.col("invoice_date") <= _as_date(day))
        return rfm_scores(rfm_metrics(facts, current_dim, day))

    b = scores_at(before).select("customer_id", F.col("segment").alias("segment_before"))
    a = scores_at(after).select("customer_id", F.col("segment").alias("segment_after"))
    return (a.join(b, "customer_id", "left")
            .select(F.coalesce("segment_before", F.lit("New")).alias("segment_before"), "segment_after")
            .groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customers")))


def weekly_metrics(fact: DataFrame, current_dim: DataFrame) -> DataFrame:
    """RFM metrics of every known customer as of every Sunday, on the sales known by then.

    Sundays run from the first on or after the earliest sale to the last on or
    before the latest sale. Sales are reduced to (customer, week) rows, made
    cumulative with a per-customer window (bounded by the number of weeks),
    and each customer's weekly state is carried forward to later Sundays
    without new sales.
    """
    # reduced to invoice grain before joining the dimension
    sales = invoice_sales(fact, current_dim)
    # Sunday closing the week of a date (the date itself when it is a Sunday)
    sunday = lambda d: F.date_add(d, (F.lit(6) - F.weekday(d)).cast("int"))
    per_day = sales.groupBy("customer_id", "invoice_date").agg(F.sum("total_amount").alias("spend"))
    first_invoice_day = (sales.where(F.col("invoice_id").isNotNull())
                         .groupBy("customer_id", "invoice_id").agg(F.min("invoice_date").alias("invoice_date"))
                         .groupBy("customer_id", "invoice_date").agg(F.count(F.lit(1)).alias("new_invoices")))
    daily = per_day.join(first_invoice_day, ["customer_id", "invoice_date"], "left")
    weekly = (daily.groupBy("customer_id", sunday(F.col("invoice_date")).alias("week"))
              .agg(F.sum("spend").alias("spend"), F.sum("new_invoices").alias("new_invoices"),
                   F.max("invoice_date").alias("last_day")))
    bounds = sales.agg(
        sunday(F.min("invoice_date")).alias("first_sunday"),
        F.date_sub(F.max("invoice_date"), ((F.weekday(F.max("invoice_date")) + 1) % 7).cast("int")).alias("last_sunday")
    ).first()
    if bounds["first_sunday"] is None:
        first_sunday = last_sunday = F.lit(None).cast("date")
    else:
        first_sunday, last_sunday = F.lit(bounds["first_sunday"]), F.lit(bounds["last_sunday"])
    history = Window.partitionBy("customer_id").orderBy("week")
    running = Window.partitionBy("customer_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = weekly.select(
        "customer_id", "week",
        F.sum("spend").over(running).alias("monetary"),
        F.coalesce(F.sum("new_invoices").over(running), F.lit(0)).alias("frequency"),
        F.max("last_day").over(running).alias("last_purchase_date"),
        F.lead("week").over(history).alias("next_week"))
    filled = (cumulative
              .where(F.col("week") <= last_sunday)
              .select("customer_id", "monetary", "frequency", "last_purchase_date",
                      F.explode(F.sequence(
                          "week",
                          F.least(F.coalesce(F.date_sub("next_week", 7), last_sunday), last_sunday),
                          F.expr("INTERVAL 7 DAY"))).alias("as_of"))
              .where(F.col("as_of").between(first_sunday, last_sunday)))
    return filled.select("as_of", "customer_id", "last_purchase_date", F.col("frequency").cast("long"),
                         F.col("monetary").cast("decimal(28,2)").alias("monetary"),
                         F.datediff("as_of", "last_purchase_date").alias("recency"))


def segment_history(fact: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Customers per segment with RFM recomputed as of every Sunday (one distributed rank for all)."""
    scores = rfm_scores(weekly_metrics(fact, current_dim), group_cols=("as_of",))
    return scores.groupBy("as_of", "segment").agg(F.count(F.lit(1)).alias("customers"))
