"""Customer jobs over the warehouse snapshot: RFM, segments, lifetime value and cohorts.

Each job takes ``(spark, folder)``, where ``folder`` holds ``star_fact_sales``,
``star_dim_customer`` and ``star_dim_product``. Sales are fact rows of
customers known to the dimension, each with the customer's current country.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clv, cohorts, engagement, forecast, reports, rfm
from tillroll.plans.inputs import AS_OF, SCORING_BGNBD, SCORING_GAMMA_GAMMA, warehouse
from tillroll.sources.sinks import Warehouse

log = logging.getLogger(__name__)


def current_dim_customer(spark: SparkSession, folder: str, root: str | None = None,
                         publish: bool = True) -> DataFrame:
    """Repair the customer dimension to one current row per customer and publish it."""
    current = warehouse(spark, folder).current_dim
    if publish:
        wh = Warehouse(spark, root)
        wh.publish("current_dim_customer", current)
        return wh.read("current_dim_customer")
    return current


def rfm_metrics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per customer: last purchase, distinct invoices, total spend, country and days since the last purchase."""
    w = warehouse(spark, folder)
    return rfm.rfm_metrics(w.fact, w.current_dim, as_of)


def rfm_scores(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Recency, frequency and spend quintile scores (ties by customer id) and the segment label."""
    return rfm.rfm_scores(rfm_metrics(spark, folder, as_of))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per RFM segment."""
    return rfm.segment_distribution(rfm_scores(spark, folder))


def segment_audience(spark: SparkSession, folder: str, segments=("Champions", "Hibernating")) -> DataFrame:
    """Customers in chosen segments (by default the VIP and churn-risk lists) with their RFM values."""
    metrics = rfm_metrics(spark, folder)
    return rfm.segment_audience(metrics, rfm.rfm_scores(metrics), segments)


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Score sums and mean recency, frequency and spend per segment, for the segment dashboard."""
    metrics = rfm_metrics(spark, folder)
    return rfm.segment_profile(metrics, rfm.rfm_scores(metrics))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, revenue and share of revenue per segment."""
    metrics = rfm_metrics(spark, folder)
    return rfm.segment_revenue(metrics, rfm.rfm_scores(metrics))


def revenue_by_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, active customers and invoices of each segment's customers."""
    w = warehouse(spark, folder)
    scores = rfm.rfm_scores(rfm.rfm_metrics(w.fact, w.current_dim, AS_OF))
    return rfm.revenue_by_segment_month(w.invoice_sales, scores)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (segment at mid-year, segment at year end); 'New' when unknown at mid-year."""
    w = warehouse(spark, folder)
    return rfm.segment_migration(w.fact, w.current_dim)


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment with RFM recomputed as of every Sunday on the sales known by then."""
    w = warehouse(spark, folder)
    return rfm.segment_history(w.fact, w.current_dim)


# ---------------------------------------------------------------- lifetime value

def clv_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per customer: repeat purchase days x, span t_x, age T and mean repeat-day spend m."""
    return clv.clv_summary(warehouse(spark, folder).invoice_sales, as_of)


def bgnbd_fit(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """BG/NBD parameters by maximum likelihood on repeat customers, with convergence and bound flags."""
    fit = clv.bgnbd_fit(clv_summary(spark, folder, as_of))
    log.info("BG/NBD fit: %s", fit)
    return clv.fit_as_frame(spark, fit)


def gamma_gamma_fit(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Gamma-Gamma parameters by maximum likelihood on repeat customers with positive spend."""
    fit = clv.gamma_gamma_fit(clv_summary(spark, folder, as_of))
    log.info("Gamma-Gamma fit: %s", fit)
    return clv.fit_as_frame(spark, fit)


def expected_purchases(spark: SparkSession, folder: str, params: dict = SCORING_BGNBD,
                       t: float = 365.0) -> DataFrame:
    """Expected purchases of each customer in the next ``t`` days under given BG/NBD parameters."""
    return clv.expected_purchases(clv_summary(spark, folder), params, t)


def expected_spend(spark: SparkSession, folder: str, params: dict = SCORING_GAMMA_GAMMA) -> DataFrame:
    """Expected spend per purchase of each repeat customer under given Gamma-Gamma parameters."""
    return clv.expected_spend(clv_summary(spark, folder), params)


def predicted_clv(spark: SparkSession, folder: str, bgnbd: dict = SCORING_BGNBD,
                  gamma_gamma: dict = SCORING_GAMMA_GAMMA) -> DataFrame:
    """Discounted 12-month predicted revenue per customer under given model parameters."""
    return clv.predicted_clv(clv_summary(spark, folder), bgnbd, gamma_gamma)


def clv_holdout_validation(spark: SparkSession, folder: str, calibration_end=dt.date(2011, 6, 30)) -> DataFrame:
    """Fit on the calibration period, predict the holdout and log the aggregate error."""
    result, report = clv.holdout_validation(warehouse(spark, folder).invoice_sales, calibration_end)
    totals = result.agg(F.sum("actual_purchases").alias("a"), F.sum("predicted_purchases").alias("p")).first()
    error = (totals["p"] - totals["a"]) / totals["a"] if totals["a"] else None
    log.info("holdout: BG/NBD %s; Gamma-Gamma %s; %s days; summed purchases actual %s predicted %s (error %s)",
             report["bgnbd"].params, report["gamma_gamma"].params, report["holdout_days"],
             totals["a"], totals["p"], error)
    return result


def revenue_forecast(spark: SparkSession, folder: str, as_of=AS_OF, draws: int = forecast.DRAWS) -> DataFrame:
    """Revenue that today's customers bring over the next 1 to 12 months, with a 90% interval."""
    return forecast.revenue_forecast(clv_summary(spark, folder, as_of), draws=draws)


def customer_churn_risk(spark: SparkSession, folder: str, as_of=AS_OF, params: dict | None = None) -> DataFrame:
    """Repeat customers ranked by churn risk: 1 − P(alive) under a BG/NBD model fitted on these sales.

    The churn-risk audience of the marketing team: the highest risks first,
    with each customer's segment, spend and days since the last purchase.
    """
    w = warehouse(spark, folder)
    summary = clv.clv_summary(w.invoice_sales, as_of).persist()
    fitted = params if params is not None else clv.bgnbd_fit(summary).params
    metrics = rfm.rfm_metrics(w.fact, w.current_dim, as_of)
    alive = clv.probability_alive(summary.where(F.col("x") > 0), fitted)
    return (alive.join(metrics.select("customer_id", "country", "recency", "monetary"), "customer_id")
            .join(rfm.rfm_scores(metrics).select("customer_id", "segment"), "customer_id")
            .select("customer_id", "segment", "country", "recency", "monetary", "p_alive",
                    (1 - F.col("p_alive")).alias("churn_risk"))
            .orderBy(F.desc("churn_risk"), "customer_id"))


def rfm_segmentation(spark: SparkSession, folder: str, root: str | None = None, as_of=AS_OF,
                     publish: bool = True) -> DataFrame:
    """Score and segment every customer, attach predicted 12-month value from fitted models, publish."""
    w = warehouse(spark, folder)
    return segmentation_table(spark, w.fact, w.current_dim, root, as_of, publish)


def segmentation_table(spark: SparkSession, fact: DataFrame, current_dim: DataFrame, root: str | None,
                       as_of=AS_OF, publish: bool = True) -> DataFrame:
    metrics = rfm.rfm_metrics(fact, current_dim, as_of).persist()
    try:
        scores = rfm.rfm_scores(metrics)
        summary = clv.clv_summary(rfm.invoice_sales(fact, current_dim), as_of).persist()
        try:
            bg = clv.bgnbd_fit(summary)
            gg = clv.gamma_gamma_fit(summary)
            log.info("BG/NBD converged=%s at_bound=%s; Gamma-Gamma converged=%s at_bound=%s",
                     bg.converged, bg.at_bound, gg.converged, gg.at_bound)
            value = clv.predicted_clv(summary, bg.params, gg.params)
        except (ValueError, ArithmeticError) as err:
            log.warning("lifetime-value fit failed, predicted_clv set to 0: %s", err)
            value = summary.select("customer_id", F.lit(0.0).alias("predicted_clv"))
        table = (metrics.join(scores, "customer_id")
                 .join(value, "customer_id", "left")
                 .select("customer_id", "last_purchase_date", "frequency", "monetary", "country", "recency",
                         "r_score", "f_score", "m_score", "segment",
                         F.coalesce("predicted_clv", F.lit(0.0)).alias("predicted_clv")))
        if not publish:
            return table.orderBy(F.desc("monetary"), "customer_id")
        wh = Warehouse(spark, root)
        wh.publish("rfm_segmentation", table)
        published = wh.read("rfm_segmentation")
        wh.publish("exports/rfm_segmentation_csv", published.orderBy(F.desc("monetary"), "customer_id"), fmt="csv")
        for row in rfm.segment_distribution(published).orderBy(F.desc("customers"), "segment").collect():
            log.info("segment %s: %s customers", row["segment"], row["customers"])
        summary.unpersist()
        return published
    finally:
        metrics.unpersist()


def top_clv_customers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The customers with the highest predicted 12-month value, with segment, spend and country."""
    w = warehouse(spark, folder)
    metrics = rfm.rfm_metrics(w.fact, w.current_dim, AS_OF)
    predicted = clv.predicted_clv(clv.clv_summary(w.invoice_sales, AS_OF), SCORING_BGNBD, SCORING_GAMMA_GAMMA)
    return reports.top_clv_customers(predicted, metrics, rfm.rfm_scores(metrics), k)


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer: RFM, segment, cohort, predicted value and favourite product."""
    w = warehouse(spark, folder)
    metrics = rfm.rfm_metrics(w.fact, w.current_dim, AS_OF)
    predicted = clv.predicted_clv(clv.clv_summary(w.invoice_sales, AS_OF), SCORING_BGNBD, SCORING_GAMMA_GAMMA)
    return reports.customer_360(w.fact, metrics, rfm.rfm_scores(metrics), predicted, w.invoice_sales)


# ---------------------------------------------------------------- cohorts

def cohort_analysis(spark: SparkSession, folder: str, root: str | None = None, publish: bool = True) -> DataFrame:
    return cohort_table(spark, warehouse(spark, folder).invoice_sales, root, publish)


def cohort_table(spark: SparkSession, sales: DataFrame, root: str | None = None, publish: bool = True) -> DataFrame:
    table = cohorts.cohort_analysis(sales)
    if publish:
        wh = Warehouse(spark, root)
        wh.publish("cohort_analysis", table)
        return wh.read("cohort_analysis")
    return table


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention per acquisition cohort and month index, empty observable months counting as zero."""
    return cohorts.cohort_retention(warehouse(spark, folder).invoice_sales)


def cohort_retention_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Retention per customer country, acquisition cohort and month index."""
    return cohorts.cohort_retention_by_country(warehouse(spark, folder).invoice_sales)


def retention_curve(spark: SparkSession, folder: str, horizon: int = 12) -> DataFrame:
    """Pooled retention for month indexes 1 to ``horizon`` and the change from the month before."""
    return cohorts.retention_curve(cohort_retention(spark, folder), horizon)


def cohort_quality(spark: SparkSession, folder: str, horizon: int = 12) -> DataFrame:
    """Acquisition months ranked by mean retention over the following ``horizon`` months."""
    return cohorts.cohort_quality(cohort_retention(spark, folder), horizon)


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and active customers per acquisition cohort and month index."""
    return cohorts.cohort_revenue(warehouse(spark, folder).invoice_sales)


def cohort_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted 12-month value per acquisition month, with the fixed scoring parameters."""
    sales = warehouse(spark, folder).invoice_sales
    summary = clv.clv_summary(sales, AS_OF)
    predicted = clv.predicted_clv(summary, SCORING_BGNBD, SCORING_GAMMA_GAMMA)
    per_customer = (predicted.join(summary.select("customer_id", "x"), "customer_id")
                    .join(cohorts.customer_cohorts(sales).select("customer_id", "cohort_month"), "customer_id"))
    return (per_customer.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("x") > 0).alias("repeat_customers"),
                 F.sum("predicted_clv").alias("total_predicted_clv"))
            .withColumn("mean_predicted_clv", F.col("total_predicted_clv") / F.col("customers")))


def reengagement_emails(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 60) -> DataFrame:
    """Every email due because a customer stayed away for ``days`` days, and when they came back."""
    return engagement.reengagement_emails(warehouse(spark, folder).invoice_sales, as_of, days)


def repurchase_curve(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """How long customers take to buy again after each purchase, those still away included."""
    return engagement.repurchase_curve(warehouse(spark, folder).invoice_sales, as_of)
