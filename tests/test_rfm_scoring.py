"""Quintile scores, segment rules and the distributed rank."""

from __future__ import annotations

import decimal
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import rfm


def _buckets(spark, values):
    rows = [(i + 100, v, v, decimal.Decimal(v)) for i, v in enumerate(values)]
    metrics = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary decimal(28,2)")
    scores = rfm.rfm_scores(metrics).orderBy("customer_id").collect()
    return [r["m_score"] for r in scores], [r["r_score"] for r in scores]


@pytest.mark.parametrize("n, expected", [
    (2, [1, 5]), (3, [1, 3, 5]), (7, [1, 1, 2, 3, 4, 5, 5]), (8, [1, 1, 2, 3, 3, 4, 5, 5]), (1, [1])])
def test_quintile_buckets_follow_rank(spark, n, expected):
    m_scores, _ = _buckets(spark, list(range(n)))
    assert m_scores == expected


def test_equal_values_are_ranked_by_customer_id(spark):
    m_scores, r_scores = _buckets(spark, [5] * 7)
    assert m_scores == [1, 1, 2, 3, 4, 5, 5]
    # recency is reversed from the same ranks: equal recency still follows the id
    assert r_scores == [6 - b for b in [1, 1, 2, 3, 4, 5, 5]]


def test_segment_cells_match_rule_table(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    labels = df.select(rfm.segment_label(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count()
    cells = {row["s"]: row["count"] for row in labels.collect()}
    assert cells == {"Champions": 1, "Loyal Customers": 3, "Potential Loyalist": 1, "Lost": 1,
                     "Can't Lose Them": 4, "Recent Users": 2, "Promising": 13, "Needs Attention": 9,
                     "About To Sleep": 3, "Hibernating": 27, "Price Sensitive": 61}
    assert dict(df.where("r = 3 and f = 5 and m = 5").select(
        rfm.segment_label(F.col("r"), F.col("f"), F.col("m")).alias("s")).first().asDict()) == {"s": "Hibernating"}
