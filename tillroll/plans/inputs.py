"""Inputs shared by the jobs: landed lines, clean lines and the warehouse snapshot.

Every job takes the folder holding the tables as an argument; nothing here
knows where data lives.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, landing, rfm
from tillroll.sources import tables

AS_OF = dt.date(2011, 12, 31)

# Fixed model parameters (days) for scoring without a fit, so that scores are
# reproducible: BG/NBD r, alpha, a, b and Gamma-Gamma p, q, gamma.
SCORING_BGNBD = {"r": 2.0, "alpha": 500.0, "a": 0.8, "b": 12.0}
SCORING_GAMMA_GAMMA = {"p": 2.5, "q": 10.0, "gamma": 250000.0}


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per workbook row: latest delivery per file, retry copies once."""
    return landing.latest_deliveries(tables.invoice_lines(spark, folder))


def typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with typed values, source order and the typed text of money columns."""
    return cleaning.typed_lines(landed_lines(spark, folder))


@dataclass
class WarehouseSnapshot:
    fact: DataFrame
    dim_customer: DataFrame
    current_dim: DataFrame
    dim_product: DataFrame

    @property
    def sales(self) -> DataFrame:
        """Fact rows of known customers with the customer's current country."""
        return rfm.warehouse_sales(self.fact, self.current_dim)

    @property
    def invoice_sales(self) -> DataFrame:
        """The same sales summed per (customer, invoice, day): for measures without product detail."""
        return rfm.invoice_sales(self.fact, self.current_dim)


def warehouse(spark: SparkSession, folder: str) -> WarehouseSnapshot:
    dim = tables.star_dim_customer(spark, folder)
    return WarehouseSnapshot(
        fact=tables.star_fact_sales(spark, folder),
        dim_customer=dim,
        current_dim=rfm.current_dim_customer(dim),
        dim_product=tables.star_dim_product(spark, folder),
    )
