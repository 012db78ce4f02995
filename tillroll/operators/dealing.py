"""Dealing rows over so many tasks that each groups a bounded number of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

# rows that one task groups at a time
ROWS_PER_TASK = 250_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` before it is grouped by them and others.

    Spark first groups rows in the task that reads them. Where nearly all rows
    differ, that only fills the task's memory with its share of the input.
    Grouping after dealing needs no further shuffle.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the usual number may be merged to fewer when there is little to deal
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)
