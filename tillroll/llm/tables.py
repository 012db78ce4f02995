"""Intermediate tables in shared storage, and row numbers without one-task windows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One of the tables of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Saved:
    """A table written once to the session's shared checkpoint folder.

    Reading it back cuts the lineage: a lost executor costs only the reads that
    were running. ``drop`` removes the files this object wrote, and only those.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._spark = spark
        self._path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
        df.write.parquet(self._path)
        self.df = spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def save(df: DataFrame) -> DataFrame:
    """``df`` written to shared storage and read back."""
    return Saved(df).df


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    Rows of a group are dealt over buckets by a hash of ``order``; each bucket
    is numbered on its own and shifted by the sizes of the buckets before it.
    So a group with a third of all rows is still numbered by many tasks. ``df``
    is read twice and must be a saved or otherwise repeatable table.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_bucket").alias("_in"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place)
            .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_in")), "left")
            .withColumn(name, (F.col("_place") + F.col("_shift")).cast("long"))
            .drop("_bucket", "_place", "_group", "_in", "_shift"))


def utf8(text: Column | str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
