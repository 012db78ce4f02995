"""From raw documents to packed training sequences.

Junk goes first, then exact and near copies; what is left is repeated to reach
the target shares of the languages and packed. Every stage is written to shared
storage before the next one reads it, so a run that loses executors repeats
only what was under way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact, jaccard, mixing, packing, quality
from tillroll.llm.tables import documents, save


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    return quality.keep_good(docs, documents(spark, folder, "labels"))


def keep_one(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """``rows`` less all but the ``best`` row of every group; ``groups`` has ``_row, _group``.

    Rows go by their own key ``_row``, as a ``doc_id`` may be missing, repeated
    or stand for several texts. ``best`` aggregates structs that hold ``_row``.
    """
    members = save(groups.join(rows.select("_row", "doc_id"), "_row"))
    kept = members.groupBy("_group").agg(best.alias("best")).select("best._row")
    dropped = save(members.join(kept, "_row", "left_anti").select("_row"))
    return rows.join(dropped, "_row", "left_anti").drop("_row")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of equal texts: one with the largest id."""
    rows = save(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = exact.exact_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("group_size > 1")
    return keep_one(rows, found.select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("_group")),
                    F.max(F.struct("doc_id", "_row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies: one with the smallest id."""
    rows = save(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = jaccard.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    return keep_one(rows, found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")),
                    F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated until each language has its target share of the tokens."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_junk),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, folder))
    return docs
