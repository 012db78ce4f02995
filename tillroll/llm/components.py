"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import Saved


def components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of the links ``(a, b)``.

    ``component_id`` is the smallest node reachable. Each round points the
    larger neighbours of every node at its smallest neighbour, then does the
    same for the smaller ones; the links end up as stars after about log n
    rounds. All rounds live in shared storage; none passes through the driver.
    """
    a, b = F.col("a"), F.col("b")
    edges = Saved(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while (now := _checksum(edges.df)) != seen:
        seen = now
        both = edges.df.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.df.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        following = Saved(small.select("e.high", "e.low").where("high > low").distinct())
        edges.drop()
        edges = following
    return edges.df.select(F.col("high").alias("node"), F.col("low").alias("component_id")).union(
        edges.df.select("low", "low").distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
