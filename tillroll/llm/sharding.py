"""Jump consistent hashing: stable keys to numbered shards without a ring table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import documents, number_within, save, utf8

SHARDS = 40


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of ``key``, by the key and the shard count alone.

    A key sits on shard b until the next shard j it jumps to, where j is
    (b + 1) / u rounded down for a uniform u drawn from the key and the number
    of the jump. Appending shard n therefore moves a key only if its next jump
    is n, one key in n + 1, and only onto the new shard. Every jump goes
    upwards, so ``shards`` steps always suffice. A null key has a shard too.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def step(state: Column, jump: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, jump), 11) + F.lit(1)) / F.lit(float(1 << 53))
        # the cap keeps tiny draws within long; beyond it every jump is past the last shard
        target = F.least(F.floor((state["next"] + F.lit(1)) / uniform), F.lit(shards)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), target.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["at"]).cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shard, its slot there, and its shard once one more is appended.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size``
    is the UTF-8 length plus 16 bytes of framing; a null text has none. Slots
    count from 0 without gaps. Rows repeating a key share its shard and take a
    slot each. Other columns of ``docs`` are ignored.
    """
    placed = save(docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(utf8(text)) + F.lit(16)).cast("long").alias("size"),
        F.crc32(utf8(text)).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_hash(F.col(key), shards).alias("shard"),
        jump_hash(F.col(key), shards + 1).alias("grown_shard")))
    return (number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt over 40 shards."""
    return shard_documents(documents(spark, folder))
