"""Exact duplicates by polynomial fingerprints that combine over chunks.

Texts are equal when their UTF-8 bytes agree after lower-casing A-Z. A text is
cut into chunks of fixed length; all chunks are hashed side by side, and the
hash of the whole follows from theirs by length-shifted arithmetic:
H(xy) = H(x) * B^|y| + H(y) mod p. Texts with equal fingerprints are then
compared chunk by chunk, so a collision can never merge different texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shingles import text_slices
from tillroll.llm.tables import documents, save, utf8

CHUNK = 4096
SIDE_BY_SIDE = 256
# texts are compared in chunks of so many characters
COMPARED = 1 << 16
# Mersenne prime 2^31 - 1: byte x power stays below 2^39, so a chunk sums in 64 bits
PRIME = (1 << 31) - 1
BASES = (1_000_003, 911_382_323)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def combine(left: int, right: int, right_length: int, base: int) -> int:
    """Fingerprint of two texts joined, from theirs and the length of the second."""
    return (left * pow(base, right_length, PRIME) + right) % PRIME


def fingerprint(data: np.ndarray, base: int, powers: np.ndarray) -> int:
    """Fingerprint of a byte string; ``powers`` holds base^(CHUNK-1) down to base^0."""
    whole = len(data) // CHUNK * CHUNK
    result = 0
    step = pow(base, CHUNK, PRIME)
    for start in range(0, whole, SIDE_BY_SIDE * CHUNK):
        chunks = data[start:min(whole, start + SIDE_BY_SIDE * CHUNK)].reshape(-1, CHUNK)
        for part in (chunks.astype(np.uint64) @ powers % PRIME).tolist():
            result = (result * step + part) % PRIME
    rest = data[whole:].astype(np.uint64)
    return combine(result, int(rest @ powers[CHUNK - len(rest):]) % PRIME, len(rest), base)


def _powers(base: int) -> np.ndarray:
    return np.array([pow(base, CHUNK - 1 - i, PRIME) for i in range(CHUNK)], dtype=np.uint64)


def fingerprints(docs: DataFrame, bases: tuple[int, int] = BASES) -> DataFrame:
    """``doc_id, n_bytes, print, text_sha256`` of every normalised text."""
    def scan(batches):
        powers = [_powers(b) for b in bases]
        for batch in batches:
            sizes, prints, digests = [], [], []
            for _, bounds, data in text_slices(batch.column("text")):
                lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    high, low = (fingerprint(lower[a:b], base, p) for base, p in zip(bases, powers))
                    sizes.append(b - a)
                    prints.append(high << 31 | low)
                    digests.append(hashlib.sha256(lower[a:b]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(digests, pa.string())], ["doc_id", "n_bytes", "print", "text_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_bytes long, print long, text_sha256 string")


def exact_duplicates(docs: DataFrame, bases: tuple[int, int] = BASES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays. A null text is
    empty, and all empty texts are equal. Rows that repeat a ``doc_id`` with the
    same text count in ``group_size`` and are kept or dropped together. A row
    without ``doc_id`` cannot be named: it counts, and is kept only where its
    whole group has none. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = save(fingerprints(docs, bases))
    key = ["print", "n_bytes"]
    groups = save(prints.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                  .where("group_size > 1"))

    # chunkwise comparison: equal chunks fold together before the shuffle, so a
    # group of any size arrives as one row per chunk and task
    suspects = prints.join(groups.select(*key), key, "left_semi").where("doc_id is not null").select("doc_id", *key).distinct()
    normal = F.translate(utf8("text"), _UPPER, _UPPER.lower())
    texts = docs.join(suspects, "doc_id").select(*key, normal.alias("text")).where(F.octet_length("text") == F.col("n_bytes"))
    pieces = texts.select(*key, F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor(F.length("text") / COMPARED).cast("int")),
        lambda i: F.substring(F.col("text"), i * COMPARED + 1, F.lit(COMPARED)))).alias("place", "piece"))
    collided = save(pieces.groupBy(*key, "place", "piece").agg(F.lit(1).alias("one"))
                    .groupBy(*key, "place").count().where("count > 1").select(*key).distinct())

    found = prints.join(groups, key, "left").withColumns({
        "keep_id": F.coalesce("keep_id", "doc_id"), "group_size": F.coalesce("group_size", F.lit(1)).cast("long")})
    if not collided.isEmpty():
        # different texts under one fingerprint: group those by their digest as well
        exact = prints.join(collided, key, "left_semi").groupBy(*key, "text_sha256").agg(
            F.max("doc_id").alias("own_id"), F.count("*").alias("own_size"))
        found = found.join(exact, [*key, "text_sha256"], "left").withColumns({
            "keep_id": F.coalesce("own_id", "keep_id"), "group_size": F.coalesce("own_size", "group_size")})
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(documents(spark, folder))
