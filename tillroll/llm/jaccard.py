"""Near-duplicate texts: an exact Jaccard join of word shingles.

Documents times shingles is a sparse 0/1 matrix A, and A A' holds the overlap
of every two documents. Only entries that can reach the similarity are worked
out. With every document's shingles in one common order, rare ones first, two
similar sets must meet among the first quarter of either. Multiplying these
columns counts the overlap of every candidate there, and with the set sizes
that bounds the whole overlap. Candidates still within reach are counted over
blocks of all columns, until the overlap is complete or out of reach.

Only the connection of documents is asked for, so a pair that is connected
already is never counted: first every document meets its best leader, and only
documents of different components go on. Thousands of copies cost thousands of
pairs that way, not millions, and no link between components is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.shingles import in_portions, shingle_sets
from tillroll.llm.tables import Saved, documents, save

# similarity: PER_100 * union <= 100 * intersection
PER_100 = 75
# shingles in so many documents are put last in the common order; only speed depends on it
COMMON = 100
MOST_COMMON = 500_000
BLOCK = 4096


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingle hashes, sorted: MOST_COMMON at most.

    Counts add up what recurs within a batch, which a frequent shingle does.
    """
    def count(batches):
        for batch in in_portions(batches, "text"):
            sets = list(shingle_sets(batch.column(0)))
            found, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0, int))
            often = times >= 4
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often], pa.int64())], ["shingle", "times"])

    table = (docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
             .where(F.col("times") >= COMMON).orderBy(F.desc("times"), "shingle").limit(MOST_COMMON).select("shingle").toArrow())
    return np.sort(table.column(0).to_numpy().view(np.uint64))


def prefix_length(size: int, per_100: int = PER_100) -> int:
    """How many first shingles must contain one of any similar set."""
    return size - -(-size * per_100 // 100) + 1


def shingled(docs: DataFrame, common: np.ndarray, per_100: int = PER_100) -> DataFrame:
    """``doc_id, n_shingles, set_id, prefix``; ``set_id`` names the set by its content."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def scan(batches):
        last = shared.value
        for batch in in_portions(batches, "text"):
            sizes, names, firsts = [], [], []
            for found in shingle_sets(batch.column("text")):
                sizes.append(len(found))
                names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                if len(last) and len(found):
                    place = np.minimum(np.searchsorted(last, found), len(last) - 1)
                    is_common = last[place] == found
                    found = np.concatenate([found[~is_common], found[is_common]])
                firsts.append(found[:prefix_length(len(found), per_100)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "prefix"])

    return docs.mapInArrow(scan, "doc_id long, n_shingles long, set_id binary, prefix array<long>")


def overlap_reaches(a: np.ndarray, b: np.ndarray, per_100: int = PER_100) -> bool:
    """Whether two sorted sets are similar, counting their overlap block by block."""
    if len(a) > len(b):
        a, b = b, a
    # intersection >= p / (100 + p) * (|a| + |b|) says the same as the ratio to the union
    needed, shared = -(-per_100 * (len(a) + len(b)) // (100 + per_100)), 0
    for start in range(0, len(a), BLOCK):
        if shared + len(a) - start < needed:
            return False
        part = a[start:start + BLOCK]
        place = np.searchsorted(b, part)
        shared += int((b[np.minimum(place, len(b) - 1)] == part).sum())
    return shared >= needed


def linked(pairs: DataFrame, docs: DataFrame, per_100: int = PER_100) -> DataFrame:
    """The pairs ``(a, b)`` whose texts have similar shingle sets.

    The texts travel, not the sets, which are larger and do not compress.
    """
    def compare(batches):
        for batch in batches:
            keep = [overlap_reaches(x, y, per_100) for x, y in zip(*(shingle_sets(batch.column(c)) for c in ("of_a", "of_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(docs, F.col("a") == F.col("doc_id")).select("a", "b", F.col("text").alias("of_a"))
            .join(docs, F.col("b") == F.col("doc_id")).select("a", "b", "of_a", F.col("text").alias("of_b"))
            .mapInArrow(compare, "a long, b long"))


def beyond(size: Column, per_100: int = PER_100) -> Column:
    """How many shingles of a set of this size come after its leading ones."""
    return F.ceil(size * per_100 / 100) - 1


def within_reach(a: str, b: str, shared: Column | str, per_100: int = PER_100) -> Column:
    """Size-derived bound on two sets that have ``shared`` leading shingles in common.

    Up to where the leading shingles of one of them end, the overlap is known;
    beyond, that set has only so many left.
    """
    a, b = F.col(a), F.col(b)
    shared = F.col(shared) if isinstance(shared, str) else shared
    return (shared + F.greatest(beyond(a, per_100), beyond(b, per_100))) * (100 + per_100) >= per_100 * (a + b)


def comparable(a: Column, b: Column, per_100: int = PER_100) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * per_100


def near_duplicates(docs: DataFrame, per_100: int = PER_100) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of ``per_100`` percent or more; ``component_id`` is the
    smallest ``doc_id`` reachable by links. A text of fewer than five words has
    its word sequence as its one shingle. A null text or one without words has
    no shingles and links with nothing. Rows that repeat a ``doc_id`` are one
    node. A row without ``doc_id`` links with nothing and has no component.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    leading = Saved(shingled(docs, common_shingles(docs), per_100))
    named = leading.df.where("n_shingles > 0 and doc_id is not null")
    classes = save(named.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))

    # one row per distinct set and leading shingle; only shingles in several sets matter
    entries = (named.join(classes.select(F.col("first").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
               .select(F.explode("prefix").alias("shingle"), F.col("doc_id").alias("doc"), F.col("n_shingles").cast("int").alias("size")))
    together = Window.partitionBy("shingle")
    met = entries.withColumn("n", F.count("*").over(together)).where("n > 1")
    # own: leading shingles that no other set leads with. The set with the fewest is nearest to the middle of its group and leads it
    own = F.col("size") - beyond(F.col("size"), per_100) - F.count("*").over(Window.partitionBy("doc"))
    saved = Saved(met.select("shingle", F.struct(own.alias("own"), "doc", "size").alias("x")).withColumn("leader", F.min("x").over(together)))
    shared = saved.df
    # leading shingles are not read again
    found = save(leading.df.drop("prefix"))
    leading.drop()

    led = (shared.where(F.col("x.doc") != F.col("leader.doc")).where(comparable(F.col("x.size"), F.col("leader.size"), per_100))
           .groupBy(F.col("x.doc").alias("b"), F.col("x.size").alias("size_b"), F.col("leader.doc").alias("a"), F.col("leader.size").alias("size_a"))
           .count().where(within_reach("size_a", "size_b", "count", per_100))
           .groupBy("b").agg(F.max_by("a", "count").alias("a")).select("a", "b"))
    first_links = save(linked(save(led), docs, per_100))
    known = save(components(first_links))

    # whoever still meets another component: all such pairs
    placed = shared.join(known.withColumnRenamed("node", "_node"), F.col("x.doc") == F.col("_node"), "left").select(
        "shingle", "x", F.coalesce("component_id", "x.doc").alias("part"))
    mixed = save(placed.withColumn("from", F.min("part").over(together)).withColumn("to", F.max("part").over(together))
                 .where(F.col("from") != F.col("to")).select("shingle", "x", "part"))
    saved.drop()
    left, right = mixed.select("shingle", F.col("x").alias("l"), F.col("part").alias("l_part")), mixed.select(
        "shingle", F.col("x").alias("r"), F.col("part").alias("r_part"))
    # no pair shares more leading shingles than either of them shares with anyone
    most = F.least(*(F.col(f"{x}.size") - beyond(F.col(f"{x}.size"), per_100) - F.col(f"{x}.own") for x in "lr"))
    pairs = (left.join(right, "shingle").where(F.col("l_part") < F.col("r_part")).where(comparable(F.col("l.size"), F.col("r.size"), per_100))
             .where(within_reach("l.size", "r.size", most, per_100))
             .groupBy(F.col("l.doc").alias("a"), F.col("l.size").alias("size_a"), F.col("r.doc").alias("b"), F.col("r.size").alias("size_b"))
             .count().where(within_reach("size_a", "size_b", "count", per_100)).select("a", "b"))
    links = linked(save(pairs), docs, per_100).union(first_links)

    # copies of a set hang on its first document
    reached = components(links).withColumnRenamed("node", "first")
    of_set = classes.join(reached, "first", "left").select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    joined = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(
        save(of_set), "set_id", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(documents(spark, folder))
