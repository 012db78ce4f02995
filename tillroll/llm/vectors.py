"""Near-duplicate embeddings through a product-quantised inverted index.

Vectors are scaled to length one and filed in the inverted list of their
nearest centroid; what the centroid leaves over is coded by one codeword per
subspace. A query looks into the nearest lists that can hold a vector within
reach, estimates distances from a table of codeword distances, and computes the
exact cosine of all vectors whose estimate, less their coding error, is within
reach. That test is a bound and not a guess: a link is lost only if its vector
lies in none of the lists looked into. Looking into all possible ones loses
none, at a cost that grows with the number of lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import documents, save

LEAST_COSINE = 0.93
# vectors that the index is fitted on at most; all are filed in it
SAMPLE = 20_000
MOST_LISTS = 1024
# lists that a query looks into at most; None for all that can hold a vector within reach
PROBES = 6
SUBSPACES = 8
CODEWORDS = 32
# lists are compared in squares of so many queries and vectors
SIDE = 2048
# keeps rounding from cutting a pair that is just within reach
SLACK = 1e-5


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)


def _centres(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Means of ``count`` clusters at most."""
    centres = np.unique(x[np.random.default_rng(3).permutation(len(x))[:count]], axis=0)
    for _ in range(rounds):
        of = _nearest(x, centres)
        sizes = np.bincount(of, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Index:
    """Centroids of the lists, and codewords of each subspace for what they leave over."""

    lists: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Index:
        centres = _centres(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        return cls(centres, [_centres(part, CODEWORDS) for part in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)])

    def encode(self, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in lists ``at``, and how far each is from what its code stands for."""
        rest = x - self.lists[at]
        parts = np.array_split(rest, len(self.words), axis=1)
        codes = np.stack([_nearest(p, w) for p, w in zip(parts, self.words)], axis=1)
        return codes, np.linalg.norm(rest - np.hstack([w[c] for w, c in zip(self.words, codes.T)]), axis=1)

    def probes(self, x: np.ndarray, reach: float, most: int | None = None) -> np.ndarray:
        """For each vector, the lists that can hold another within ``reach``, or the ``most`` nearest of them.

        Those are the lists whose border is as near.
        """
        squares = (x ** 2).sum(1)[:, None] + (self.lists ** 2).sum(1) - 2 * x @ self.lists.T
        home = squares.argmin(1)
        apart = np.linalg.norm(self.lists[home][:, None] - self.lists[None], axis=2)
        possible = squares - squares.min(1, keepdims=True) <= 2 * apart * reach + SLACK
        if most is not None and most < len(self.lists):
            possible &= squares <= np.partition(squares, most - 1, axis=1)[:, most - 1:most]
        return possible

    def distances(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """From each query to each coded vector of list ``at``, by table lookup."""
        total = np.zeros((len(x), len(codes)))
        for part, words, code in zip(np.array_split(x - self.lists[at], len(self.words), axis=1), self.words, codes.T):
            total += ((part[:, None] - words[None]) ** 2).sum(2)[:, code]
        return np.sqrt(total)


def _unit(column: pa.Array, width: int) -> np.ndarray:
    x = np.asarray(column.flatten(), np.float64).reshape(-1, width)
    # dividing by the largest part first keeps squares in range
    x = x / np.abs(x).max(1, keepdims=True) if len(x) else x
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest node connected to each of ``size`` nodes by the links ``a, b``."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _linked(usable: DataFrame, width: int, count: int, least_cosine: float, probes: int | None) -> DataFrame:
    """``label, embedding, n_links, component_id`` of the distinct ones among ``count`` vectors of one length."""
    reach = float(np.sqrt(2 - 2 * least_cosine))
    # equal vectors are filed once, with their number
    distinct = save(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    sample = distinct.orderBy(F.xxhash64("first"), "first").limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks()
    index = Index.fit(_unit(sample, width), int(np.clip(count // SIDE, 1, MOST_LISTS)))
    shared = usable.sparkSession.sparkContext.broadcast(index)

    def file(batches):
        for batch in batches:
            for start in range(0, len(batch), SIDE):
                part = batch.slice(start, SIDE)
                x = _unit(part.column("embedding"), width)
                home = _nearest(x, shared.value.lists)
                row, probed = np.nonzero(shared.value.probes(x, reach, probes))
                take = np.append(np.arange(len(x)), row)
                found = part.take(pa.array(take))
                yield pa.RecordBatch.from_arrays(
                    [*(found.column(c) for c in ("label", "first", "copies", "embedding")), pa.array(np.append(home, probed), pa.int32()), pa.array(np.arange(len(take)) >= len(x))],
                    ["label", "first", "copies", "embedding", "list", "query"])

    filed = save(distinct.mapInArrow(file, "label string, first long, copies long, embedding array<double>, list int, query boolean"))
    sides = filed.groupBy("label", "list").agg(F.ceil(F.greatest(F.count_if("query"), F.count_if(~F.col("query"))) / SIDE).cast("int").alias("sides"))
    own, every = F.pmod(F.xxhash64("first"), "sides").cast("int"), F.sequence(F.lit(0), F.col("sides") - 1)
    squares = (filed.join(save(sides), ["label", "list"]).withColumn("own", own).withColumn("other", F.explode(every))
               .withColumn("i", F.when(F.col("query"), F.col("own")).otherwise(F.col("other")))
               .withColumn("j", F.when(F.col("query"), F.col("other")).otherwise(F.col("own"))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("query").to_numpy()
        ids, copies = table.column("first").to_numpy(), table.column("copies").to_numpy()
        x, at = _unit(table.column("embedding").combine_chunks(), width), table.column("list")[0].as_py()
        queries, stored = np.flatnonzero(asks), np.flatnonzero(~asks)
        codes, errors = shared.value.encode(x[stored], np.full(len(stored), at))
        a, b = [], []
        for start in range(0, len(queries), 256):
            some = queries[start:start + 256]
            q, s = np.nonzero(shared.value.distances(x[some], at, codes) <= reach + errors + SLACK)
            q, s = some[q], stored[s]
            for cut in range(0, len(q), 1 << 17):
                u, v = q[cut:cut + (1 << 17)], s[cut:cut + (1 << 17)]
                near = (np.einsum("ij,ij->i", x[u], x[v]) >= least_cosine) & (ids[u] != ids[v])
                a.append(u[near])
                b.append(v[near])
        a, b = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in (a, b))
        found = np.unique(np.append(a, b))
        hits = np.bincount(a, copies[b], len(x)).astype(np.int64)
        # a forest connects what the links connect, with one row per vector
        return pa.table({"vec": ids[found], "hits": hits[found], "root": ids[_roots(a, b, len(x))[found]]})

    met = save(squares.select("label", "list", "i", "j", "first", "copies", "embedding", "query").groupBy("label", "list", "i", "j")
               .applyInArrow(compare, "vec long, hits long, root long"))
    joined = components(met.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    return save(distinct.join(met.groupBy(F.col("vec").alias("first")).agg(F.sum("hits").alias("hits")), "first", "left")
                   .join(joined.withColumnRenamed("node", "first"), "first", "left")
                   .select("label", "embedding", (F.coalesce("hits", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")))


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, probes: int | None = PROBES) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors of one label and length link when their cosine is ``least_cosine``
    or more, as far as the ``probes`` nearest lists of each vector hold them;
    with None no link is missed. Null and zero vectors, those with null or non-finite parts, and
    rows without label or ``vec_id`` link with nothing. ``kept`` is true for the smallest id of each component. Rows that
    repeat a ``vec_id`` are vectors of their own when links are counted. Other
    columns of ``vectors`` are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = rows.where("vec_id is not null and label is not null").where(sound)
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect()
    if not widths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    classes = reduce(DataFrame.union, [_linked(usable.where(F.size("embedding") == w["width"]), w["width"], w["count"], least_cosine, probes) for w in widths])
    # a vector without id has no part in the count of copies either
    known = rows.withColumn("label", F.when(F.col("vec_id").isNotNull(), F.col("label")))
    return known.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_vectors(documents(spark, folder, "embeddings"))
