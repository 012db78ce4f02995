"""Passages that repeat across documents, found by ordering their suffixes.

Two suffixes share a passage when their first LENGTH bytes agree. Sorting all
suffixes of a corpus would show every such interval, but most suffixes occur
once. So a suffix is first named by the smallest hash among the short grams of
its first LENGTH bytes: equal passages get equal names, neighbouring suffixes
mostly share one, and only names found in several documents go on. Suffixes of
one name arrive in shards by document number. The interleaving of a shard with
the suffixes kept so far is refined block by block until each interval has one
common prefix of LENGTH bytes; the first of an interval stays, the rest repeat it.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shingles import in_portions, mix, text_slices
from tillroll.llm.tables import documents, save

LENGTH = 50
GRAM = 16
# a long text is named in pieces of so many suffixes
PIECE = 1 << 20
# rows passed on at once
ROWS = 1 << 15
# contexts are compared in shards of so many bytes
CONTEXT_BYTES = 1 << 20
# contexts of a name that one task takes; a more frequent name is dealt over PARTS tasks
FREQUENT = 1 << 18
PARTS = 64
BLOCKS = -(-LENGTH // 8)


def _words(data: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """The 8 bytes from each place on as one number; ``data`` needs 8 spare bytes."""
    view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return view if at is None else view[at]


def suffix_names(data: np.ndarray) -> np.ndarray:
    """For every suffix of at least LENGTH bytes, the smallest gram hash in its first LENGTH."""
    words = _words(data)
    grams = mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:])
    width, reach = LENGTH - GRAM + 1, 1
    while reach * 2 <= width:
        grams = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    return np.minimum(grams[:len(grams) - (width - reach)], grams[width - reach:])


def suffix_runs(data: np.ndarray):
    """Yield ``names, starts, ends`` of runs of neighbouring suffixes with one name, PIECE suffixes at a time."""
    for low in range(0, len(data) - LENGTH + 1, PIECE):
        names = suffix_names(data[low:low + PIECE + LENGTH - 1])
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        yield names[starts].view(np.int64), starts + low, np.append(starts[1:], len(names)) + low


def _in_lots(parts, fields: dict[str, pa.DataType]):
    """Join small parts, tuples of one array or list per field, to record batches of about ROWS rows."""
    found, rows = [], 0
    for part in chain(parts, [None]):
        if part is not None:
            found.append(part)
            rows += len(part[0])
        if rows >= ROWS or part is None and rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if isinstance(x[0], np.ndarray) else list(chain(*x)), kind) for x, kind in zip(zip(*found), fields.values())], list(fields))
            found, rows = [], 0


def named_runs(docs: DataFrame) -> DataFrame:
    """``name, doc, start``: where runs of neighbouring suffixes with one name begin."""
    def scan(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, bounds, data in text_slices(batch.column("text")):
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    for names, starts, _ in suffix_runs(data[a:b]):
                        yield names, np.full(len(names), ids[first + row]), starts

    fields = {"name": pa.int64(), "doc": pa.int64(), "start": pa.int32()}
    return docs.mapInArrow(lambda batches: _in_lots(scan(batches), fields), "name long, doc long, start int")


def repeated(blocks: np.ndarray, names: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes repeat one of a smaller document, and which are the first of their interval.

    Intervals start as equal names and are split by one block of bytes after
    another; a suffix alone in its interval needs no further look.
    """
    open_, interval = np.arange(len(of)), np.unique(names, return_inverse=True)[1]
    repeats, firsts = np.zeros(len(of), bool), np.ones(len(of), bool)
    for block in range(BLOCKS):
        values = blocks[open_, block]
        order = np.lexsort((values, interval))
        changed = (np.diff(interval[order]) != 0) | (values[order][1:] != values[order][:-1])
        interval[order] = np.append(0, np.cumsum(changed))
        shared = np.bincount(interval)[interval] > 1
        open_, interval = open_[shared], interval[shared]
        if not len(open_):
            return repeats, firsts
    order = np.lexsort((of[open_], interval))
    begins = np.append(True, np.diff(interval[order]) != 0)
    smallest = of[open_][order][np.flatnonzero(begins)][np.cumsum(begins) - 1]
    repeats[open_[order]] = of[open_][order] > smallest
    firsts[open_[order]] = begins
    return repeats, firsts


def repeated_parts(contexts: DataFrame) -> DataFrame:
    """``doc, tag, start, end`` of bytes covered by repeats, from contexts sorted by name, part and doc.

    Contexts with a negative ``start`` only show what smaller documents hold.
    """
    def scan(batches):
        kept = (np.zeros((0, BLOCKS), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        held = np.zeros((1, 2), np.int64)
        for batch in in_portions(batches, "bytes", CONTEXT_BYTES):
            texts = batch.column("bytes").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.append(np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], np.zeros(16, np.uint8))
            offsets = offsets - offsets[0]
            sizes = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(sizes)), sizes)
            shift = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = offsets[row] + shift
            blocks = np.stack([_words(data, at + min(8 * b, LENGTH - 8)) for b in range(BLOCKS)], axis=1)
            # parts of one name are apart: each has its own smallest documents
            keys = np.stack([batch.column("name").to_numpy(), batch.column("part").to_numpy()], axis=1)
            numbers = np.cumsum((np.concatenate([held, keys[:-1]]) != keys).any(axis=1))
            names, of = numbers[row], batch.column("doc").to_numpy()[row]
            old = len(kept[1])
            merged = [np.concatenate(x) for x in zip(kept, (blocks, names, of))]
            repeats, firsts = repeated(*merged)
            # later shards can only meet the last name again, and only its first suffixes count
            last = firsts & (merged[1] == numbers[-1])
            kept = merged[0][last], np.zeros(int(last.sum()), np.int64), merged[2][last]
            held = keys[-1:]
            start = batch.column("start").to_numpy()
            hit = np.flatnonzero(repeats[old:] & (start[row] >= 0))
            if len(hit):
                begins = np.append(True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0))
                ends = np.append(begins[1:], True)
                place = start[row] + shift
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of[hit[begins]]), batch.column("tag").take(pa.array(row[hit[begins]])), pa.array(place[hit[begins]], pa.int32()),
                     pa.array(place[hit[ends]] + LENGTH, pa.int32())], ["doc", "tag", "start", "end"])

    return contexts.mapInArrow(scan, "doc long, tag long, start int, end int")


def _contexts(texts: DataFrame) -> DataFrame:
    """The bytes behind the runs of suffixes that begin at ``starts``, cut from the whole texts."""
    def scan(batches):
        for batch in in_portions(batches, "text"):
            wanted = batch.column("starts")
            for row, (doc, tag) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("tag").to_pylist())):
                text = batch.column("text")[row].as_py().encode()
                begins = wanted[row].values.to_numpy()
                for names, starts, ends in suffix_runs(np.frombuffer(text, np.uint8)):
                    # a text that shares its doc_id may be asked for places where none of its runs begins
                    chosen = np.isin(starts, begins, kind="table")
                    yield from _cut(text, doc, tag, names[chosen], starts[chosen], ends[chosen])

    def _cut(text, doc, tag, names, starts, ends):
        for low in range(0, len(names), ROWS):
            some = slice(low, low + ROWS)
            parts = [text[a:b] for a, b in zip(starts[some].tolist(), (ends[some] + LENGTH - 1).tolist())]
            yield names[some], np.full(len(parts), doc), np.full(len(parts), tag), starts[some], parts

    fields = {"name": pa.int64(), "doc": pa.int64(), "tag": pa.int64(), "start": pa.int32(), "bytes": pa.binary()}
    return texts.mapInArrow(lambda batches: _in_lots(scan(batches), fields), "name long, doc long, tag long, start int, bytes binary")


def deal_frequent(contexts: DataFrame, frequent: DataFrame) -> DataFrame:
    """``contexts`` with a ``part``, so that a name of ``frequent`` is worked on by PARTS tasks.

    Every part also gets each different context of the name once, with its
    smallest document, so it sees all strings that smaller documents hold.
    Equal contexts fold together before they are shuffled.
    """
    of_frequent = save(contexts.join(frequent, "name", "left_semi"))
    shown = of_frequent.groupBy("name", "bytes").agg(F.min("doc").alias("doc"))
    columns = ["name", "part", "doc", "tag", "start", "bytes"]
    return (contexts.join(frequent, "name", "left_anti").withColumn("part", F.lit(0)).select(*columns)
            .unionByName(of_frequent.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(PARTS)).cast("int")).select(*columns))
            .unionByName(shown.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))), "tag": F.lit(0).cast("long"), "start": F.lit(-1)})
                         .select(*columns)))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the bytes not covered by any LENGTH-byte string that also
    starts in a document with a smaller ``doc_id``. Strings are judged on the
    texts as given, matches never cross documents, and repeats within one
    document stay. A null text is empty. Rows that share a ``doc_id``, with equal
    texts or not, are never cut for each other; a row without ``doc_id`` has no
    place in the order and is left whole. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.where("doc_id is not null")
    of_name = Window.partitionBy("name")
    shared = (named_runs(named).withColumns({"low": F.min("doc").over(of_name), "high": F.max("doc").over(of_name), "times": F.count("*").over(of_name)})
              .where("low < high"))
    runs = save(shared.groupBy(F.col("doc").alias("doc_id")).agg(
        F.collect_list("start").alias("starts"), F.collect_set(F.when(F.col("times") > FREQUENT, F.col("name"))).alias("frequent")))
    # only texts that share a doc_id need a tag to tell them apart
    reused = named.groupBy("doc_id").agg((F.count("*") > 1).alias("reused"))
    tag = F.when(F.col("reused"), F.xxhash64("text")).otherwise(F.lit(0))
    contexts = _contexts(named.join(runs.join(reused, "doc_id").select("doc_id", "starts", "reused"), "doc_id").select("doc_id", tag.alias("tag"), "text", "starts"))
    frequent = save(runs.select(F.explode("frequent").alias("name")).distinct())
    dealt = contexts.withColumn("part", F.lit(0)) if frequent.isEmpty() else deal_frequent(contexts, frequent)
    sorted_ = dealt.repartition("name", "part").sortWithinPartitions("name", "part", "doc")
    spans = save(repeated_parts(sorted_).groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("tag", "start", "end")).alias("spans")))

    def cut(batches):
        for batch in in_portions(batches, "text"):
            rows = []
            for text, tag, spans in zip(*(batch.column(c) for c in ("text", "tag", "spans"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    tags, starts, ends = (spans.values.field(c).to_numpy() for c in ("tag", "start", "end"))
                    own = (tags == 0) | (tags == tag.as_py())
                    np.add.at(depth, starts[own], 1)
                    np.add.at(depth, ends[own], -1)
                gone = np.cumsum(depth[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
            sizes, removed, runs_, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs_, pa.int64()),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", F.xxhash64("text").alias("tag"), "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is cut from every document, and a digest of what is left."""
    return cut_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
