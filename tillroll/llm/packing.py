"""Packing documents into training sequences by repeated length patterns.

Which lengths share a sequence is decided on the histogram of piece lengths,
which has at most one entry per possible length however many documents there
are. All patterns of a few length classes that fill a sequence are enumerated;
non-negative least squares finds how often to repeat each so that together they
use up the histogram. Repeats are rounded down and built from pieces that fill a
sequence exactly; the pieces left over go to the fullest sequence with room for
them. Pieces then look up their place by their number among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import documents, number_within, save
from tillroll.llm.tokens import word_tokens
from tillroll.session import new_run_id

CAPACITY = 4096
END_OF_DOCUMENT = 1
# length classes for the patterns, and pieces in a pattern at most
CLASSES = 64
PARTS = 4
# pieces of up to so many classes stay out of the patterns and fill the gaps that those leave
FILLERS = 8
# share of the fitted repeats that is built; the rest stays for exact fits
PATTERN_SHARE = 0.9


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` of every document.

    A document is its token ids and an end mark; one that is longer than
    ``capacity`` is cut into pieces of that length, the last one shorter.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    job = new_run_id()

    def scan(batches):
        words = word_tokens(tokenizer, job)
        for batch in batches:
            rows, kept = [], []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.ids(batch.column("text"))):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def patterns(classes: int, parts: int) -> np.ndarray:
    """All ways to fill ``classes`` units with up to ``parts`` classes, as counts by class."""
    def fill(room: int, largest: int, left: int):
        if room == 0:
            yield ()
        elif left:
            for size in range(min(room, largest), FILLERS, -1):
                if size * left < room:
                    break
                yield from ((size, *rest) for rest in fill(room - size, size, left - 1))

    found = list(fill(classes, classes, parts))
    table = np.zeros((classes + 1, len(found)))
    for column, sizes in enumerate(found):
        for size in sizes:
            table[size, column] += 1
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 minimising |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[columns] = trial
                break
            low = trial <= 0
            old = x[columns]
            step = (old[low] / np.maximum(old[low] - trial[low], 1e-300)).min()
            x[columns] = np.maximum(old + step * (trial - old), 0)
            active[columns[(x[columns] <= 1e-12) & low]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: sequences to build, each so many times, covering ``histogram`` exactly."""
    left = defaultdict(int, histogram)
    unit = -(-capacity // CLASSES)
    classes = -(-capacity // unit)
    of_class = defaultdict(list)
    for length in sorted(left):
        of_class[-(-length // unit)].append(length)
    table = patterns(classes, PARTS)
    wanted = np.array([sum(left[n] for n in of_class[c]) if c > FILLERS else 0 for c in range(classes + 1)], float)
    repeats = np.floor(PATTERN_SHARE * non_negative_least_squares(table, wanted)).astype(int)

    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)

    def put(times: int, lengths: list[int]) -> None:
        by_room[capacity - sum(lengths)].append((times, lengths))

    have = np.zeros(capacity + 1, np.int64)
    have[list(left)] = list(left.values())

    for column in np.argsort(-repeats):
        times = int(repeats[column])
        slots = [c for c in range(classes, 0, -1) for _ in range(int(table[c, column]))]
        while times > 0:
            taken, room = Counter(), capacity
            for c in slots[:-1]:
                longest = next((n for n in reversed(of_class[c]) if have[n] > taken[n]), 0)
                taken[longest] += 1
                room -= longest
            # the last slot takes the piece that fills the room exactly
            taken[room] += 1
            run = min(times, *(int(have[n]) // k for n, k in taken.items()))
            if not run:
                # no such piece is left, or a class is used up: the others pack better below
                break
            for n, k in taken.items():
                have[n] -= run * k
            put(run, list(taken.elements()))
            times -= run
    left = {n: int(have[n]) for n in left}

    # the rest, longest first, each into the fullest sequence that can take it
    rooms = np.zeros(capacity + 1, bool)
    rooms[[room for room, runs in by_room.items() if runs]] = True
    for length in sorted(left, reverse=True):
        while left[length]:
            fits = np.flatnonzero(rooms[length:])
            times, lengths = by_room[length + int(fits[0])].pop() if len(fits) else (left[length], [])
            if len(fits):
                room = length + int(fits[0])
                if times > left[length]:
                    by_room[room].append((times - left[length], lengths))
                rooms[room] = bool(by_room[room])
                copies = 1
            else:
                # new sequences take as many of this length as fit
                copies = max(1, min(capacity // length, left[length]))
                times = left[length] // copies
            run = min(times, left[length] // copies)
            left[length] -= run * copies
            put(run, lengths + [length] * copies)
            rooms[capacity - sum(lengths) - length * copies] = True
    return [run for runs in by_room.values() for run in runs]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to saved ``pieces``, which have a ``length`` up to ``capacity``."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    first = dict(zip(sorted(histogram), np.cumsum([0, *(histogram[n] for n in sorted(histogram))]).tolist()))
    given = defaultdict(int)
    starts, sequences, offsets, sequence = [], [], [], 0
    for times, lengths in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            starts.append(first[length] + given[length])
            given[length] += times
            sequences.append(sequence)
            offsets.append(offset)
            offset += length
        sequence += times
    order = np.argsort(starts)
    # one entry per run of equal sequences and length: bounded by the capacity, not by the data
    plan = pieces.sparkSession.sparkContext.broadcast(
        (first, *(np.array(x, np.int64)[order] for x in (starts, sequences, offsets))))
    numbered = number_within(pieces, "length", [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns], "_number")
    names = pieces.columns

    def place(batches):
        first, starts, sequences, offsets = plan.value
        for batch in batches:
            base = np.array([first[n] for n in batch.column("length").to_pylist()], np.int64)
            number = base + batch.column("_number").to_numpy()
            run = np.searchsorted(starts, number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequences[run] + number - starts[run]), pa.array(offsets[run])],
                [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*names, "_number").mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens, one row per piece.

    ``tokenizer`` is a tokenizer file; by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names. A null text is an empty document: its end
    mark alone. Repeated rows are packed once each, also without ``doc_id``.
    An empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(save(token_pieces(docs, file, capacity)), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder))
