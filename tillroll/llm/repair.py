"""The cheapest repair of damaged conversations, worked out once per shared ending.

A sound conversation is empty, or an optional system turn and then pairs of
user and assistant turns. What can be done about a turn depends only on its
role and its fault, so a conversation is spelled as one letter per turn. Its
endings are the nodes of an automaton that all conversations share: sorted by
their spelling from the last turn back, those with a common ending stand side
by side, and the cost from each ending on is worked out once for every state
of the grammar.

Edits, by their letter: ``K`` keeps a turn, ``R`` gives it the role that is due
(1), ``D`` deletes it (2) and ``I`` inserts an empty turn of the role that is
due (5). A truncated turn that stays costs 5 more; blank and repeated turns
must go.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import save

WHITE_SPACE = " \t\n\v\f\r"
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# grammar states: nothing yet, or the last turn was of the system, the user or the assistant
START, SYSTEM, USER, ASSISTANT = range(4)
# the state after the user or assistant turn that is due in each state
_DUE = (USER, USER, ASSISTANT, USER)
_INITIAL = {USER: "u", ASSISTANT: "a"}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
# cost and first edit in each state when no turns are left
_END = ((0, ""), (2 * INSERT, "I"), (INSERT, "I"), (0, ""))


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, spelling``.

    Turns go by ``turn`` (null first), ties by role and text. A null role or
    text is one space. Each turn counts for its first fault: blank, a repeat of
    an earlier turn's role and text, or cut short (no ``.!?`` at its end).
    ``gaps`` are the missing turn numbers and ``illegal`` the neighbours whose
    roles can't follow one another. ``spelling`` has a letter per turn, the
    last turn first. Rows without ``conv_id`` form one conversation, and an
    empty table gives no rows. Other columns of ``turns`` are ignored.
    """
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = _ordered(turns).select(
        "conv_id", "turn", "role", "print", (ended == "").alias("empty"), F.substring(ended, -1, 1).isin(".", "!", "?").alias("closed"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "print")
    initial = F.substring("role", 1, 1)
    # all three windows use the one partitioning by conversation
    rows = (rows.repartition("conv_id")
            .withColumn("again", F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy("turn")) > 1)
            .withColumns({"place": F.row_number().over(order), "pair": F.concat(F.lag(initial).over(order), initial)}))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = (rows.withColumn("fault", F.when(F.col("empty"), "blank").when(F.col("again"), "duplicate").when(~F.col("closed"), "truncated"))
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter))
                        .otherwise(letter)))
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "letter")), asc=False)["letter"], "").alias("spelling"))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with a digest of the text by which ties are ordered."""
    filled = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.withColumn("print", F.unhex(F.sha2("text", 256)))


def before_turn(letter: str, rest: tuple) -> tuple:
    """Cost and first edit in each grammar state for a turn and the ``rest`` behind it, ties by the edit's letter."""
    kept = TRUNCATED if letter.isupper() else 0
    role = letter.lower()
    best = []
    for state in (START, SYSTEM, USER, ASSISTANT):
        options = [(DELETE + rest[state][0], "D")]
        if role != "x":
            options.append((RENAME + kept + rest[_DUE[state]][0], "R"))
            if role == _INITIAL[_DUE[state]]:
                options.append((kept + rest[_DUE[state]][0], "K"))
            elif role == "s" and state == START:
                options.append((kept + rest[SYSTEM][0], "K"))
        best.append(min(options))
    # two inserted turns in a row only pay at the very start
    user, assistant = (min(best[a], (INSERT + best[b][0], "I")) for a, b in ((USER, ASSISTANT), (ASSISTANT, USER)))
    return *(min(best[state], (INSERT + user[0], "I")) for state in (START, SYSTEM)), user, assistant


def _audit(spelling: str, nodes: list[tuple]) -> str:
    """The edits of the conversation whose endings are ``nodes``, shortest first."""
    edits, state, left = [], START, len(spelling)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit != "I":
            left -= 1
        if edit == "K" and spelling[left] in "sS":
            state = SYSTEM
        elif edit != "D":
            state = _DUE[state]
    return "".join(edits)


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``conv_id, cost, audit``: the cheapest edits of every conversation, in order, the least in ASCII among equals.

    ``faults`` must be a saved table with ``conv_id`` and ``spelling``. Equal
    conversations are dealt over tasks by their id, so no group is too large.
    """
    def scan(batches):
        known, nodes, audit = "", [_END], ""
        for batch in batches:
            costs, audits = [], []
            for spelling in batch.column("spelling").to_pylist():
                if spelling != known or len(nodes) == 1:
                    shared = len(os.path.commonprefix([known, spelling]))
                    del nodes[shared + 1:]
                    for letter in spelling[shared:]:
                        nodes.append(before_turn(letter, nodes[-1]))
                    known, audit = spelling, _audit(spelling, nodes)
                costs.append(nodes[-1][START][0])
                audits.append(audit)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                             ["conv_id", "cost", "audit"])

    return (faults.select(F.col("conv_id").cast("long"), "spelling").repartitionByRange("spelling", "conv_id").sortWithinPartitions("spelling")
            .mapInArrow(scan, "conv_id long, cost long, audit string"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the edits of their conversations: ``conv_id, role, text``.

    The rows of a conversation stand together and in order. They stream
    through, so a long conversation needs no more memory than its edits.
    """
    header = edits.select(F.col("conv_id"), F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.lit(None).cast("binary").alias("print"), F.col("audit").alias("text"))
    rows = _ordered(turns).select(F.col("conv_id").cast("long"), F.lit(1).alias("part"), "turn", "role", "print", "text")
    together = header.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "print")

    def scan(batches):
        audit, at, state = "", 0, START
        for batch in batches:
            found = []
            for conv_id, part, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "role", "text"))):
                if part == 0:
                    audit, at, state = text, 0, START
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K" and role.startswith("s"):
                        state = SYSTEM
                    elif edit != "D":
                        state = _DUE[state]
                    if edit != "D":
                        found.append((conv_id, _ROLE[state] if edit == "R" else role, text))
                while audit[at:at + 1] == "I":
                    at, state = at + 1, _DUE[state]
                    found.append((conv_id, _ROLE[state], ""))
            ids, roles, texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                                             ["conv_id", "role", "text"])

    return together.select("conv_id", "part", "role", "text").mapInArrow(scan, "conv_id long, role string, text string")


def turn_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the ``role:text`` lines of conversations whose turns stand together."""
    def scan(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_rows(done)
        if digest is not None:
            yield _digest_rows([(current, digest.hexdigest())])

    return repaired.mapInArrow(scan, "conv_id long, repaired_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every id in ``conversations``.

    A conversation without turns has no faults, costs nothing and stays empty.
    """
    faults = save(conversation_faults(turns))
    edits = save(cheapest_edits(faults))
    digests = turn_digests(repaired_turns(turns, edits))
    report = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    for part in (faults.drop("spelling"), edits, digests):
        report = report.join(part, F.col("_id").eqNullSafe(part["conv_id"]), "left").drop("conv_id")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(F.col("_id").alias("conv_id"), *zero, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
