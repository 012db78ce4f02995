"""Conversations as training texts, with the parts a model is trained on marked.

A formatted conversation is a run of blocks, one for each stretch of turns by
the same role::

    <|turn|>user<|text|>first message<|next|>second message<|end|>

Inside roles and texts the marks are escaped reversibly, so no message can
forge one and the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double every backslash and part ``<|`` by one, so no mark can occur."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted``.

    ``segments`` are the consecutive pieces of ``formatted`` as
    ``(text, trained)``; the trained ones are the loss mask and hold the
    assistant's messages alone. Turns go by ``turn`` (null first), ties by role
    and text; repeated rows are turns of their own. A null text or role is
    empty. Rows without ``conv_id`` form one conversation. Other columns of
    ``turns`` are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1), F.get("turns", i + 1)
        opens = ~before["role"].eqNullSafe(turn["role"])
        closes = ~after["role"].eqNullSafe(turn["role"])
        head = F.when(opens, F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("trained")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == TRAINED_ROLE).alias("trained")),
            F.struct(F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("trained")))

    merged = ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return merged.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, in order."""
    def block(value: Column) -> Column:
        role = F.substring_index(value, TEXT, 1)
        body = F.substring_index(F.substring_index(value, END, 1), TEXT, -1)
        return F.transform(F.split(body, r"\Q" + NEXT + r"\E", -1),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"\Q" + TURN + r"\E", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the format."""
    turns = read_turns(F.col("formatted"))
    loss = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: s["text"]), ""))
    return (formatted.select("conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
