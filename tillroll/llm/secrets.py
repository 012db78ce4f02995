"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean condition on trigrams
that every match must contain. Documents holding them are looked up in an
inverted index of those trigrams, and only they are searched with the
expression. A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import documents, utf8


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates of ``kind``; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # runs of 16 and more are whole runs as well, since matches are greedy
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def mandatory_trigrams(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams: every match holds all of at least one list.

    An empty result means that the pattern guarantees none.
    """
    def joined(options: list[list[str]], more: list[list[str]]) -> list[list[str]]:
        return [a + b for a in options for b in more]

    def walk(items) -> list[list[str]]:
        # each option is a list of literal runs; "" parts runs that need not touch
        options = [[""]]
        for kind, value in items:
            if kind is op.LITERAL:
                options = [o[:-1] + [o[-1] + chr(value).lower()] for o in options]
            elif kind is op.SUBPATTERN or kind is op.BRANCH:
                inner = [x for branch in value[1] for x in walk(branch)] if kind is op.BRANCH else walk(value[-1])
                options = [o[:-1] + [o[-1] + i[0]] + i[1:] for o in options for i in inner]
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                inner = [[""]] + walk(value[2])
                options = [o[:-1] + [o[-1] + i[0]] + i[1:] for o in options for i in inner]
            elif kind is op.MAX_REPEAT and value[0] > 0:
                options = joined([o + [""] for o in options], [i + [""] for i in walk(value[2])])
            else:
                options = [o + [""] for o in options]
        return options

    found = [sorted({run[i:i + 3] for run in option for i in range(len(run) - 2)}) for option in walk(regex.parse(pattern))]
    return [] if not all(found) else sorted(map(list, {tuple(x) for x in found}))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index, for the trigrams that rules ask for: ``trigram, doc_id``."""
    lower = F.lower(utf8("text"))
    held = F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, kinds``: documents whose trigrams satisfy a rule's condition."""
    wanted = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    trigrams = sorted({t for options in wanted.values() for o in options for t in o})
    held = trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def matches(options: list[list[str]]) -> Column:
        every = [reduce(Column.__and__, [F.array_contains("held", t) for t in option]) for option in options]
        return reduce(Column.__or__, every)

    kinds = F.array_compact(F.array(*[F.when(matches(o), F.lit(k)) for k, o in wanted.items() if o]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per secret: ``doc_id, kind, start, end``, in code points, end exclusive.

    Matches of a rule are the leftmost ones that do not overlap. A null text
    holds none. Rows that repeat a ``doc_id`` with another text add their spans,
    and copies of a row count once; rows without ``doc_id`` are left out, as
    nothing could refer to them. Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    indexed = {r.kind for r in rules if mandatory_trigrams(r.pattern)}
    looked_up = docs.join(candidates(docs, rules), "doc_id", "left")

    def found(rule: Rule) -> Column:
        text, pattern = utf8("text"), F.lit(rule.pattern)
        # gap i lies before match i; the last gap has no match behind it
        matches = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                               F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
        spans = F.transform(matches, lambda m, i: F.struct(
            F.lit(rule.kind).alias("kind"), i.alias("place"), F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("length"),
            (F.length(m["secret"]) >= rule.least).alias("long_enough")))
        applies = F.regexp_like(text, pattern)
        if rule.kind in indexed:
            applies = F.array_contains("kinds", rule.kind) & applies
        return F.when(applies, spans)

    row = F.xxhash64("doc_id", "text")
    spans = looked_up.select("doc_id", row.alias("row"), F.explode(F.flatten(F.array_compact(F.array(*map(found, rules))))).alias("m")).select("doc_id", "row", "m.*").distinct()
    behind = Window.partitionBy("doc_id", "row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(behind)
    return (spans.withColumn("end", end).where("long_enough")
            .select("doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind, and where they all are."""
    docs = documents(spark, folder)
    ranks = {r.kind: i for i, r in enumerate(RULES)}
    base = ("assign", "access", "hex")
    rank = F.coalesce(*[F.when(F.col("kind") == k, F.lit(i)) for k, i in ranks.items()])
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    per_doc = find_secrets(docs).groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in base], F.sort_array(F.collect_list(span)).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["span"]), ",")
    spans = F.coalesce("found", F.array().cast("array<struct<start:bigint,rank:int,span:string>>"))
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(joined(F.filter(spans, lambda s: s["rank"] < len(base))), 256).alias("base_sha256"), joined(spans).alias("spans"))
