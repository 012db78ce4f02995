"""Mixing documents so that each domain supplies a target share of the tokens.

Which domain a document belongs to is a matter of degree: a table of counts
from labelled documents turns the letter groups of a text into a posterior over
the domains. Every document then gets a rate, the number of times it should
appear, such that the expected tokens of each domain meet its target. Rates are
never below one, so no document is lost, and otherwise as close to one as the
targets allow. They are fitted by least squares with projected gradient steps; each is one
aggregation over all documents and moves only one number per domain.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import documents, save, utf8

# target shares of the tokens by language
TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
# letter groups whose frequency tells European languages apart
LETTERS = ("th", "wh", "ch", "ei", "ou", "que", "é", "è", "ü", "ä", "ó", "ñ")
LEVELS = 12
# weight of staying near a rate of one, which makes the fit unique
EVEN = 1e-6
STEPS = 200
# the shares are met when none is further from its target
CLOSE = 1e-5


def token_count(text: str = "text") -> Column:
    """Tokens of a text, taken as its runs of non-blanks."""
    return F.regexp_count(utf8(text), F.lit(r"\S+")).cast("long")


def letter_levels(text: str = "text") -> Column:
    """For each letter group, its share of the text on a logarithmic scale from 0 to LEVELS - 1."""
    value = utf8(text)
    size = F.greatest(F.length(value), F.lit(1))

    def level(group: str) -> Column:
        share = (size - F.greatest(F.length(F.replace(value, F.lit(group), F.lit(""))), F.lit(0))) / size
        return F.when(F.length(value) == 0, 0).otherwise(
            F.least(F.ceil(F.log2(F.lit(1.0) + share * 4096)), F.lit(LEVELS - 1)).cast("int"))

    return F.array(*[level(g) for g in LETTERS])


def posterior_table(levels: DataFrame, domains: list[str]) -> tuple[list[float], list[list[float]]]:
    """Log prior and log likelihood of every (letter group, level), by domain, from labelled rows."""
    labelled = levels.where(F.col("domain").isin(domains))
    counts = labelled.select("domain", F.posexplode("levels").alias("group", "level")).groupBy("domain", "group", "level").count()
    found = {(r["domain"], r["group"], r["level"]): r["count"] for r in counts.collect()}
    totals = {d: sum(n for (of, group, _), n in found.items() if of == d and group == 0) for d in domains}
    prior = [math.log((totals[d] + 1) / (sum(totals.values()) + len(domains))) for d in domains]
    return prior, [[math.log((found.get((d, g, v), 0) + 0.5) / (totals[d] + 0.5 * LEVELS))
                    for g in range(len(LETTERS)) for v in range(LEVELS)] for d in domains]


def posteriors(levels: Column, table: tuple[list[float], list[list[float]]]) -> Column:
    """Array of the probability of each domain."""
    scores = F.array(*[reduce(Column.__add__, [F.get(F.lit(likelihood), levels[g] + g * LEVELS) for g in range(len(LETTERS))], F.lit(prior))
                       for prior, likelihood in zip(*table)])
    return F.transform(scores, lambda s: F.lit(1.0) / F.aggregate(scores, F.lit(0.0), lambda total, other: total + F.exp(F.least(other - s, F.lit(600.0)))))


def _times(posterior: Column, weights: list[float]) -> Column:
    """Sum of products. As one array, other weights don't make Spark compile the same query anew."""
    products = F.zip_with(posterior, F.array(*[F.lit(float(w)) for w in weights]), lambda p, w: p * w)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def fit_rates(mass: DataFrame, targets: list[float], steps: int = STEPS) -> list[float]:
    """One pull per domain, from which ``rate`` follows. ``mass`` has ``tokens`` and ``posterior``.

    Least squares by projected gradient: what counts is the squared distance of
    the domains' shares from their targets. Each step moves all rates down its
    slope, from one on, and measures the next slope with those below one held
    at one. As a rate's slope depends on the posterior alone, the moves of all
    steps add up to one pull per domain. The total is free: it grows until the shares are
    met. Targets that no repetition can reach are approached. A domain without
    any tokens is left out.
    """
    n = len(targets)
    posterior = F.col("posterior")
    pairs = [(k, m) for k in range(n) for m in range(k, n)]
    sums = [float(s or 0) for s in mass.agg(*[F.sum(F.col("tokens") * posterior[k]) for k in range(n)],
                                            *[F.sum(F.col("tokens") * posterior[k] * posterior[m]) for k, m in pairs]).first()]
    have, whole = np.array(sums[:n]), sum(sums[:n])
    aimed = (have > 1e-6 * whole) & (np.array(targets) > 0)
    if not aimed.any():
        return [0.0] * n
    shares = np.where(aimed, targets, 0) / np.sum(targets, where=aimed)
    # a document's tokens by domain, less what the shares give each domain of them
    excess = np.diag(aimed.astype(float)) - np.outer(shares, aimed)
    products = np.zeros((n, n))
    for (k, m), value in zip(pairs, sums[n:]):
        products[k, m] = products[m, k] = value / whole
    # distances are measured so that a step of one is never too long
    scale = np.linalg.inv(excess @ products @ excess.T + EVEN * np.eye(n))

    def slope(moves: np.ndarray) -> np.ndarray:
        more = rate(posterior, list(moves @ excess)) - 1
        row = mass.agg(*[F.sum(F.col("tokens") * more * posterior[k]) for k in range(n)]).first()
        return excess @ (have + np.array(row, float)) / whole + EVEN * moves

    moves = ahead = np.zeros(n)
    momentum = 1.0
    for _ in range(steps):
        down = slope(ahead)
        if np.abs(down).max() < CLOSE:
            break
        after = ahead - scale @ down
        # momentum is given up where it leads uphill
        before = 1.0 if down @ (after - moves) > 0 else momentum
        momentum = (1 + math.sqrt(1 + 4 * before * before)) / 2
        ahead, moves = after + (before - 1) / momentum * (after - moves), after
    return [float(w) for w in ahead @ excess]


def rate(posterior: Column, pulls: list[float]) -> Column:
    """How often a document should appear: once at least."""
    return F.greatest(F.lit(1.0), _times(posterior, pulls) + 1) if pulls else F.lit(1.0)


def copies(rate: Column, key: str = "doc_id") -> Column:
    """Whole appearances: the rate rounded up or down by a draw fixed by the key."""
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _fit(docs: DataFrame, targets: dict[str, float], domain: str) -> tuple[DataFrame, tuple, list[float]]:
    levels = save(docs.select("doc_id", F.col(domain).alias("domain"), token_count().alias("tokens"), letter_levels().alias("levels")))
    table = posterior_table(levels, list(targets))
    mass = save(levels.select("doc_id", "tokens", posteriors(F.col("levels"), table).alias("posterior")))
    shares = [t / sum(targets.values()) for t in targets.values()]
    return mass, table, fit_rates(mass, shares)


def mixing_rates(docs: DataFrame, targets: dict[str, float] = TARGETS, domain: str = "lang") -> DataFrame:
    """One row per document: ``doc_id, tokens, posterior, rate, copies``.

    ``posterior`` maps each domain of ``targets`` to its probability. Labels are
    the values of column ``domain``; rows with another or none are placed by
    their text. A null text is empty and has no tokens. Repeated rows get equal
    rates. An empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    mass, _, pulls = _fit(docs, targets, domain)
    fitted = rate(F.col("posterior"), pulls)
    names = F.array(*[F.lit(d) for d in targets])
    return mass.withColumn("rate", fitted).select(
        "doc_id", "tokens", F.map_from_arrays(names, "posterior").alias("posterior"), "rate", copies(F.col("rate")).alias("copies"))


def mix(docs: DataFrame, targets: dict[str, float] = TARGETS, domain: str = "lang") -> DataFrame:
    """``docs`` with every row as often as its rate says, columns unchanged."""
    _, table, pulls = _fit(docs, targets, domain)
    times = copies(rate(F.col("_posterior"), pulls))
    return (docs.withColumn("_levels", letter_levels()).withColumn("_posterior", posteriors(F.col("_levels"), table))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of all documents for the default language shares."""
    return mixing_rates(documents(spark, folder))
