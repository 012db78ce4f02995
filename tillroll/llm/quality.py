"""A quality classifier learned from trusted good texts and unlabelled ones.

Nobody labels junk exhaustively, so the classifier treats texts marked good as
positives and all other text as unlabelled: a mixture of good and bad whose
share of good, the class prior, is estimated from the labels. Training
minimises the non-negative unbiased risk of that setting. Inputs are measures
of the whole text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shingles import text_slices, word_hashes
from tillroll.llm.tables import documents, save

THRESHOLD = 0.3
# rows of each kind that training sees at most
SAMPLE = 30_000
HIDDEN = 16
STEPS = 600

# byte classes whose shares describe a text: lower and upper case, digits, other
# characters of several bytes, white space, sentence marks, and symbols by kind
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b" \t\r\v\f", b"\n",
            b".,;:'\"-", b"!?", b"|", b"#$%&*", b"()[]{}<>/\\=+_^~`@"]
FEATURES = len(_CLASSES) + 5


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES measures per text; null and empty texts are all zero."""
    kind = np.full(256, len(_CLASSES), np.uint8)
    for number, members in enumerate(_CLASSES):
        kind[list(members)] = number
    found = []
    for _, bounds, data in text_slices(column):
        sizes = np.diff(bounds)
        rows = np.zeros((len(sizes), FEATURES))
        full = sizes > 0
        if full.any():
            kinds, starts, lengths = kind[data], bounds[:-1][full], sizes[full]
            for number in range(len(_CLASSES)):
                # cubic roots spread out the small shares
                rows[full, number] = np.cbrt(np.add.reduceat((kinds == number).astype(np.int64), starts) / lengths)
            words, at, _ = word_hashes(bounds, data)
            again = np.zeros(len(words) + 1, np.int64)
            again[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) else 0
            for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                if b > a:
                    distinct = len(np.unique(words[a:b]))
                    rows[row, -5:] = (np.log1p(b - a) / 10, (again[b] - again[a + 1]) / (b - a), distinct / (b - a),
                                      np.log1p(distinct) / 10, np.log1p(sizes[row] / (b - a)) / 3)
        found.append(rows)
    return np.concatenate(found) if found else np.zeros((0, FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """One hidden layer over standardised measures."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(_output(self.inner, self.outer, (features - self.mean) / self.scale)[1], -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _output(inner: np.ndarray, outer: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = _with_one(np.tanh(_with_one(x) @ inner))
    return hidden, hidden @ outer


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimise prior * R_p(+) + max(0, R_u(-) - prior * R_p(-)) with the logistic loss.

    Where the estimated risk of negatives drops below zero, which only
    overfitting can cause, the step goes back up that term instead.
    """
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    x = np.vstack([positive, unlabelled])
    x, n = (x - mean) / scale, len(positive)
    draw = np.random.default_rng(7)
    weights = [draw.normal(0, 0.3, (x.shape[1] + 1, HIDDEN)), draw.normal(0, 0.3, HIDDEN + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        hidden, output = _output(*weights, x)
        good = 1 / (1 + np.exp(-np.clip(output, -30, 30)))
        negative_risk = np.logaddexp(0, output[n:]).mean() - prior * np.logaddexp(0, output[:n]).mean()
        as_positive = prior * (good[:n] - 1) / n
        as_negative = np.append(-prior * good[:n] / n, good[n:] / (len(x) - n))
        slope = -as_negative if negative_risk < 0 else as_negative
        if negative_risk >= 0:
            slope[:n] += as_positive
        back = np.outer(slope, weights[1][:-1]) * (1 - hidden[:, :-1] ** 2)
        slopes = [_with_one(x).T @ back + 1e-4 * weights[0], hidden.T @ slope + 1e-4 * weights[1]]
        for w, g, m in zip(weights, slopes, moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.999 * m[1] + 0.001 * g * g
            w -= 0.02 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, *weights)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` of every whole text."""
    def scan(batches):
        for batch in batches:
            values = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), FEATURES).cast(pa.list_(pa.float64()))],
                ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, features array<double>")


def held_out(doc_id: Column | str) -> Column:
    """Every fifth document by a hash of its id: never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality(features: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on up to ``sample`` trusted and as many unlabelled rows of ``measured`` texts.

    Only labels of rows that are not held out count. None if no text is marked good.
    """
    rows = features.where(~held_out("doc_id"))
    marked = labels.where("quality is not null").select(F.col("doc_id").cast("long"), "quality").dropDuplicates(["doc_id"])
    known = rows.join(marked, "doc_id")
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None

    def drawn(df: DataFrame) -> np.ndarray:
        table = df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("features").toArrow()
        return np.array(table.column(0).combine_chunks().flatten()).reshape(-1, FEATURES)

    return fit_positive_unlabelled(drawn(known.where("quality = 1")), drawn(rows), float(prior))


def _scores(model: QualityModel | None, features: np.ndarray) -> np.ndarray:
    return np.ones(len(features)) if model is None else model.score(features)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` says how likely the text is good and ``predicted`` is 1 from 0.3
    on. A null text is empty and scored as such. Repeated rows are scored once
    each, rows without ``doc_id`` too. Without labels of good texts every
    document passes with score 1. Other columns of ``docs`` are ignored.
    """
    features = save(measured(docs))
    model = fit_quality(features, labels)

    def scan(batches):
        for batch in batches:
            values = np.array(batch.column("features").flatten()).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, values))], ["doc_id", "score"])

    return features.mapInArrow(scan, "doc_id long, score double").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be good, with all their columns."""
    model = fit_quality(save(measured(docs)), labels)

    @F.arrow_udf("boolean")
    def good(text: pa.Array) -> pa.Array:
        return pa.array(_scores(model, text_features(text)) >= THRESHOLD)

    # texts go to Python to be judged, only the verdict comes back
    return docs.where(good("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(documents(spark, folder), documents(spark, folder, "labels"))
