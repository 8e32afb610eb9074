"""A quality score for texts: a linear classifier on n-gram indicators.

Indicators of word n-grams are scaled by how much more often they occur in
good than in bad texts (naive Bayes log-count ratios); a linear model with hinge loss is
fitted to them by dual coordinate descent. Words are seen in three ways: as they are, by
their shape (``Word!!`` is ``Aa!``) and by whether they repeat the word before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import read

FEATURES = 1 << 18
# Upper-case letters as A, lower-case ones and all beyond ASCII as a, digits as 9, the rest as it is.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[ord("A") : ord("Z") + 1] = ord("A")
SHAPES[ord("a") : ord("z") + 1] = ord("a")
SHAPES[0x80:] = ord("a")
SHAPES[ord("0") : ord("9") + 1] = ord("9")


def _shapes(found: words.Words) -> words.Words:
    """The words' shapes, repeated symbols of a shape once; as many words as before."""
    codes = SHAPES[found.data]
    keep = np.diff(codes, prepend=~codes[:1]) != 0
    keep[found.starts] = True
    keep[found.offsets[:-1][found.offsets[:-1] < len(keep)]] = True
    offsets = np.concatenate([[0], np.cumsum(keep)])[found.offsets]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(codes[keep])])
    return words.split(texts.cast(pa.large_string()))


def features(texts) -> list[np.ndarray]:
    """Per text the sorted numbers of its distinct n-grams, 1 to FEATURES - 1; 0 is the constant that all share."""
    found = words.split(texts, lower=True)
    shapes = _shapes(found)
    same = words.mix(np.concatenate([[False], found.hashes[1:] == found.hashes[:-1]]).astype(np.uint64)[: len(found.hashes)] + np.uint64(7))
    views = [(found.hashes, 1), (shapes.hashes, 1), (shapes.hashes, 2), (shapes.hashes, 3), (same, 3)]
    grams = [(words.mix(words.hash_runs(v, n) + np.uint64(i)) % np.uint64(FEATURES - 1)).astype(np.int64) + 1 for i, (v, n) in enumerate(views)]
    out = []
    for begin, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        own = [g[begin : max(begin, end - n + 1)] for g, (_, n) in zip(grams, views, strict=True)]
        out.append(np.unique(np.concatenate([[0], *own])))
    return out


@dataclass
class Model:
    """``score`` is the probability of a good text: a logistic curve over the distance from the boundary."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float

    def distance(self, found: np.ndarray) -> float:
        scale = self.ratios[found]
        return float(self.weights[found] @ scale / np.sqrt(scale @ scale))

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.distance(found) + self.shift, -30, 30))))


def fit(samples: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 0) -> Model:
    """Fit on texts' features and whether each is good. Without both kinds of texts all scores are alike."""
    ratios = np.ones(FEATURES)
    share = (good.sum() + 1) / (len(good) + 2)
    model = Model(np.zeros(FEATURES), ratios, 0.0, float(np.log(share / (1 - share))))
    if len(set(good.tolist())) < 2:
        return model
    fitted = np.arange(len(samples)) % 4 != 3  # the rest sets the curve
    counts = np.ones((2, FEATURES))
    for found, label in zip(samples, good.tolist(), strict=True):
        counts[int(label)][found] += 1
    ratios[:] = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratios[0] = 1.0
    rows = [(found, ratios[found] / np.linalg.norm(ratios[found]), 1.0 if label else -1.0) for found, label in zip(samples, good.tolist(), strict=True)]
    weights, alpha, order = model.weights, np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(np.flatnonzero(fitted)).tolist():
            found, value, sign = rows[i]
            step = min(max(alpha[i] - (sign * (weights[found] @ value) - 1), 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weights[found] += step * sign * value
    held = np.flatnonzero(~fitted)
    held = held if len(set(good[held].tolist())) == 2 else np.arange(len(samples))
    away = np.array([weights[rows[i][0]] @ rows[i][1] for i in held])
    plus = good[held].sum()
    aim = np.where(good[held], (plus + 1) / (plus + 2), 1 / (len(held) - plus + 2))
    x, curve = np.stack([away, np.ones(len(away))], 1), np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps of a logistic regression on one variable
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve = curve + np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (aim - p) - 1e-3 * curve)
    model.slope, model.shift = float(curve[0]), float(curve[1])
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = 8000) -> Model:
    """Fit a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 1 or 0.

    At most about ``most`` labelled rows are used, picked by a hash of doc_id; only
    their features reach the driver. Rows with a null text, doc_id or label are left out.
    """
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def extract(batches):
        for batch in words.portions(batches):
            found = [f.astype(np.int32) for f in features(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "quality", "found"])

    # ``picked`` has no more than about ``most`` rows of two numbers.
    known = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text").mapInArrow(extract, "doc_id long, quality int, found array<int>").toArrow()
    rows = rows.sort_by("doc_id")
    found = words.column(rows.column("found"))
    places, numbers = found.offsets.to_numpy(), found.values.to_numpy()
    samples = [numbers[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]
    return fit(samples, rows.column("quality").to_numpy() == 1)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the probability that it is good.

    Only the text counts; null, empty and blank texts have the score of a text without words.
    """

    def scored(batches):
        for batch in words.portions(batches):
            values = [model.score(f) for f in features(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(values, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id="doc_id"):
    """Whether a document is kept from training, to measure the classifier on it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents from a model that has not seen the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = train(docs, read(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those whose quality score is below 0.3."""
    model = train(docs, read(spark, data_dir, "labels").where(~held_out()))

    def keep(batches):
        for batch in words.portions(batches):
            good = [model.score(f) >= 0.3 for f in features(batch.column("text"))]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
