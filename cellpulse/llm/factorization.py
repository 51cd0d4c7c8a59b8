"""A factorization machine over sets of hashed features.

For a document with features ``S`` the raw score is

    bias + sum(w[i]) + sum over pairs i < j in S of <v[i], v[j]>

The pair sum equals half of ``|sum v[i]|^2 - sum |v[i]|^2``, so scoring takes
time in proportion to the number of features, not pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.texts import ROWS_AT_ONCE, id_and_text

#: A function from texts to, for each text, an array of distinct feature numbers.
Features = Callable[[Iterable[str]], list[np.ndarray]]


@dataclass(frozen=True)
class FitSettings:
    """How a model is learned.

    ``max_rows`` bounds the labelled documents it is fitted on: those with the
    smallest hash of their id. Features whose rate differs between the classes
    by less than ``min_z`` standard errors carry no weight.
    """
    max_rows: int = 12_000
    min_z: float = 4.0
    max_terms: int = 4_096
    factors: int = 4
    epochs: int = 40
    batch: int = 1_000
    rate: float = 0.02
    decay: float = 2e-4
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """Weights by feature number; numbers not in ``terms`` (sorted) weigh nothing."""
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each document."""
        rows, columns = self.known(features)
        of = self.vectors[columns]
        pairs = (sums(rows, of, len(features)) ** 2 - sums(rows, of ** 2, len(features))).sum(1) / 2
        return probability(self.bias + np.bincount(rows, self.weights[columns], len(features)) + pairs)

    def known(self, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
        flat = np.concatenate(features) if features else np.empty(0, np.int64)
        at = np.searchsorted(self.terms, flat)
        hit = at < len(self.terms)
        hit[hit] = self.terms[at[hit]] == flat[hit]
        return rows[hit], at[hit]


def probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, v, n) for v in values.T], 1)


def informative(features: list[np.ndarray], labels: np.ndarray, settings: FitSettings) -> np.ndarray:
    """Feature numbers that differ clearly between the classes, sorted."""
    flat = np.concatenate(features)
    terms, inverse = np.unique(flat, return_inverse=True)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    n1, n0 = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    ones = np.bincount(inverse, labels[rows], len(terms))
    zeros = np.bincount(inverse, minlength=len(terms)) - ones
    share = (ones + zeros + 1) / (n1 + n0 + 2)
    z = np.abs(ones / n1 - zeros / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    best = np.argsort(-z, kind="stable")[:settings.max_terms]
    return np.sort(terms[best[z[best] >= settings.min_z]])


def fit_arrays(features: list[np.ndarray], labels: np.ndarray,
               settings: FitSettings = FitSettings()) -> Model:
    """Fit on documents in memory by gradient descent on the logistic loss, a batch at a time.

    Without documents of both classes the model gives the smoothed share of
    label 1, whatever the text.
    """
    labels = np.asarray(labels, float)
    n, rng = len(labels), np.random.default_rng(settings.seed)
    start = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))) if n else 0.0
    terms = informative(features, labels, settings) if 0 < labels.sum() < n else np.empty(0, np.int64)
    model = Model(terms, np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), settings.factors)), start)
    if not len(terms):
        return model
    rows, columns = model.known(features)
    ends = np.searchsorted(rows, np.arange(n + 1))
    parameters = [model.weights, model.vectors, np.array([start])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    batches = (part for _ in range(settings.epochs)
               for part in np.array_split(rng.permutation(n), -(-n // settings.batch)))
    for step, part in enumerate(batches, 1):
        weights, vectors, bias = parameters
        has = np.zeros((len(part), len(terms)))
        for row, doc in enumerate(part):
            has[row, columns[ends[doc]:ends[doc + 1]]] = 1
        total = has @ vectors
        raw = bias[0] + has @ weights + (total ** 2 - has @ vectors ** 2).sum(1) / 2
        error = (probability(raw) - labels[part]) / len(part)
        each = error @ has
        slopes = [each + settings.decay * weights,
                  has.T @ (error[:, None] * total) - each[:, None] * vectors + settings.decay * vectors,
                  np.array([error.sum()])]
        for p, g, (m, v) in zip(parameters, slopes, moments):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= settings.rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Model(terms, parameters[0], parameters[1], float(parameters[2][0]))


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from learning: a third of all ids, by checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str, features: Features,
        settings: FitSettings = FitSettings()) -> Model:
    """Fit on at most ``settings.max_rows`` labelled documents that are not held out.

    ``labels`` has ``doc_id`` and a 0/1 column ``label``; rows with a null in
    either are left out, and of repeated ids the largest label counts.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .dropna().where(~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows))

    def numbers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[at:at + ROWS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part.doc_id, "label": part.label,
                                    "features": [f.astype("<i4").tobytes() for f in features(part.text)]})

    # At most max_rows ids and labels: small enough to broadcast, whatever the size of the corpus.
    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")
            .mapInPandas(numbers, "doc_id long, label int, features binary").toPandas())
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return fit_arrays([np.frombuffer(f, "<i4").astype(np.int64) for f in rows.features],
                      rows.label.to_numpy(float), settings)


def score(docs: DataFrame, model: Model, features: Features, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` in [0, 1] and ``predicted`` (score >= ``threshold``) per row.

    Null texts score as empty ones, which get what the bias says.
    """
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[at:at + ROWS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part.doc_id, "score": model.scores(features(part.text))})

    return (id_and_text(docs).mapInPandas(scored, "doc_id long, score double")
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
