"""Quality scores from words, layout and length, and a filter that uses them.

Features are the hashed words of a text, statistics of its structure (shares of
capitals, digits, punctuation and line breaks, word length, repetition) and its
length. Statistics enter as the step they fall on, so that the factorization
machine learns pairs such as many capitals in a short text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm import factorization
from cellpulse.llm.texts import ROWS_AT_ONCE, table
from cellpulse.llm.toxicity import BUCKETS, words

THRESHOLD = 0.5
#: Steps per statistic, spaced evenly over its range.
STEPS = 24
KIND = np.zeros(256, np.int64)
KIND[ord("A"):ord("Z") + 1] = 1
KIND[ord("0"):ord("9") + 1] = 2
KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3
KIND[[32, 9, 13]] = 4
KIND[10] = 5
KIND[list(b".,")] = 6
KIND[128:] = 7


def statistics(text: str, n_words: int) -> np.ndarray:
    """Structure of a text as numbers between 0 and 1; an empty text has zeros."""
    raw = np.frombuffer(text.encode(), np.uint8)
    if not len(raw):
        return np.zeros(11)
    counts = np.bincount(KIND[raw], minlength=8)
    gaps = counts[4] + counts[5] + 1
    lines = text.split("\n")
    return np.array([*np.minimum(1, 4 * np.sqrt(counts[1:] / len(raw)) / 3),
                     min(1, len(raw) / gaps / 16), n_words / gaps,
                     len(set(lines)) / len(lines), min(1, np.log10(len(raw)) / 7)])


def traits(texts: Iterable[str]) -> list[np.ndarray]:
    """Hashed words and, above them, the steps of a text's statistics."""
    out = []
    for text, own in zip(texts, words(texts)):
        steps = (statistics(text, len(own)) * (STEPS - 1)).round().astype(np.int64)
        out.append(np.concatenate([own, BUCKETS + np.arange(len(steps)) * STEPS + steps]))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame,
                settings: factorization.FitSettings = factorization.FitSettings()) -> factorization.Model:
    """Learn ``labels.quality`` from the texts of ``docs``."""
    return factorization.fit(docs, labels, "quality", traits, settings)


def keep_good(docs: DataFrame, model: factorization.Model, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``; columns stay as they are."""
    @F.pandas_udf("double")
    def scored(texts):
        # A batch holds thousands of texts, whose features together would take much memory.
        return pd.Series([score for at in range(0, len(texts), ROWS_AT_ONCE)
                          for score in model.scores(traits(texts[at:at + ROWS_AT_ONCE].fillna("")))])

    return docs.where(scored(F.col("text")) >= threshold)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``; label 1 is predicted from a score of 0.5."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels"))
    return factorization.score(docs, model, traits, THRESHOLD)
