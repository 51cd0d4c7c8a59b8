"""Toxicity scores from pairs of words.

An insult weighs more next to other insults or the mention of a group, which a
sum of word weights cannot express. A factorization machine over the hashed
words of a text learns such pairs.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellpulse.llm import factorization
from cellpulse.llm.texts import table

#: Number of hash values that words fall on.
BUCKETS = 1 << 22
TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
THRESHOLD = 0.7


def words(texts: Iterable[str]) -> list[np.ndarray]:
    """Distinct hashed lower-case words of each whole text, punctuation aside."""
    return [np.fromiter({zlib.crc32(w) for w in set(t.lower().encode().translate(TO_SPACE).split())},
                        np.int64) % BUCKETS for t in texts]


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 settings: factorization.FitSettings = factorization.FitSettings()) -> factorization.Model:
    """Learn ``labels.toxic`` from the texts of ``docs``."""
    return factorization.fit(docs, labels, "toxic", words, settings)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``; label 1 is predicted from a score of 0.7."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return factorization.score(docs, model, words, THRESHOLD)
