"""Repeatable sampling and splits keyed by row content.

A row's draw is a hash of its key and a seed mapped to [0, 1): the same
seed and rows give the same sample however the data is partitioned, and
each row is decided on its own, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(key_cols: list, seed: int, stream: str = "") -> Column:
    """A deterministic uniform draw in [0, 1) per row from its key."""
    h = F.xxhash64(F.lit(f"{seed}:{stream}"), *[F.col(c) if isinstance(c, str) else c
                                                for c in key_cols])
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53)))


def bernoulli(df: DataFrame, fraction: float, key_cols: list, seed: int = 42,
              stream: str = "") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.filter(uniform(key_cols, seed, stream) < F.lit(fraction))


def split_label(key_cols: list, weights=(0.8, 0.2), names=("train", "test"), seed: int = 42,
                stream: str = "split") -> Column:
    """Name of the split each row falls into by cumulative weights."""
    total = float(sum(weights))
    u = uniform(key_cols, seed, stream)
    expr = None
    acc = 0.0
    for w, name in zip(weights, names):
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(name)) if expr is None \
            else expr.when(u < F.lit(acc), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def replicate(df: DataFrame, copies: Column, copy_col: str = "copy") -> DataFrame:
    """Each row ``copies`` times, numbered 0..copies-1 (a generator, no join)."""
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))))
