import itertools
import math
import random

from pyspark.sql import functions as F
from cellpulse.operators import sampling


def test_hash_sample_repeatable_and_within_bounds(spark):
    df = spark.range(200000).withColumn("k", F.col("id").cast("string"))
    a = sampling.bernoulli(df, 0.01, ["k"], 42)
    b = sampling.bernoulli(df.repartition(7), 0.01, ["k"], 42)
    ids_a = {r["id"] for r in a.collect()}
    assert ids_a == {r["id"] for r in b.collect()}
    n, p = 200000, 0.01
    assert abs(len(ids_a) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    other = {r["id"] for r in sampling.bernoulli(df, 0.01, ["k"], 43).collect()}
    assert other != ids_a


def test_split_labels_cover_every_row_once(spark):
    df = spark.range(50000).withColumn("k", F.col("id").cast("string"))
    out = df.withColumn("s", sampling.split_label(["k"], (0.8, 0.2), ("train", "test"), 42))
    counts = {r["s"]: r["count"] for r in out.groupBy("s").count().collect()}
    assert set(counts) == {"train", "test"} and sum(counts.values()) == 50000
    assert abs(counts["train"] - 40000) <= 4 * math.sqrt(50000 * 0.16) + 1


def test_replicate_numbers_copies(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "id string, label double")
    out = sampling.replicate(df, F.when(F.col("label") == 1, 3).otherwise(1)).collect()
    assert sorted((r["id"], r["copy"]) for r in out) == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
