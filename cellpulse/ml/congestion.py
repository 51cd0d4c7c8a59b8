"""Congestion classifier: gradient-boosted trees over seven load, event and
time features, trained on sampled feature rows plus replicated labelled
positives."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.schemas import TRAINING_FEATURES

POSITIVE_COPIES = 6000


def without_null_features(df: DataFrame, features=TRAINING_FEATURES) -> DataFrame:
    cond = None
    for c in features:
        c_ok = F.col(c).isNotNull()
        cond = c_ok if cond is None else cond & c_ok
    return df.filter(cond)


def congestion_pipeline(max_iter: int = 25, max_depth: int = 6, seed: int = 42) -> Pipeline:
    """Assemble the seven features (skipping invalid rows) and fit boosted trees."""
    assembler = VectorAssembler(inputCols=list(TRAINING_FEATURES), outputCol="features",
                                handleInvalid="skip")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                        maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def fit(train: DataFrame, max_iter: int = 25, max_depth: int = 6) -> PipelineModel:
    return congestion_pipeline(max_iter, max_depth).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of label 1 and ``prediction`` (> 0.5)."""
    out = model.transform(without_null_features(rows))
    p1 = vector_to_array(F.col("probability")).getItem(1)
    keep = [c for c in rows.columns if c not in ("features", "probability", "prediction",
                                                 "rawPrediction")]
    return out.select(*keep, p1.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
