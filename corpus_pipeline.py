"""Turn raw documents into packed training sequences.

Five stages, each a function of ``(spark, docs, folder)``: reject documents of
low quality, drop exact copies, keep one of each group of near copies, mask
credentials, and pack what is left. ``run`` stores every stage's result before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.llm import credentials, exact_copies, near_copies, packing, quality
from cellpulse.operators.components import stored
from cellpulse.llm.texts import table


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones finds good."""
    return quality.keep_good(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of texts that share most of their shingles."""
    return near_copies.keep_one(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return credentials.mask_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row per piece of a document, with its token ids and its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
