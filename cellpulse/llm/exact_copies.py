"""Exact de-duplication by sorting content.

Texts are range-partitioned by sampled splitters and sorted, so that equal
texts lie next to each other; comparing each text with its neighbour in full
finds the runs of equals. A text that holds much of the table is dealt over
many slices, each slice is folded to one row, and the slices of a text meet
again by its SHA-256 digest. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.llm.texts import id_and_text, table

#: The rows of one text are dealt over so many parts at least, and one more for so many rows of the table.
SLICES, SLICE_ROWS = 64, 1_000_000


def sorted_runs(docs: DataFrame) -> DataFrame:
    """One row per run of equal texts in a slice: digest, largest id and size."""
    slices = max(SLICES, docs.count() // SLICE_ROWS)
    # Splitters hold the beginning of a text and a hash of all of it, not texts of any length.
    splitter = ["head", "hash", "slice"]
    dealt = (docs.withColumn("head", F.substring("text", 1, 32)).withColumn("hash", F.xxhash64("text"))
             .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))))
    # Ranges keep equal splitters together, so the window sorts where the rows are.
    order = Window.partitionBy(*splitter).orderBy("text", "doc_id")
    begins = F.coalesce(F.col("text") != F.lag("text").over(order), F.lit(True))
    runs = dealt.repartitionByRange(*splitter).withColumn("begins", begins)
    return (runs.withColumn("run", F.count_if("begins").over(order)).groupBy(*splitter, "run")
            .agg(F.max(F.when(F.col("begins"), F.sha2("text", 256))).alias("text_sha256"),
                 F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("size"))
            .select("text_sha256", "last_id", "size"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every distinct text: ``text_sha256``, ``keep_id`` (its largest doc_id) and ``group_size``."""
    return (sorted_runs(id_and_text(docs)).groupBy("text_sha256")
            .agg(F.max("last_id").alias("keep_id"), F.sum("size").alias("group_size")))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document, telling which of its equals stays.

    Texts are equal when they are identical; null counts as empty. Of equal
    texts the row with the largest ``doc_id`` stays. Rows that repeat both id
    and text count as copies too: one of them is kept. A null id is smaller
    than any other. An empty table gives an empty result.
    """
    members = (id_and_text(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
               .groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows")))
    return (members.join(copy_groups(docs), "text_sha256")
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged.

    The row with the largest ``doc_id`` stays; of rows that also share the id,
    any one.
    """
    columns = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                        F.col("doc_id").cast("long").alias("own_id"),
                        F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256"))
    groups = copy_groups(docs).select("text_sha256", "keep_id")
    same = Window.partitionBy("text_sha256").orderBy(F.lit(1))
    return (whole.join(groups, "text_sha256")
            .where(F.col("own_id").eqNullSafe(F.col("keep_id")))
            .withColumn("nth", F.row_number().over(same)).where("nth = 1")
            .select("row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all ``documents``, see ``mark_copies``."""
    return mark_copies(table(spark, folder, "documents"))
