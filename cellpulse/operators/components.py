"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.session import work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written to the shared working folder and read again, which cuts its lineage."""
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    kept = frame.sparkSession.read.parquet(path)
    kept.stored_at = path
    return kept


def discard(*frames: DataFrame) -> None:
    """Delete the files of frames that ``stored`` returned, once nothing reads them any more."""
    for frame in frames:
        path = frame.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(frame.stored_at)
        path.getFileSystem(frame.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it reaches, for every id in ``links`` (``a``, ``b``).

    Every node points to the smallest node it knows. Each step gives the pointers
    of both ends of a link to the larger end's target, then follows pointers
    once more, so paths shorten by half and more.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct()
    edges = stored(edges, "links")
    labels = stored(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    before = labels
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("component").alias("seen")))
        # What a node sees also holds for the node it pointed to.
        told = (near.join(labels, "id").select("id", "component", F.least("component", "seen").alias("low")))
        hooks = (told.groupBy("component").agg(F.min("low").alias("root"))
                 .withColumnRenamed("component", "target"))
        moved = stored(told.join(hooks, told.component == hooks.target)
                       .select("id", F.least("low", "root").alias("component"),
                               (F.least("low", "root") < F.col("component")).alias("changed")), "labels")
        discard(before)
        before, labels = moved, moved.select("id", "component")
        if moved.where("changed").isEmpty():
            discard(edges)
            return labels
