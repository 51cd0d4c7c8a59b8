"""Give quarantined readings a second chance when only their cell id is miswritten.

The quarantine table lies below the same root as the curated table, as numbered
versions; the newest complete one counts. A replay writes the repaired rows to
the curated table first and the next version of the quarantine last. One that
breaks off in between is repeated under the same batch name and replaces its own
rows, so no reading is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import curation
from cellpulse.plans import curated_table
from cellpulse.plans.common import curation_rows, raw_pm, topology
from cellpulse.session import work_dir
from cellpulse.sources import sinks
from cellpulse.sources.files import path_exists


def _version_path(root: str, version: int) -> str:
    return f"{root}/quarantine/{version}"


def newest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest quarantine that was written completely."""
    version = 0
    while path_exists(spark, f"{_version_path(root, version + 1)}/_SUCCESS"):
        version += 1
    return version


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_version_path(root, newest_version(spark, root)))


def judge_repaired(quarantined: DataFrame, topo: DataFrame) -> DataFrame:
    """Quarantined rows (``kept``) judged again under their repaired cell id; ``moved`` if they now pass.

    Spaces and tabs around the id go and letters become capitals; nothing else changes.
    """
    rows = (quarantined.select(F.struct("*").alias("kept"), "*")
            .withColumn("cell_id", F.upper(F.btrim("cell_id", F.lit(" \t"))))
            .withColumn("collection_date", F.to_date("collection_timestamp")))
    return (curation.classify(curation.enrich(rows, topo))
            .withColumn("moved", F.col("dq_failure_reason").isNull()))


def replay(spark: SparkSession, topo: DataFrame, root: str) -> DataFrame:
    """Move repaired rows from the quarantine to the curated table and rebuild the KPI windows of their days.

    Returns every row that was in quarantine, as ``judge_repaired`` does. When
    none can be repaired, no table changes.
    """
    version = newest_version(spark, root)
    judged = sinks.stored(judge_repaired(read_quarantine(spark, root), topo), "repaired-readings")
    moved = judged.where("moved")
    days = [r[0] for r in moved.select("collection_date").distinct().collect()]
    if days:
        batch = moved.withColumn("dq_passed", F.lit(True)).withColumn("batch", F.lit(f"replay-{version}"))
        curated_table.write_batch(batch, root, "file")
        curated_table.rebuild_kpis(spark, root, days)
        sinks.replace(judged.where(~F.col("moved")).select("kept.*"), _version_path(root, version + 1))
    return judged


def replay_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all raw files, then replay what was quarantined; one row per rejected row and what became of it."""
    root, topo = work_dir(spark, "quarantine-replay"), topology(spark, base_dir)
    curated_table.load_files(raw_pm(spark, base_dir), topo, root)
    sinks.replace(curation.to_quarantine(curation.rejected(curation_rows(spark, base_dir))), _version_path(root, 0))
    written = [F.when(F.col("moved"), F.col(c)).alias(c)
               for c in ("cell_id", "enb_id", "market", "technology", "is_outage", "is_saturated")]
    return replay(spark, topo, root).select(
        F.col("kept.cell_id").alias("quarantined_cell_id"), "collection_timestamp", "dl_prb_utilization_pct",
        "kept.dq_failure_reason", "moved", *written)
