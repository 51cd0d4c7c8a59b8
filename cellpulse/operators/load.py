"""What a cell's DL load says: unusual readings, room at the neighbors, the trend towards saturation.

All take unique readings, one per cell and instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.quality import BATCH
from cellpulse.operators.features import DL, TS, clean_edges
from cellpulse.operators.joins import small_side

KEY = ["cell_id", TS]


def load_anomalies(readings: DataFrame, days: int = 7, least: int = 14, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` standard deviations from the cell's normal load at that hour.

    Normal are the readings of the same UTC hour on the ``days`` calendar dates
    before, at least ``least`` of them, unusual ones included. One window holds
    a cell's readings of one hour of the day.
    """
    before = (Window.partitionBy("cell_id", F.hour(TS)).orderBy(F.unix_date("collection_date"))
              .rangeBetween(-days, -1))
    judged = readings.select(*KEY, DL, F.count(DL).over(before).alias("baseline_readings"),
                             F.avg(DL).over(before).alias("baseline_mean"),
                             F.stddev_samp(DL).over(before).alias("baseline_std"))
    return (judged.where((F.col("baseline_readings") >= least) & (F.col("baseline_std") > 1e-6))
            .withColumn("score", (F.col(DL) - F.col("baseline_mean")) / F.col("baseline_std"))
            .where(F.abs("score") > limit))


def relief_neighbors(readings: DataFrame, edges: DataFrame, topology: DataFrame) -> DataFrame:
    """For every saturated reading the configured neighbor with most spare capacity at that instant.

    ``readings`` keep outages and are read twice. Candidates have a topology
    row and a healthy, unsaturated reading at exactly the same time. Only these
    times of these neighbors are looked up, not all pairs of neighbors.
    """
    saturated = readings.where("is_saturated").select(*KEY, DL)
    capacity = topology.select(F.col("cell_id").alias("relief_cell_id"),
                               F.col("max_dl_capacity_mbps").cast("double").alias("capacity")).distinct()
    relations = clean_edges(edges).withColumnRenamed("neighbor_cell_id", "relief_cell_id").join(capacity, "relief_cell_id")
    asked = saturated.select(*KEY).join(small_side(relations), "cell_id")
    free = readings.where(~F.col("is_outage") & ~F.col("is_saturated")).select(
        F.col("cell_id").alias("relief_cell_id"), TS, F.col(DL).alias("relief_dl_pct"))
    spare = F.col("capacity") * (1 - F.col("relief_dl_pct").cast("double") / 100)
    # The smallest struct has the most spare capacity and, on ties, the smallest id.
    best = F.min(F.struct((-spare).alias("order"), "relief_cell_id", "relief_dl_pct"))
    found = asked.join(free, ["relief_cell_id", TS]).groupBy(*KEY).agg(F.count(F.lit(1)).alias("candidates"), best.alias("best"))
    return saturated.join(found, KEY, "left").select(
        *KEY, DL, F.coalesce("candidates", F.lit(0)).alias("candidates"), "best.relief_cell_id", "best.relief_dl_pct",
        (-F.col("best.order")).alias("spare_mbps"))


def capacity_outlook(readings: DataFrame, least_days: int = 7, limit: float = BATCH.saturated_at) -> DataFrame:
    """Per cell the straight line through its daily busy-hour load, and the days left until it reaches ``limit``.

    The busy hour is the hour of the highest mean load. Dates on which an hour
    has no reading are skipped, as their busy hour is not known.
    """
    hours = readings.groupBy("cell_id", "collection_date", F.hour(TS).alias("hour")).agg(F.avg(DL).alias("mean"))
    dates = (hours.groupBy("cell_id", "collection_date").agg(F.count(F.lit(1)).alias("hours"), F.max("mean").alias("busy"))
             .where("hours = 24").withColumn("day", F.unix_date("collection_date").cast("double")))
    lines = dates.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("days"), F.max("collection_date").alias("last_date"), F.max("day").alias("last"),
        F.avg("day").alias("middle"), F.avg("busy").alias("level"), F.regr_slope("busy", "day").alias("slope"))
    change = F.when(F.abs("slope") < 1e-9, 0.0).otherwise(F.col("slope"))
    left = limit - F.col("current_load")
    return (lines.where(F.col("days") >= least_days).withColumn("daily_change", change)
            .withColumn("current_load", F.col("level") + F.col("slope") * (F.col("last") - F.col("middle")))
            .select("cell_id", "days", "last_date", "current_load", "daily_change",
                    F.when(left <= 0, 0.0).when(F.col("daily_change") > 0, left / F.col("daily_change")).alias("days_to_saturation")))
