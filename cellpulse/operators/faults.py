"""Traces of faults in the network: outages with a common cause, and lasting changes of radio quality.

All take unique readings, one per cell and instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.operators.components import components, discard, stored
from cellpulse.operators.features import TS, clean_edges
from cellpulse.operators.joins import small_side

RADIO_COUNTERS = ("handover_success_rate", "cqi_mean", "sinr_mean_db")


def outage_runs(readings: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Outage readings with ``run``, the start and cell of the unbroken outage that each belongs to.

    An outage goes on while the cell's next reading is an outage too and comes
    within ``gap_seconds``.
    """
    cell = Window.partitionBy("cell_id").orderBy(TS)
    at = F.col(TS).cast("double")
    goes_on = F.coalesce(F.lag("is_outage").over(cell) & (at - F.lag(at).over(cell) <= gap_seconds), F.lit(False))
    marked = readings.select("cell_id", TS, "is_outage", "availability_pct", F.when(~goes_on, F.col(TS)).alias("start"))
    start = F.last("start", ignorenulls=True).over(cell)
    return marked.where("is_outage").select("cell_id", TS, "availability_pct", F.struct(start.alias("start"), "cell_id").alias("run"))


def outage_incidents(readings: DataFrame, edges: DataFrame, topology: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Outages of neighboring cells as incidents: outages that share an instant, directly or through others, are one.

    ``readings`` keep outages. Each unbroken outage of a cell is one node of a
    graph; the smallest node of a connected part, first by start and then by
    cell, names the incident. Relations count in both directions.
    """
    outages = stored(outage_runs(readings, gap_seconds), "outages")
    ends = F.least("cell_id", "neighbor_cell_id"), F.greatest("cell_id", "neighbor_cell_id")
    pairs = clean_edges(edges).select(ends[0].alias("cell_id"), ends[1].alias("other")).distinct()
    links = (outages.select("cell_id", TS, F.col("run").alias("a")).join(small_side(pairs), "cell_id")
             .join(outages.select(F.col("cell_id").alias("other"), TS, F.col("run").alias("b")), ["other", TS])
             .select("a", "b").distinct())
    runs = stored(outages.groupBy("run").agg(F.max(TS).alias("end"), F.count(F.lit(1)).alias("readings"),
                                             F.min("availability_pct").alias("availability")), "outage-runs")
    incidents = components(links).withColumnRenamed("id", "run")
    discard(outages)
    sites = topology.select("cell_id", "site_id").distinct()
    return (runs.join(incidents, "run", "left").withColumn("cell_id", F.col("run.cell_id"))
            .withColumn("incident", F.coalesce("component", "run")).join(small_side(sites), "cell_id", "left")
            .groupBy("incident").agg(
                F.max("end").alias("incident_end"), F.count_distinct("cell_id").alias("cells"),
                F.count_distinct("site_id").alias("sites"), F.sum("readings").alias("readings"),
                F.min("availability").alias("min_availability"))
            .select(F.col("incident.start").alias("incident_start"), F.col("incident.cell_id").alias("first_cell_id"),
                    "incident_end", "cells", "sites", "readings", "min_availability"))


def quality_shifts(readings: DataFrame, counters=RADIO_COUNTERS) -> DataFrame:
    """Per cell and counter the date that best parts its values into two levels.

    ``explained`` is the share of the values' variance that the two means
    explain. Readings are first reduced to count, mean and spread a day, so each
    date is judged from running sums. Nulls, NaN and infinite values are left out.
    """
    def day(counter: str):
        value = F.col(counter).cast("double")
        value = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
        return F.struct(F.lit(counter).alias("counter"), F.count(value).alias("n"), F.avg(value).alias("mean"),
                        F.var_pop(value).alias("spread"), F.min(value).alias("low"), F.max(value).alias("high")).alias(counter)

    days = (readings.groupBy("cell_id", "collection_date").agg(*map(day, counters))
            .select("cell_id", "collection_date", F.inline(F.array(*counters))).where("n > 0"))
    series = Window.partitionBy("cell_id", "counter")
    before = series.orderBy("collection_date").rowsBetween(Window.unboundedPreceding, -1)
    # Deviations from the overall mean keep the sums small, so that no digits are lost.
    away = F.col("mean") - F.col("overall")
    judged = (days.withColumn("total", F.sum("n").over(series))
              .withColumn("overall", F.sum(F.col("n") * F.col("mean")).over(series) / F.col("total"))
              .withColumn("flat", F.min("low").over(series) == F.max("high").over(series))
              .withColumn("squares", F.sum(F.col("n") * (F.col("spread") + away * away)).over(series))
              .withColumn("n_before", F.sum("n").over(before))
              .withColumn("sum_before", F.sum(F.col("n") * away).over(before))
              .where(~F.col("flat") & F.col("n_before").isNotNull()))
    n_after = F.col("total") - F.col("n_before")
    between = F.col("sum_before") * F.col("sum_before") * (1 / F.col("n_before") + 1 / n_after)
    explained = F.greatest(F.lit(0.0), F.least(F.lit(1.0), between / F.col("squares")))
    best = F.col("explained") >= F.max("explained").over(series) - 1e-9
    return (judged.select("cell_id", "counter", F.col("collection_date").alias("shift_date"),
                          (F.col("overall") + F.col("sum_before") / F.col("n_before")).alias("mean_before"),
                          (F.col("overall") - F.col("sum_before") / n_after).alias("mean_after"),
                          explained.alias("explained"))
            .withColumn("best", best).where("best").drop("best")
            .groupBy("cell_id", "counter").agg(F.min_by(F.struct("shift_date", "mean_before", "mean_after", "explained"),
                                                        "shift_date").alias("found"))
            .select("cell_id", "counter", "found.*"))
