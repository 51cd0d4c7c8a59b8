"""Windowed KPIs over curated readings.

All aggregates here are algebraic or sketch-based (``percentile_approx``),
so Spark combines them map-side before the shuffle on the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

P95_ACCURACY = 10000


def kpi_windows(readings: DataFrame, size: str = "5 minutes",
                ts: str = "collection_timestamp") -> DataFrame:
    """Tumbling epoch-aligned windows per cell and market.

    DL mean, max and approximate 95th percentile, peak device count and mean
    throughput; means are FLOAT. ``anomaly_flag`` is always false.
    """
    dl = F.col("dl_prb_utilization_pct")
    return (readings
            .groupBy("cell_id", "market", F.window(ts, size).alias("w"))
            .agg(F.avg(dl).cast("float").alias("dl_prb_util_mean"),
                 F.max(dl).cast("float").alias("dl_prb_util_max"),
                 F.percentile_approx(dl, 0.95, P95_ACCURACY).cast("float").alias("dl_prb_util_p95"),
                 F.max("active_ue_count").cast("int").alias("active_ue_count_max"),
                 F.avg("dl_throughput_mbps").cast("float").alias("dl_throughput_mean"))
            .select("cell_id", "market",
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "dl_prb_util_mean", "dl_prb_util_max", "dl_prb_util_p95",
                    "active_ue_count_max", "dl_throughput_mean",
                    F.lit(False).alias("anomaly_flag")))


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total order, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition
    keeps its own k best and only k rows per partition reach one task.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def cell_day_busiest(readings: DataFrame, day: str, k: int = 10) -> DataFrame:
    """Top ``k`` (cell, market) groups of one day by mean DL load."""
    day_rows = readings.filter((F.col("collection_date") == F.lit(day).cast("date"))
                               & F.col("market").isNotNull())
    dl = F.col("dl_prb_utilization_pct")
    per_cell = day_rows.groupBy("cell_id", "market").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(dl).alias("mean_dl"),
        F.max(dl).alias("max_dl"),
        F.count_if(F.col("is_saturated")).alias("saturated_readings"))
    ranked = top_k(per_cell, k, [F.col("mean_dl").desc_nulls_last(), F.col("cell_id").asc(),
                                 F.col("market").asc()])
    return ranked.select("rank", "cell_id", "market", "readings", "mean_dl", "max_dl",
                         "saturated_readings")
