"""KPI windows and service-level reports over curated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import kpi
from cellpulse.plans.common import CURATION_CTE_SQL, passing_readings
from cellpulse.session import work_dir
from cellpulse.sources import sinks

KPI_DAY = "2024-02-29"


def _market_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return passing_readings(spark, base_dir).filter(F.col("market").isNotNull())


def daily_kpis(readings: DataFrame, day: str, size: str = "5 minutes") -> DataFrame:
    """KPI windows of one collection date (readings with a market only)."""
    day_rows = readings.filter((F.col("collection_date") == F.lit(day).cast("date"))
                               & F.col("market").isNotNull())
    return kpi.kpi_windows(day_rows, size)


def daily_kpi_windows(spark: SparkSession, base_dir: str, day: str = KPI_DAY) -> DataFrame:
    """Replace one day's five-minute KPI windows and return them; a day without readings gives none."""
    path, readings = work_dir(spark, "kpi-windows"), passing_readings(spark, base_dir, (day, day))
    written = run_daily_kpis(readings, day, path)
    windows = daily_kpis(readings, day)
    return spark.read.parquet(path).select(*windows.columns) if written else windows


def run_daily_kpis(readings: DataFrame, day: str, kpi_path: str) -> int:
    """Replace one day's partition of the KPI table; an empty day writes nothing.

    Rows are counted where they were written, so the readings are scanned once.
    """
    out = daily_kpis(readings, day).withColumn("window_date", F.to_date("window_start"))
    sinks.replace_partitions(out, kpi_path, ["window_date"])
    return out.sparkSession.read.schema(out.schema).parquet(kpi_path).filter(
        F.col("window_date") == F.lit(day).cast("date")).count()


def hourly_kpi_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI windows at hourly size over the whole reading span."""
    return kpi.kpi_windows(_market_readings(spark, base_dir), "1 hour")


def busiest_kpi_windows(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` five-minute windows with the highest peak DL load, all days."""
    windows = kpi.kpi_windows(_market_readings(spark, base_dir), "5 minutes")
    ranked = kpi.top_k(windows, k, [F.col("dl_prb_util_max").desc_nulls_last(),
                                    F.col("window_start").desc(), F.col("cell_id").asc(),
                                    F.col("market").asc()])
    return ranked.select("rank", "cell_id", "market", "window_start", "dl_prb_util_max",
                         "active_ue_count_max")


def daily_busiest_cells(spark: SparkSession, base_dir: str, day: str = KPI_DAY,
                        k: int = 10) -> DataFrame:
    """Which cells were busiest on a day: top ``k`` by mean DL load."""
    return kpi.cell_day_busiest(passing_readings(spark, base_dir, (day, day)), day, k)


def cell_daily_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell and day: readings, outages, availability and saturation."""
    rows = passing_readings(spark, base_dir)
    av = F.col("availability_pct")
    return rows.groupBy("cell_id", "collection_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_outage")).alias("outage_readings"),
        F.avg(av).alias("mean_availability"),
        F.min(av).alias("min_availability"),
        F.count_if(F.col("is_saturated")).alias("saturated_readings"))


def market_hourly_load_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market and UTC hour of day: readings, mean and approximate p95 DL load."""
    rows = _market_readings(spark, base_dir)
    dl = F.col("dl_prb_utilization_pct")
    return (rows.groupBy("market", F.hour("collection_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(dl).alias("mean_dl"),
                 F.percentile_approx(dl, 0.95, kpi.P95_ACCURACY).alias("p95_dl"))
            .withColumn("hour", F.col("hour").cast("int")))


def market_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market and day: reporting cells, readings, DL load and health shares."""
    rows = _market_readings(spark, base_dir)
    dl = F.col("dl_prb_utilization_pct")
    n = F.count(F.lit(1))
    return rows.groupBy("market", "collection_date").agg(
        F.count_distinct("cell_id").alias("cells"),
        n.alias("readings"),
        F.avg(dl).alias("mean_dl"),
        F.max(dl).alias("max_dl"),
        (F.count_if(F.col("is_saturated")) / n).alias("saturated_share"),
        (F.count_if(F.col("is_outage")) / n).alias("outage_share"))


# DuckDB statements of what the jobs above return, for cross-checks. The
# 95th percentile is the exact nearest-rank value, which the sketch returns
# for groups under 10,000 values.
def _kpi_sql(size_minutes: int, day_filter: str) -> str:
    width = size_minutes * 60
    return f"""WITH {CURATION_CTE_SQL},
w AS (SELECT *, to_timestamp(floor(epoch(collection_timestamp) / {width}) * {width})::TIMESTAMP AS window_start
      FROM passing WHERE market IS NOT NULL {day_filter})
SELECT cell_id, market, window_start, window_start + INTERVAL {width} SECOND AS window_end,
       CAST(avg(dl_prb_utilization_pct) AS FLOAT) AS dl_prb_util_mean,
       max(dl_prb_utilization_pct) AS dl_prb_util_max,
       quantile_disc(dl_prb_utilization_pct, 0.95) AS dl_prb_util_p95,
       max(active_ue_count) AS active_ue_count_max,
       CAST(avg(dl_throughput_mbps) AS FLOAT) AS dl_throughput_mean,
       false AS anomaly_flag
FROM w GROUP BY cell_id, market, window_start"""


DAILY_KPI_WINDOWS_SQL = _kpi_sql(5, f"AND collection_date = DATE '{KPI_DAY}'")
HOURLY_KPI_WINDOWS_SQL = _kpi_sql(60, "")

BUSIEST_KPI_WINDOWS_SQL = f"""WITH k AS ({_kpi_sql(5, "")})
SELECT CAST(row_number() OVER (ORDER BY dl_prb_util_max DESC NULLS LAST, window_start DESC,
                                     cell_id, market) AS INTEGER) AS rank,
       cell_id, market, window_start, dl_prb_util_max, active_ue_count_max
FROM k ORDER BY rank LIMIT 10"""

DAILY_BUSIEST_CELLS_SQL = f"""WITH {CURATION_CTE_SQL},
g AS (SELECT cell_id, market, count(*) AS readings, avg(dl_prb_utilization_pct) AS mean_dl,
             max(dl_prb_utilization_pct) AS max_dl, count(*) FILTER (WHERE is_saturated) AS saturated_readings
      FROM passing WHERE collection_date = DATE '{KPI_DAY}' AND market IS NOT NULL
      GROUP BY cell_id, market)
SELECT CAST(row_number() OVER (ORDER BY mean_dl DESC NULLS LAST, cell_id, market) AS INTEGER) AS rank,
       cell_id, market, readings, mean_dl, max_dl, saturated_readings
FROM g ORDER BY rank LIMIT 10"""

CELL_DAILY_AVAILABILITY_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT cell_id, collection_date, count(*) AS readings,
       count(*) FILTER (WHERE is_outage) AS outage_readings,
       avg(availability_pct) AS mean_availability, min(availability_pct) AS min_availability,
       count(*) FILTER (WHERE is_saturated) AS saturated_readings
FROM passing GROUP BY cell_id, collection_date"""

MARKET_DAILY_KPIS_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT market, collection_date, count(DISTINCT cell_id) AS cells, count(*) AS readings,
       avg(dl_prb_utilization_pct) AS mean_dl, max(dl_prb_utilization_pct) AS max_dl,
       count(*) FILTER (WHERE is_saturated) / count(*) AS saturated_share,
       count(*) FILTER (WHERE is_outage) / count(*) AS outage_share
FROM passing WHERE market IS NOT NULL GROUP BY market, collection_date"""

# Exact nearest-rank p95; the sketch's answer equals it for groups under
# 10,000 values and stays within 1% of the group size in rank beyond.
MARKET_HOURLY_LOAD_P95_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT market, CAST(hour(collection_timestamp) AS INTEGER) AS hour, count(*) AS readings,
       avg(dl_prb_utilization_pct) AS mean_dl, quantile_disc(dl_prb_utilization_pct, 0.95) AS p95_dl
FROM passing WHERE market IS NOT NULL GROUP BY ALL"""
