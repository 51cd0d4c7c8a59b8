"""Nightly entry point: event sync, then the day's features and KPI windows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import features as feat
from cellpulse.plans import kpis
from cellpulse.plans.calendar import event_feed, sync_day
from cellpulse.plans.common import days_until, feature_readings, passing_readings, topology, use_utc
from cellpulse.plans.features import run_daily_features
from cellpulse.plans.ml import model_dir
from cellpulse.sources.tables import read_table

RUN_DATE = "2024-03-05"


def run_nightly(spark: SparkSession, base_dir: str, run_date: str, tables_root: str) -> DataFrame:
    """Sync the day's event batch, then build the day's features and KPI windows.

    Tables live under ``tables_root``: ``events_calendar``,
    ``ml_feature_store`` (by collection_date) and ``streaming_kpi_agg`` (by
    window date). A calendar that does not exist yet is bootstrapped from
    the feed's earlier batches. Every write replaces what it covers, so
    rerunning a date leaves the same tables. A failing step raises and the
    later steps do not run. Returns rows per written table.
    """
    use_utc(spark)
    cal_path = os.path.join(tables_root, "events_calendar")
    store_path = os.path.join(tables_root, "ml_feature_store")
    kpi_path = os.path.join(tables_root, "streaming_kpi_agg")
    feed = event_feed(spark, base_dir)
    cal_rows = sync_day(spark, feed, run_date, tables_root)
    synced = spark.read.parquet(cal_path)
    day = feat.daily_features(feature_readings(spark, base_dir, days=days_until(run_date, 8)),
                              read_table(spark, base_dir, "cell_neighbors"),
                              topology(spark, base_dir), synced, run_date)
    run_daily_features(day, store_path)
    d = F.lit(run_date).cast("date")
    feature_rows = spark.read.parquet(store_path).filter(F.col("collection_date") == d).count()
    kpi_rows = kpis.run_daily_kpis(passing_readings(spark, base_dir, (run_date, run_date)), run_date, kpi_path)
    rows = [("events_calendar", cal_rows), ("ml_feature_store", feature_rows),
            ("streaming_kpi_agg", kpi_rows)]
    return spark.createDataFrame(rows, "table_name string, rows bigint").select(
        "table_name", d.alias("run_date"), "rows")


def nightly_entry(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Run the nightly jobs for ``run_date`` into tables kept per data folder."""
    root = model_dir(spark, base_dir, "tables")
    return run_nightly(spark, base_dir, run_date, root)
