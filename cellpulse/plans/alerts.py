"""Alerts: congestion that live windows show, and saturation that is about to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.functions import timefeat
from cellpulse.ml import congestion, warning
from cellpulse.ml.metrics import auc
from cellpulse.operators import events as ev
from cellpulse.plans.calendar import calendar
from cellpulse.plans.common import topology
from cellpulse.plans.features import feature_store_with_events
from cellpulse.plans.ml import model_dir, trained_model_path
from cellpulse.plans.streams import live_window_features
from cellpulse.schemas import TRAINING_FEATURES
from cellpulse.sources.sinks import stored

WARNING_START = "2024-03-06 03:00:00"


def alert_features(windows: DataFrame, topology_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """The congestion model's features for live windows, as of each window's end.

    Velocity and acceleration compare a window with the cell's one and two
    windows before, whatever lies between.
    """
    order = Window.partitionBy("cell_id").orderBy("window_start")
    load = F.col("rolling_ul_utilization_pct")
    before, earlier = F.lag(load, 1).over(order), F.lag(load, 2).over(order)
    moving = windows.select("cell_id", "window_start", "window_end", load.alias("ul_prb_utilization_pct"),
                            (load - before).alias("velocity"), (load - before - (before - earlier)).alias("acceleration"))
    hour_sin, hour_cos = timefeat.cyclic_hour(F.col("window_end"))
    placed = ev.venue_readings(moving.withColumns({"hour_sin": hour_sin, "hour_cos": hour_cos}), topology_df)
    return ev.active_event_features(placed, calendar_df, "window_end").select(
        "cell_id", "window_start", "window_end", *TRAINING_FEATURES)


def alert_status(scored: DataFrame) -> DataFrame:
    """Add ``status``: ``firing`` above even odds, ``recovered`` right after that, else ``normal``."""
    firing = F.col("probability") > 0.5
    was_firing = F.lag(firing).over(Window.partitionBy("cell_id").orderBy("window_start"))
    return scored.withColumn("status", F.when(firing, "firing").when(was_firing, "recovered").otherwise("normal"))


def live_congestion_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live window scored by the saved congestion model, with the state of its cell's alert."""
    features = alert_features(live_window_features(spark, base_dir), topology(spark, base_dir), calendar(spark, base_dir))
    scored = congestion.score(congestion.load(trained_model_path(spark, base_dir)), features)
    return alert_status(scored).select("cell_id", "window_start", "window_end", *TRAINING_FEATURES, "probability", "status")


def train_warning(features: DataFrame, start: str, model_path: str) -> DataFrame:
    """Learn from feature rows before ``start``, save the model, and score the rows from ``start`` on.

    The last hour before ``start`` is left out, as its outcomes lie in the test
    time. The area under the ROC curve is written beside the model.
    """
    # Rows come out of a window by cell, so they are written where they are.
    rows = stored(warning.add_outcome(features).select("cell_id", "collection_timestamp", "label", *warning.FEATURES),
                  "outcomes", balanced=True, compression="zstd")
    at, split = F.col("collection_timestamp"), F.lit(start).cast("timestamp")
    model = warning.fit(rows.where(at < split - F.expr("INTERVAL 1 HOUR")))
    model.write().overwrite().save(model_path)
    scored = warning.score(model, rows.where(at >= split))
    auc(scored).coalesce(1).write.mode("overwrite").json(model_path + "-metrics")
    return scored


def train_saturation_warning(spark: SparkSession, base_dir: str, start: str = WARNING_START) -> DataFrame:
    """Train the saturation warning and score the readings that it has not seen."""
    return train_warning(feature_store_with_events(spark, base_dir), start, model_dir(spark, base_dir, "saturation-warning"))
