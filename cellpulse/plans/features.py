"""Feature-store jobs: full build, nightly refresh, event backfill, lookups,
and the reports and training rows derived from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import features as feat
from cellpulse.operators import kpi
from cellpulse.plans.calendar import calendar
from cellpulse.plans.common import days_until, feature_readings, topology
from cellpulse.session import work_dir
from cellpulse.sources import sinks
from cellpulse.sources.tables import read_table

REFRESH_DAY = "2024-03-05"
LOOKBACK_DAYS = 8


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_neighbors")


def feature_rows(spark: SparkSession, base_dir: str, numbered: bool = False) -> DataFrame:
    """One feature row per unique non-outage reading; ``numbered`` ones count the cell's readings before them."""
    readings = feature_readings(spark, base_dir)
    return feat.build_features(readings, _edges(spark, base_dir), topology(spark, base_dir),
                               calendar(spark, base_dir), numbered=numbered)


def build_feature_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full build: write the feature store anew, partitioned by date, and return its rows."""
    path = work_dir(spark, "feature-store")
    run_feature_build(feature_rows(spark, base_dir), path)
    return spark.read.parquet(path).select(*feat.FEATURE_COLUMNS)


def feature_store_with_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full feature store with the active-event columns backfilled."""
    return feat.add_active_events(feature_rows(spark, base_dir),
                                  topology(spark, base_dir), calendar(spark, base_dir))


def backfill_event_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the feature store with active-event flag, surge and attendance, and return these."""
    path, extended = work_dir(spark, "feature-store"), work_dir(spark, "feature-store")
    run_feature_build(feature_rows(spark, base_dir), path)
    run_event_backfill(spark, path, topology(spark, base_dir), calendar(spark, base_dir), extended)
    return spark.read.parquet(extended).select("cell_id", "collection_timestamp", *feat.ACTIVE_COLUMNS)


def daily_feature_refresh(spark: SparkSession, base_dir: str, day: str = REFRESH_DAY,
                          lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Replace one day's feature rows, from a bounded lookback and the calendar as of that day."""
    readings = feature_readings(spark, base_dir, days=days_until(day, lookback_days))
    rows = feat.daily_features(readings, _edges(spark, base_dir), topology(spark, base_dir),
                               calendar(spark, base_dir, day), day, lookback_days)
    path = work_dir(spark, "feature-store")
    run_daily_features(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def run_feature_build(features: DataFrame, store_path: str) -> None:
    """Replace the whole feature store, partitioned by collection_date; feature rows come dealt by time."""
    sinks.replace(features, store_path, ["collection_date"], balanced=True, compression="zstd")


def run_daily_features(features_of_day: DataFrame, store_path: str) -> None:
    """Replace only the day's partition; a rerun leaves no repeated rows."""
    sinks.replace_partitions(features_of_day, store_path, ["collection_date"])


def run_event_backfill(spark: SparkSession, store_path: str, topology_df: DataFrame,
                       calendar_df: DataFrame, out_path: str) -> None:
    """Rewrite a stored feature store with the active-event columns added.

    Reads ``store_path`` and writes the extended rows to ``out_path`` (a new
    location, since a table cannot be overwritten while it is read),
    partitioned by collection_date; earlier active-event columns are replaced.
    """
    store = spark.read.parquet(store_path).drop(*feat.ACTIVE_COLUMNS)
    # Each file read holds one date already.
    sinks.replace(feat.add_active_events(store, topology_df, calendar_df), out_path,
                  ["collection_date"], balanced=True, compression="zstd")


def cell_feature_lookup(spark: SparkSession, base_dir: str, cell_id: str | None = None,
                        market: str | None = None, confidence_tier: str | None = "HIGH",
                        active_event_flag: int | None = 1,
                        active_surge_multiplier: float | None = None) -> DataFrame:
    """Feature rows matching every given equality filter (NULL filters nothing)."""
    rows = feature_store_with_events(spark, base_dir)
    for name, value in (("cell_id", cell_id), ("market", market),
                        ("confidence_tier", confidence_tier),
                        ("active_event_flag", active_event_flag),
                        ("active_surge_multiplier", active_surge_multiplier)):
        if value is not None:
            rows = rows.filter(F.col(name) == F.lit(value))
    return rows.select("cell_id", "collection_timestamp", "market", "dl_prb_utilization_pct",
                       "ul_prb_utilization_pct", "active_surge_multiplier", "active_attendance",
                       "hours_to_next_event")


def peak_cells(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Cells with the highest peak uplink load in the feature store."""
    per_cell = feature_rows(spark, base_dir).groupBy("cell_id").agg(
        F.max("ul_prb_utilization_pct").alias("max_uplink_util"),
        F.max("dl_prb_utilization_pct").alias("max_downlink_util"),
        F.count(F.lit(1)).alias("records_per_tower"))
    top = kpi.top_k(per_cell, k, [F.col("max_uplink_util").desc_nulls_last(),
                                  F.col("cell_id").asc()])
    return top.select("cell_id", "max_uplink_util", "max_downlink_util", "records_per_tower")


def forecast_splits(spark: SparkSession, base_dir: str, warmup: int = 672,
                    t1: str = "2024-03-05 06:00:00", t2: str = "2024-03-06 03:00:00") -> DataFrame:
    """Drop each cell's first ``warmup`` rows; split the rest by time."""
    return split_by_time(feature_rows(spark, base_dir, numbered=True), warmup, t1, t2) \
        .select("cell_id", "collection_timestamp", "split")


def split_by_time(features: DataFrame, warmup: int, t1: str, t2: str) -> DataFrame:
    """Numbered feature rows without each cell's first ``warmup``, with the ``split`` that their time falls into."""
    ts = F.col("collection_timestamp")
    lo, hi = F.lit(t1).cast("timestamp"), F.lit(t2).cast("timestamp")
    return (features.filter(F.col("earlier") >= warmup).drop("earlier")
            .withColumn("split", F.when(ts < lo, "train").when(ts < hi, "validation")
                        .otherwise("test")))


def congestion_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows: UL load, its velocity and acceleration, event and time features."""
    return training_rows(feature_store_with_events(spark, base_dir))


def training_rows(features: DataFrame) -> DataFrame:
    """Rows with UL and DL <= 100; velocity = UL - lag1 (a DL lag, by definition)."""
    ul = F.col("ul_prb_utilization_pct").cast("double")
    lag1 = F.col("prb_lag_1").cast("double")
    lag4 = F.col("prb_lag_4").cast("double")
    velocity = ul - lag1
    kept = features.filter((F.col("ul_prb_utilization_pct") <= 100)
                           & (F.col("dl_prb_utilization_pct") <= 100))
    return kept.select("cell_id", "collection_timestamp", ul.alias("ul_prb_utilization_pct"),
                       velocity.alias("velocity"), (velocity - (lag1 - lag4)).alias("acceleration"),
                       F.col("active_event_flag").cast("int").alias("active_event_flag"),
                       F.col("active_surge_multiplier").cast("double").alias("active_surge_multiplier"),
                       "hour_sin", "hour_cos", F.lit(0.0).alias("label"))


# DuckDB statements of the feature rows, for cross-checks. ``feature_readings``
# holds one row per (cell, time) of passing non-outage readings whose copies
# agree; ``features`` adds the window, neighbor and event columns.
def feature_ctes_sql(day: str | None = None, lookback_days: int = LOOKBACK_DAYS) -> str:
    """Feature CTEs; with ``day`` the readings are cut to [day - lookback, day]
    and the calendar is taken as of that batch date."""
    from cellpulse.plans.calendar import calendar_cte_sql
    from cellpulse.plans.common import CURATION_CTE_SQL
    window = "" if day is None else (
        f"AND collection_date BETWEEN DATE '{day}' - INTERVAL {lookback_days} DAY AND DATE '{day}'")
    counters = ", ".join(c for c in (
        "dl_prb_utilization_pct", "ul_prb_utilization_pct", "dl_throughput_mbps", "active_ue_count",
        "rrc_connected_avg", "volte_sessions_active", "handover_success_rate", "cqi_mean",
        "sinr_mean_db", "availability_pct"))
    return f"""{CURATION_CTE_SQL}, {calendar_cte_sql(day)},
feature_readings AS (
  SELECT cell_id, collection_timestamp, any_value(collection_date) AS collection_date,
         any_value(enb_id) AS enb_id, any_value(market) AS market, any_value(technology) AS technology,
         any_value(dl_prb_utilization_pct) AS dl_prb_utilization_pct,
         any_value(ul_prb_utilization_pct) AS ul_prb_utilization_pct,
         any_value(dl_throughput_mbps) AS dl_throughput_mbps, any_value(active_ue_count) AS active_ue_count,
         any_value(rrc_connected_avg) AS rrc_connected_avg, any_value(availability_pct) AS availability_pct,
         any_value(is_outage) AS is_outage, any_value(is_saturated) AS is_saturated
  FROM passing WHERE is_outage = false {window}
  GROUP BY cell_id, collection_timestamp
  HAVING count(DISTINCT [{counters}]::VARCHAR) = 1),
lagged AS (
  SELECT *,
    lag(dl_prb_utilization_pct, 1) OVER w AS prb_lag_1, lag(dl_prb_utilization_pct, 4) OVER w AS prb_lag_4,
    lag(dl_prb_utilization_pct, 8) OVER w AS prb_lag_8, lag(dl_prb_utilization_pct, 96) OVER w AS prb_lag_96,
    lag(dl_prb_utilization_pct, 672) OVER w AS prb_lag_672,
    avg(dl_prb_utilization_pct) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prb_roll_mean_1hr,
    stddev_samp(dl_prb_utilization_pct) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prb_roll_std_1hr,
    avg(dl_prb_utilization_pct) OVER (w ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING) AS prb_roll_mean_24hr,
    stddev_samp(dl_prb_utilization_pct) OVER (w ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING) AS prb_roll_std_24hr
  FROM feature_readings WINDOW w AS (PARTITION BY cell_id ORDER BY collection_timestamp)),
edges AS (SELECT DISTINCT cell_id, neighbor_cell_id FROM cell_neighbors WHERE cell_id <> neighbor_cell_id),
nb AS (
  SELECT e.cell_id, n.collection_timestamp, avg(n.prb_lag_1) AS neighbor_avg_prb_util_t1,
         max(n.prb_lag_1) AS neighbor_max_prb_util_t1
  FROM edges e JOIN lagged n ON n.cell_id = e.neighbor_cell_id GROUP BY ALL),
venues AS (SELECT DISTINCT cell_id, special_venue_id FROM topology),
features AS (
  SELECT l.*, nb.neighbor_avg_prb_util_t1, nb.neighbor_max_prb_util_t1,
    sin(2 * pi() * hour(l.collection_timestamp) / 24) AS hour_sin,
    cos(2 * pi() * hour(l.collection_timestamp) / 24) AS hour_cos,
    sin(2 * pi() * (dayofweek(l.collection_timestamp) + 1) / 7) AS dow_sin,
    cos(2 * pi() * (dayofweek(l.collection_timestamp) + 1) / 7) AS dow_cos,
    coalesce((SELECT (floor(epoch(min(c.event_start_ts))) - floor(epoch(l.collection_timestamp))) / 3600.0
              FROM calendar c WHERE c.venue_id = v.special_venue_id
                AND c.event_start_ts > l.collection_timestamp), -1.0) AS hours_to_next_event,
    'HIGH' AS confidence_tier, v.special_venue_id AS venue_id
  FROM lagged l LEFT JOIN nb USING (cell_id, collection_timestamp) LEFT JOIN venues v USING (cell_id)),
active AS (
  SELECT f.cell_id, f.collection_timestamp, c.event_id, c.surge_multiplier_estimate, c.expected_attendance,
         row_number() OVER (PARTITION BY f.cell_id, f.collection_timestamp
                            ORDER BY c.surge_multiplier_estimate DESC NULLS LAST, c.event_id) AS pick
  FROM features f JOIN calendar c ON c.venue_id = f.venue_id
   AND c.event_start_ts <= f.collection_timestamp AND f.collection_timestamp <= c.event_end_ts
   AND c.event_start_ts <= c.event_end_ts),
features_events AS (
  SELECT f.*, CAST(CASE WHEN a.event_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS active_event_flag,
         coalesce(CAST(a.surge_multiplier_estimate AS DOUBLE), 1.0) AS active_surge_multiplier,
         CAST(coalesce(a.expected_attendance, 0) AS INTEGER) AS active_attendance
  FROM features f LEFT JOIN (SELECT * FROM active WHERE pick = 1) a USING (cell_id, collection_timestamp))"""


BACKFILL_EVENT_FEATURES_SQL = f"""WITH {feature_ctes_sql()}
SELECT cell_id, collection_timestamp, active_event_flag, active_surge_multiplier, active_attendance
FROM features_events"""

PEAK_CELLS_SQL = f"""WITH {feature_ctes_sql()}
SELECT cell_id, max(ul_prb_utilization_pct) AS max_uplink_util, max(dl_prb_utilization_pct) AS max_downlink_util,
       count(*) AS records_per_tower
FROM features GROUP BY cell_id ORDER BY max_uplink_util DESC NULLS LAST, cell_id LIMIT 10"""

CONGESTION_TRAINING_ROWS_SQL = f"""WITH {feature_ctes_sql()}
SELECT cell_id, collection_timestamp, CAST(ul_prb_utilization_pct AS DOUBLE) AS ul_prb_utilization_pct,
       CAST(ul_prb_utilization_pct AS DOUBLE) - CAST(prb_lag_1 AS DOUBLE) AS velocity,
       (CAST(ul_prb_utilization_pct AS DOUBLE) - CAST(prb_lag_1 AS DOUBLE))
         - (CAST(prb_lag_1 AS DOUBLE) - CAST(prb_lag_4 AS DOUBLE)) AS acceleration,
       active_event_flag, active_surge_multiplier, hour_sin, hour_cos, CAST(0.0 AS DOUBLE) AS label
FROM features_events WHERE ul_prb_utilization_pct <= 100 AND dl_prb_utilization_pct <= 100"""

CELL_FEATURE_LOOKUP_SQL = f"""WITH {feature_ctes_sql()}
SELECT cell_id, collection_timestamp, market, dl_prb_utilization_pct, ul_prb_utilization_pct,
       active_surge_multiplier, active_attendance, hours_to_next_event
FROM features_events WHERE confidence_tier = 'HIGH' AND active_event_flag = 1"""

FORECAST_SPLITS_SQL = f"""WITH {feature_ctes_sql()}
SELECT cell_id, collection_timestamp,
       CASE WHEN collection_timestamp < TIMESTAMP '2024-03-05 06:00:00' THEN 'train'
            WHEN collection_timestamp < TIMESTAMP '2024-03-06 03:00:00' THEN 'validation'
            ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY collection_timestamp) AS n FROM features)
WHERE n > 672"""
