"""Jobs on DL load for operations and planning: anomalies, relief for saturated cells, upgrade dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators import load
from cellpulse.plans.common import CURATION_CTE_SQL, topology, unique_passing
from cellpulse.plans.features import feature_ctes_sql
from cellpulse.sources.sinks import stored
from cellpulse.sources.tables import read_table


def load_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings far from their cell's own load at that hour in the week before."""
    return load.load_anomalies(unique_passing(spark, base_dir, drop_outages=True))


def saturation_relief(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every saturated reading, the neighbor that could take most of its load."""
    readings = unique_passing(spark, base_dir, drop_outages=False).select(
        *load.KEY, load.DL, "is_outage", "is_saturated")
    return load.relief_neighbors(stored(readings, "load-readings"), read_table(spark, base_dir, "cell_neighbors"),
                                 topology(spark, base_dir))


def cell_capacity_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's busy-hour trend and the days until it saturates."""
    return load.capacity_outlook(unique_passing(spark, base_dir, drop_outages=True))


# DuckDB statements of what the jobs return, for cross-checks.
LOAD_ANOMALIES_SQL = f"""WITH {feature_ctes_sql()},
judged AS (
  SELECT r.cell_id, r.collection_timestamp, r.dl_prb_utilization_pct, count(*) AS baseline_readings,
         avg(b.dl_prb_utilization_pct) AS baseline_mean, stddev_samp(b.dl_prb_utilization_pct) AS baseline_std
  FROM feature_readings r JOIN feature_readings b ON b.cell_id = r.cell_id
   AND hour(b.collection_timestamp) = hour(r.collection_timestamp)
   AND b.collection_date >= r.collection_date - 7 AND b.collection_date < r.collection_date
  GROUP BY ALL)
SELECT *, (dl_prb_utilization_pct - baseline_mean) / baseline_std AS score FROM judged
WHERE baseline_readings >= 14 AND baseline_std > 1e-6
  AND abs((dl_prb_utilization_pct - baseline_mean) / baseline_std) > 3"""

SATURATION_RELIEF_SQL = f"""WITH {CURATION_CTE_SQL},
readings AS (
  SELECT cell_id, collection_timestamp, any_value(dl_prb_utilization_pct) AS dl, any_value(is_outage) AS is_outage,
         any_value(is_saturated) AS is_saturated
  FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM passing)
  GROUP BY cell_id, collection_timestamp HAVING count(*) = 1),
candidates AS (
  SELECT s.cell_id, s.collection_timestamp, n.cell_id AS relief_cell_id, n.dl AS relief_dl_pct,
         t.capacity * (1 - n.dl::DOUBLE / 100) AS spare_mbps
  FROM readings s
  JOIN (SELECT DISTINCT cell_id, neighbor_cell_id FROM cell_neighbors WHERE cell_id <> neighbor_cell_id) e USING (cell_id)
  JOIN (SELECT DISTINCT cell_id, max_dl_capacity_mbps::DOUBLE AS capacity FROM topology) t ON t.cell_id = e.neighbor_cell_id
  JOIN readings n ON n.cell_id = e.neighbor_cell_id AND n.collection_timestamp = s.collection_timestamp
  WHERE s.is_saturated AND NOT n.is_outage AND NOT n.is_saturated),
best AS (
  SELECT *, count(*) OVER (PARTITION BY cell_id, collection_timestamp) AS candidates
  FROM candidates
  QUALIFY row_number() OVER (PARTITION BY cell_id, collection_timestamp ORDER BY spare_mbps DESC, relief_cell_id) = 1)
SELECT s.cell_id, s.collection_timestamp, s.dl AS dl_prb_utilization_pct, coalesce(b.candidates, 0) AS candidates,
       b.relief_cell_id, b.relief_dl_pct, b.spare_mbps
FROM readings s LEFT JOIN best b USING (cell_id, collection_timestamp) WHERE s.is_saturated"""

CELL_CAPACITY_OUTLOOK_SQL = f"""WITH {feature_ctes_sql()},
hours AS (
  SELECT cell_id, collection_date, hour(collection_timestamp) AS hour, avg(dl_prb_utilization_pct) AS mean
  FROM feature_readings GROUP BY ALL),
dates AS (
  SELECT cell_id, collection_date, max(mean) AS busy, date_diff('day', DATE '2000-01-01', collection_date) AS day
  FROM hours GROUP BY cell_id, collection_date HAVING count(*) = 24),
lines AS (
  SELECT cell_id, count(*) AS days, max(collection_date) AS last_date,
         regr_intercept(busy, day) + regr_slope(busy, day) * max(day) AS current_load, regr_slope(busy, day) AS slope
  FROM dates GROUP BY cell_id HAVING count(*) >= 7)
SELECT cell_id, days, last_date, current_load, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS daily_change,
       CASE WHEN current_load >= 80 THEN 0 WHEN slope >= 1e-9 THEN (80 - current_load) / slope END AS days_to_saturation
FROM lines"""
