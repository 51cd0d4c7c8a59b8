"""How events load venue cells and their neighbors, and reading-event pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import events as ev
from cellpulse.operators.features import clean_edges
from cellpulse.operators.intervals import DayIndex
from cellpulse.operators.joins import small_side
from cellpulse.plans.calendar import calendar
from cellpulse.plans.common import feature_readings, topology
from cellpulse.sources.tables import read_table

TS = "collection_timestamp"
DL = "dl_prb_utilization_pct"
BASELINE_SHIFT = "INTERVAL 7 DAYS"


def _venue_cells(topo: DataFrame) -> DataFrame:
    return (topo.select("cell_id", F.col("special_venue_id").alias("cell_venue"))
            .dropDuplicates(["cell_id"]))


def _windows_per_cell(event_cells: DataFrame) -> DataFrame:
    """(event, cell) pairs with their during and baseline intervals, by blocks of days."""
    during = event_cells.select("event_id", "cell_id", F.lit("during").alias("kind"),
                                F.col("event_start_ts").alias("lo"), F.col("event_end_ts").alias("hi"))
    base = event_cells.select("event_id", "cell_id", F.lit("baseline").alias("kind"),
                              (F.col("event_start_ts") - F.expr(BASELINE_SHIFT)).alias("lo"),
                              (F.col("event_end_ts") - F.expr(BASELINE_SHIFT)).alias("hi"))
    return ev.by_day(during.unionByName(base), "lo", "hi")


def _readings_in_windows(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Readings inside each (event, cell, kind) interval.

    Intervals are found by cell and day.
    """
    found = DayIndex.of(windows.withColumnRenamed("cell_id", "window_cell"), "window_cell").matches(
        readings.select("cell_id", TS, DL), "cell_id", F.to_date(TS))
    return found.where((F.col("lo") <= F.col(TS)) & (F.col(TS) <= F.col("hi"))).select("event_id", "cell_id", "kind", DL)


def _uplift_columns(grouped):
    during = F.col("kind") == "during"
    base = F.col("kind") == "baseline"
    return grouped.agg(
        F.count_if(during).alias("readings_during"),
        F.avg(F.when(during, F.col(DL))).alias("mean_dl_during"),
        F.count_if(base).alias("readings_baseline"),
        F.avg(F.when(base, F.col(DL))).alias("mean_dl_baseline"))


def _with_ratio(df: DataFrame) -> DataFrame:
    b = F.col("mean_dl_baseline")
    return df.filter(F.col("readings_during") > 0).withColumn(
        "uplift", F.when(b.isNotNull() & (b != 0), F.col("mean_dl_during") / b))


def event_load_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean DL of each venue cell during each event versus one week earlier."""
    cal = ev.valid_events(calendar(spark, base_dir))
    cells = _venue_cells(topology(spark, base_dir))
    event_cells = cal.join(small_side(cells), cal["venue_id"] == cells["cell_venue"], "inner")
    hits = _readings_in_windows(feature_readings(spark, base_dir), _windows_per_cell(event_cells))
    out = _uplift_columns(hits.groupBy("event_id", "cell_id"))
    return _with_ratio(out).select("event_id", "cell_id", "readings_during", "mean_dl_during",
                                   "readings_baseline", "mean_dl_baseline", "uplift")


def neighbor_event_spillover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled DL of the venue cells' configured neighbors during events vs a week before."""
    topo = topology(spark, base_dir)
    cal = ev.valid_events(calendar(spark, base_dir))
    cells = _venue_cells(topo)
    venue_cells = cal.join(small_side(cells), cal["venue_id"] == cells["cell_venue"], "inner") \
        .select("event_id", "venue_id", "event_start_ts", "event_end_ts",
                F.col("cell_id").alias("venue_cell"))
    edges = clean_edges(read_table(spark, base_dir, "cell_neighbors"))
    spill = (venue_cells.join(edges, venue_cells["venue_cell"] == edges["cell_id"], "inner")
             .select("event_id", "venue_id", "event_start_ts", "event_end_ts",
                     F.col("neighbor_cell_id").alias("cell_id")).distinct())
    known = cells.select(F.col("cell_id").alias("_c"), F.col("cell_venue").alias("_cv"))
    spill = (spill.join(known, spill["cell_id"] == known["_c"], "inner")
             .filter(F.col("_cv").isNull() | (F.col("_cv") != F.col("venue_id")))
             .drop("_c", "_cv"))
    counts = spill.groupBy("event_id").agg(F.count(F.lit(1)).alias("spill_cells"))
    hits = _readings_in_windows(feature_readings(spark, base_dir), _windows_per_cell(spill))
    pooled = _with_ratio(_uplift_columns(hits.groupBy("event_id")))
    return pooled.join(counts, "event_id", "inner").select(
        "event_id", "spill_cells", "readings_during", "mean_dl_during", "readings_baseline",
        "mean_dl_baseline", "uplift")


def _venue_feature_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.venue_readings(feature_readings(spark, base_dir), topology(spark, base_dir))


def readings_with_venue_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading paired with every event at its venue, with hours until start."""
    pairs = ev.venue_event_pairs(_venue_feature_readings(spark, base_dir), calendar(spark, base_dir))
    return pairs.select("cell_id", TS, "event_id", "hours_until_start")


def readings_during_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading taken while an event ran at its venue, one row per event."""
    hits = ev.readings_in_events(_venue_feature_readings(spark, base_dir), calendar(spark, base_dir))
    return hits.select("cell_id", TS, F.col("ev_event_id").alias("event_id"),
                       F.col("ev_surge_multiplier_estimate").alias("surge_multiplier_estimate"),
                       F.col("ev_expected_attendance").alias("expected_attendance"), DL)


def _impact_sql() -> str:
    from cellpulse.plans.features import feature_ctes_sql
    return feature_ctes_sql()


READINGS_DURING_EVENTS_SQL = f"""WITH {_impact_sql()}
SELECT f.cell_id, f.collection_timestamp, c.event_id, c.surge_multiplier_estimate, c.expected_attendance,
       f.dl_prb_utilization_pct
FROM features f JOIN calendar c ON c.venue_id = f.venue_id
 AND c.event_start_ts <= f.collection_timestamp AND f.collection_timestamp <= c.event_end_ts"""

READINGS_WITH_VENUE_EVENTS_SQL = f"""WITH {_impact_sql()}
SELECT f.cell_id, f.collection_timestamp, c.event_id,
       CASE WHEN c.event_id IS NOT NULL
                 AND floor(epoch(c.event_start_ts)) - floor(epoch(f.collection_timestamp)) > 0
            THEN (floor(epoch(c.event_start_ts)) - floor(epoch(f.collection_timestamp))) / 3600.0
            ELSE -1.0 END AS hours_until_start
FROM features f LEFT JOIN (SELECT * FROM calendar WHERE venue_id IS NOT NULL) c ON c.venue_id = f.venue_id"""

_WINDOWS_SQL = """
  SELECT x.event_id, x.cell_id, 'during' AS kind, r.dl_prb_utilization_pct
  FROM {pairs} x JOIN feature_readings r ON r.cell_id = x.cell_id
   AND x.event_start_ts <= r.collection_timestamp AND r.collection_timestamp <= x.event_end_ts
  UNION ALL
  SELECT x.event_id, x.cell_id, 'baseline', r.dl_prb_utilization_pct
  FROM {pairs} x JOIN feature_readings r ON r.cell_id = x.cell_id
   AND x.event_start_ts - INTERVAL 7 DAY <= r.collection_timestamp
   AND r.collection_timestamp <= x.event_end_ts - INTERVAL 7 DAY"""

_UPLIFT_COLUMNS_SQL = """count(*) FILTER (WHERE kind = 'during') AS readings_during,
       avg(dl_prb_utilization_pct) FILTER (WHERE kind = 'during') AS mean_dl_during,
       count(*) FILTER (WHERE kind = 'baseline') AS readings_baseline,
       avg(dl_prb_utilization_pct) FILTER (WHERE kind = 'baseline') AS mean_dl_baseline"""

EVENT_LOAD_UPLIFT_SQL = f"""WITH {_impact_sql()},
valid AS (SELECT * FROM calendar WHERE venue_id IS NOT NULL AND event_start_ts <= event_end_ts),
pairs AS (SELECT v.event_id, t.cell_id, v.event_start_ts, v.event_end_ts
          FROM valid v JOIN venues t ON t.special_venue_id = v.venue_id),
hits AS ({_WINDOWS_SQL.format(pairs='pairs')}),
g AS (SELECT event_id, cell_id, {_UPLIFT_COLUMNS_SQL} FROM hits GROUP BY event_id, cell_id)
SELECT *, CASE WHEN mean_dl_baseline IS NOT NULL AND mean_dl_baseline <> 0
               THEN mean_dl_during / mean_dl_baseline END AS uplift
FROM g WHERE readings_during > 0"""

NEIGHBOR_EVENT_SPILLOVER_SQL = f"""WITH {_impact_sql()},
valid AS (SELECT * FROM calendar WHERE venue_id IS NOT NULL AND event_start_ts <= event_end_ts),
spill AS (SELECT DISTINCT v.event_id, v.event_start_ts, v.event_end_ts, e.neighbor_cell_id AS cell_id
          FROM valid v JOIN venues t ON t.special_venue_id = v.venue_id
          JOIN edges e ON e.cell_id = t.cell_id
          JOIN venues n ON n.cell_id = e.neighbor_cell_id
          WHERE n.special_venue_id IS NULL OR n.special_venue_id <> v.venue_id),
hits AS ({_WINDOWS_SQL.format(pairs='spill')}),
g AS (SELECT event_id, {_UPLIFT_COLUMNS_SQL} FROM hits GROUP BY event_id),
counts AS (SELECT event_id, count(*) AS spill_cells FROM spill GROUP BY event_id)
SELECT g.event_id, counts.spill_cells, readings_during, mean_dl_during, readings_baseline, mean_dl_baseline,
       CASE WHEN mean_dl_baseline IS NOT NULL AND mean_dl_baseline <> 0
            THEN mean_dl_during / mean_dl_baseline END AS uplift
FROM g JOIN counts USING (event_id) WHERE readings_during > 0"""
