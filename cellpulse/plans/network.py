"""Topology, neighbor-list and time-series reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions import timefeat
from cellpulse.operators import spatial, timeseries
from cellpulse.operators.joins import small_side
from cellpulse.plans.common import (CURATION_CTE_SQL, passing_readings, topology, unique_passing,
                                    use_utc)
from cellpulse.sources.tables import INPUT_TABLES, read_table, table_exists

GRID_START = "2024-02-22 00:15:00"
GRID_END = "2024-03-07 00:00:00"


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_neighbors")


def nearest_cells(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Each cell's ``k`` nearest other cells across all markets."""
    return spatial.nearest_cells(topology(spark, base_dir), k)


def missing_neighbor_relations(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Nearest cells not configured as neighbors (direction matters)."""
    near = spatial.nearest_cells(topology(spark, base_dir), k)
    configured = _edges(spark, base_dir).select("cell_id", "neighbor_cell_id").distinct()
    return near.join(configured, ["cell_id", "neighbor_cell_id"], "left_anti").select(
        "cell_id", "rank", "neighbor_cell_id", "distance_km")


def neighbor_relation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured relations with repeats, self, unknown and missing-reverse flags."""
    return spatial.relation_audit(_edges(spark, base_dir), topology(spark, base_dir))


def market_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market: cells, sites, venue cells and technologies; sorted by market."""
    topo = topology(spark, base_dir)
    return (topo.groupBy("market")
            .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("site_id").alias("sites"),
                 F.count("special_venue_id").alias("venue_cells"),
                 F.count_distinct("carrier_technology").alias("technologies"))
            .orderBy(F.col("market").asc_nulls_last()))


def missing_readings(spark: SparkSession, base_dir: str, start: str = GRID_START,
                     end: str = GRID_END, step: str = "15 minutes") -> DataFrame:
    """Expected quarter-hour readings of topology cells that never arrived."""
    use_utc(spark)
    cells = topology(spark, base_dir).select("cell_id").distinct()
    grid = timeseries.expected_grid(cells, start, end, step)
    return timeseries.missing_points(grid, passing_readings(spark, base_dir))


def saturation_episodes(spark: SparkSession, base_dir: str, max_gap_minutes: int = 15) -> DataFrame:
    """Runs of consecutive saturated readings per cell (outages kept)."""
    rows = unique_passing(spark, base_dir, drop_outages=False)
    return timeseries.runs(rows, "is_saturated", max_gap_minutes * 60).select(
        "cell_id", "episode_start", "episode_end", "readings", "max_dl")


def expected_dl_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline DL load per reading from venue type, hour and weekday, with residual."""
    rows = passing_readings(spark, base_dir).drop("file_name")
    kinds = (topology(spark, base_dir).select("cell_id", "venue_type")
             .dropDuplicates(["cell_id"]))
    # Dealt first, repeats are looked for within one partition; before the shuffle a task would hold all it reads.
    known = rows.join(small_side(kinds), "cell_id", "inner").repartition("cell_id", "collection_timestamp").distinct()
    expected = timefeat.expected_dl_load(F.col("venue_type"), F.col("collection_timestamp"))
    return known.select("cell_id", "collection_timestamp", "venue_type", "dl_prb_utilization_pct",
                        expected.alias("expected_dl_pct")).withColumn(
        "residual", F.col("dl_prb_utilization_pct") - F.col("expected_dl_pct"))


def table_row_counts(spark: SparkSession, base_dir: str, tables=None) -> DataFrame:
    """Rows per input table; an absent table counts as empty.

    Counts are footer-level aggregates of each Parquet scan (no column is
    read); the per-table counts are combined into one small DataFrame.
    """
    tables = list(tables or INPUT_TABLES)
    parts = []
    for name in tables:
        if table_exists(spark, base_dir, name):
            n = read_table(spark, base_dir, name).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            n = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(n.select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("row_count") == 0)


# DuckDB statements of what the reports above return, for cross-checks.
_HAVERSINE_SQL = """2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

NEAREST_CELLS_SQL = f"""WITH c AS (SELECT DISTINCT cell_id, latitude, longitude FROM topology),
p AS (SELECT a.cell_id, b.cell_id AS neighbor_cell_id,
             {_HAVERSINE_SQL.format(lat1='a.latitude', lon1='a.longitude', lat2='b.latitude', lon2='b.longitude')} AS distance_km
      FROM c a JOIN c b ON a.cell_id <> b.cell_id)
SELECT cell_id, CAST(rank AS INTEGER) AS rank, neighbor_cell_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY distance_km, neighbor_cell_id) AS rank FROM p)
WHERE rank <= 6"""

MISSING_NEIGHBOR_RELATIONS_SQL = f"""WITH n AS ({NEAREST_CELLS_SQL})
SELECT n.cell_id, n.rank, n.neighbor_cell_id, n.distance_km FROM n
WHERE NOT EXISTS (SELECT 1 FROM cell_neighbors e
                  WHERE e.cell_id = n.cell_id AND e.neighbor_cell_id = n.neighbor_cell_id)"""

NEIGHBOR_RELATION_AUDIT_SQL = f"""WITH pairs AS (
  SELECT cell_id, neighbor_cell_id, count(*) AS copies FROM cell_neighbors GROUP BY ALL),
t AS (SELECT DISTINCT cell_id, latitude, longitude FROM topology)
SELECT p.cell_id, p.neighbor_cell_id, p.copies, p.cell_id = p.neighbor_cell_id AS is_self,
       s.cell_id IS NOT NULL AS source_known, d.cell_id IS NOT NULL AS neighbor_known,
       EXISTS (SELECT 1 FROM pairs r WHERE r.cell_id = p.neighbor_cell_id
               AND r.neighbor_cell_id = p.cell_id) AS reverse_present,
       CASE WHEN s.cell_id IS NOT NULL AND d.cell_id IS NOT NULL THEN
         {_HAVERSINE_SQL.format(lat1='s.latitude', lon1='s.longitude', lat2='d.latitude', lon2='d.longitude')} END AS distance_km
FROM pairs p LEFT JOIN t s ON s.cell_id = p.cell_id LEFT JOIN t d ON d.cell_id = p.neighbor_cell_id"""

MARKET_INVENTORY_SQL = """SELECT market, count(*) AS cells, count(DISTINCT site_id) AS sites,
       count(special_venue_id) AS venue_cells, count(DISTINCT carrier_technology) AS technologies
FROM topology GROUP BY market ORDER BY market NULLS LAST"""

MISSING_READINGS_SQL = f"""WITH {CURATION_CTE_SQL},
grid AS (SELECT c.cell_id, g.ts AS collection_timestamp
         FROM (SELECT DISTINCT cell_id FROM topology) c,
              generate_series(TIMESTAMP '{GRID_START}', TIMESTAMP '{GRID_END}', INTERVAL 15 MINUTE) g(ts))
SELECT g.cell_id, g.collection_timestamp FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM passing p WHERE p.cell_id = g.cell_id
                  AND p.collection_timestamp = g.collection_timestamp)"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {name}"
    for name in INPUT_TABLES)

_COUNTER_LIST_SQL = ", ".join(["dl_prb_utilization_pct", "ul_prb_utilization_pct", "dl_throughput_mbps",
                               "active_ue_count", "rrc_connected_avg", "volte_sessions_active",
                               "handover_success_rate", "cqi_mean", "sinr_mean_db", "availability_pct"])

SATURATION_EPISODES_SQL = f"""WITH {CURATION_CTE_SQL},
u AS (SELECT cell_id, collection_timestamp, any_value(is_saturated) AS s,
             any_value(dl_prb_utilization_pct) AS dl
      FROM passing GROUP BY cell_id, collection_timestamp
      HAVING count(DISTINCT [{_COUNTER_LIST_SQL}]::VARCHAR) = 1),
m AS (SELECT *, CASE WHEN s AND NOT coalesce(lag(s) OVER w AND
                     epoch(collection_timestamp) - epoch(lag(collection_timestamp) OVER w) <= 900, false)
                THEN 1 ELSE 0 END AS st
      FROM u WINDOW w AS (PARTITION BY cell_id ORDER BY collection_timestamp)),
r AS (SELECT *, sum(st) OVER (PARTITION BY cell_id ORDER BY collection_timestamp
                              ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT cell_id, min(collection_timestamp) AS episode_start, max(collection_timestamp) AS episode_end,
       count(*) AS readings, max(dl) AS max_dl
FROM r WHERE s GROUP BY cell_id, run"""

EXPECTED_DL_LOAD_SQL = f"""WITH {CURATION_CTE_SQL},
k AS (SELECT DISTINCT cell_id, venue_type FROM topology),
d AS (SELECT DISTINCT p.cell_id, p.collection_timestamp, p.collection_date, p.enb_id, p.market, p.technology,
             p.frequency_band, {', '.join('p.' + c for c in _COUNTER_LIST_SQL.split(', '))},
             p.is_outage, p.is_saturated, k.venue_type
      FROM passing p JOIN k USING (cell_id)),
e AS (SELECT *, round(least(100.0, greatest(0.1,
        (CASE venue_type WHEN 'Dense Urban' THEN 62.0 WHEN 'Urban' THEN 45.0
                         WHEN 'Special Venue' THEN 40.0 WHEN 'Suburban' THEN 28.0 ELSE 12.0 END)
        * (0.55 + 0.45 * sin(pi() * (hour(collection_timestamp) - 4) / 20.0))
        * (CASE WHEN dayofweek(collection_timestamp) IN (0, 6) THEN 0.72
                WHEN dayofweek(collection_timestamp) IN (1, 5) THEN 0.88 ELSE 1.0 END))), 2) AS expected_dl_pct
      FROM d)
SELECT cell_id, collection_timestamp, venue_type, dl_prb_utilization_pct, expected_dl_pct,
       dl_prb_utilization_pct - expected_dl_pct AS residual FROM e"""
