"""Event calendar jobs: sync, demo injection, lookups and event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions import parsing
from cellpulse.operators import events as ev
from cellpulse.plans.common import topology, use_utc
from cellpulse.session import work_dir
from cellpulse.sources import files, sinks
from cellpulse.sources.tables import read_table

SYNC_DATE = "2024-03-06"
DEMO_AS_OF = "2024-03-06 20:00:00"


def event_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "event_feed")


def calendar(spark: SparkSession, base_dir: str, batch_date: str | None = None) -> DataFrame:
    """The calendar after every delivered batch (or those up to ``batch_date``)."""
    use_utc(spark)
    return ev.calendar_as_of(event_feed(spark, base_dir), batch_date)


def sync_event_batch(spark: SparkSession, base_dir: str, batch_date: str = SYNC_DATE) -> DataFrame:
    """Archive, publish and merge one batch; returns the calendar after it."""
    use_utc(spark)
    root = work_dir(spark, "event-sync")
    sync_day(spark, event_feed(spark, base_dir), batch_date, root)
    return spark.read.parquet(f"{root}/events_calendar")


def sync_day(spark: SparkSession, feed: DataFrame, batch_date: str, root: str) -> int:
    """Sync a batch into the tables under ``root``; a new calendar starts from the earlier batches."""
    path = f"{root}/events_calendar"
    if not files.path_exists(spark, path):
        earlier = feed.filter(F.col("batch_date") < F.lit(batch_date).cast("date"))
        sinks.replace(ev.calendar_as_of(earlier), path)
    return run_event_sync(spark, feed, batch_date, path, f"{root}/event_archive", f"{root}/event_outbox")


def run_event_sync(spark: SparkSession, feed: DataFrame, batch_date: str, calendar_path: str,
                   archive_root: str, outbox_root: str, publish_options: dict | None = None) -> int:
    """Nightly sync of one batch: archive it, publish it, merge it.

    The batch is archived as JSON under year/month/day, published as one
    JSON message per row (in a folder of its own below ``outbox_root``), and
    kept beside the calendar, which is then rebuilt from all batches in date
    order. So rerunning any batch, however old, changes nothing, and a run that
    breaks off while the calendar is replaced is mended by the next one. A
    calendar that was there before the first sync counts as the earliest batch.
    Returns the calendar size after the merge.
    """
    use_utc(spark)
    batch = feed.filter(F.col("batch_date") == F.lit(batch_date).cast("date"))
    files.archive_json(batch.drop("batch_date"), archive_root, batch_date)
    files.publish_json(batch, f"{outbox_root.rstrip('/')}/{batch_date}", publish_options)
    kept = calendar_path.rstrip("/") + ".batches"
    started = files.path_exists(spark, kept) and not spark.read.schema(feed.schema).parquet(kept).isEmpty()
    if not started and files.path_exists(spark, calendar_path):
        batch = batch.unionByName(ev.as_first_batch(spark.read.parquet(calendar_path), feed.schema))
    sinks.replace_partitions(batch, kept, ["batch_date"])
    sinks.replace(ev.calendar_as_of(spark.read.schema(feed.schema).parquet(kept)), calendar_path)
    return spark.read.parquet(calendar_path).count()


def _smallest_venue(topo: DataFrame) -> DataFrame:
    return topo.agg(F.min("special_venue_id").alias("venue_id"))


def mega_event_calendar(spark: SparkSession, base_dir: str, as_of: str = DEMO_AS_OF,
                        venue_id: str | None = None) -> DataFrame:
    """The full calendar plus the demo mega event at a venue around ``as_of``."""
    cal = calendar(spark, base_dir)
    as_of_col = F.lit(as_of).cast("timestamp")
    if venue_id is None:
        venue = _smallest_venue(topology(spark, base_dir)).first()["venue_id"]
    else:
        venue = venue_id
    return ev.inject_event(cal, F.lit(venue).cast("string"), as_of_col)


def inject_mega_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar with the demo mega event inserted (replacing an earlier one)."""
    return mega_event_calendar(spark, base_dir)


def active_events_at(spark: SparkSession, base_dir: str, as_of: str = DEMO_AS_OF) -> DataFrame:
    """Calendar events in progress at ``as_of``, both ends included."""
    cal = mega_event_calendar(spark, base_dir, as_of)
    return ev.active_at(cal, F.lit(as_of).cast("timestamp"))


def cell_active_event(spark: SparkSession, base_dir: str, as_of: str = DEMO_AS_OF,
                      cell_id: str | None = None) -> DataFrame:
    """Name and surge of the strongest event active at one cell's venue."""
    topo = topology(spark, base_dir)
    if cell_id is None:
        smallest = _smallest_venue(topo)
        cell = (topo.join(smallest, topo["special_venue_id"] == smallest["venue_id"])
                .agg(F.min("cell_id").alias("c")))
        cell_id = cell.first()["c"]
    cal = mega_event_calendar(spark, base_dir, as_of)
    active = ev.active_at(ev.valid_events(cal), F.lit(as_of).cast("timestamp"))
    cell_row = (topo.filter(F.col("cell_id") == F.lit(cell_id))
                .select("cell_id", F.col("special_venue_id").alias("_venue")).limit(1))
    pairs = cell_row.join(active, cell_row["_venue"] == active["venue_id"], "inner")
    order = [F.col("surge_multiplier_estimate").desc_nulls_last(), F.col("event_id").asc()]
    return pairs.orderBy(*order).limit(1).select("cell_id", "event_id", "event_name",
                                                 "surge_multiplier_estimate")


def event_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: events, mean attendance, mean surge; largest first."""
    cal = calendar(spark, base_dir)
    return (cal.groupBy("event_category")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("expected_attendance").alias("avg_attendance"),
                 F.avg("surge_multiplier_estimate").alias("avg_surge"))
            .orderBy(F.col("events").desc(), F.col("event_category").asc_nulls_last()))


def venue_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct special venues with their cell count and smallest market."""
    topo = topology(spark, base_dir)
    return (topo.filter(F.col("special_venue_id").isNotNull())
            .groupBy(F.col("special_venue_id").alias("venue_id"))
            .agg(F.count(F.lit(1)).alias("venue_cells"), F.min("market").alias("market")))


def overlapping_venue_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of events at the same venue with intersecting intervals."""
    return ev.overlapping_pairs(calendar(spark, base_dir))


def event_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event id: deliveries, batches, first and last batch, distinct starts."""
    use_utc(spark)
    feed = event_feed(spark, base_dir)
    start = parsing.utc_timestamp("event_start_ts")
    hist = feed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_date").alias("batches"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
        F.count_distinct(start).alias("distinct_starts"))
    ids = ev.calendar_as_of(feed).select(F.col("event_id").alias("_id"), F.lit(True).alias("_in"))
    return (hist.join(ids, hist["event_id"] == ids["_id"], "left")
            .select("event_id", "deliveries", "batches", "first_batch_date", "last_batch_date",
                    "distinct_starts", F.coalesce("_in", F.lit(False)).alias("in_calendar")))


def _ts_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?$') "
            f"THEN coalesce(try_strptime({col}, '%Y-%m-%dT%H:%M:%S'), "
            f"try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%f')) END")


def calendar_cte_sql(batch_date: str | None = None) -> str:
    """DuckDB statement of the calendar replay, as a CTE named ``calendar``."""
    where = f"WHERE batch_date <= DATE '{batch_date}'" if batch_date else ""
    return f"""typed_feed AS (
  SELECT event_id, batch_date, venue_id, event_name, event_category,
         TRY_CAST(expected_attendance AS INTEGER) AS expected_attendance,
         {_ts_sql('event_start_ts')} AS event_start_ts, {_ts_sql('event_end_ts')} AS event_end_ts,
         CAST(surge_multiplier_estimate AS FLOAT) AS surge_multiplier_estimate
  FROM event_feed {where}),
accepted AS (SELECT * FROM typed_feed QUALIFY count(*) OVER (PARTITION BY event_id, batch_date) = 1),
first_rows AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_date) = 1),
last_rows AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_date DESC) = 1),
calendar AS (
  SELECT f.event_id, f.venue_id, f.event_name, f.event_category, l.expected_attendance,
         l.event_start_ts, l.event_end_ts, l.surge_multiplier_estimate
  FROM first_rows f JOIN last_rows l USING (event_id))"""


SYNC_EVENT_BATCH_SQL = f"WITH {calendar_cte_sql(SYNC_DATE)} SELECT * FROM calendar"

EVENT_CATEGORY_SUMMARY_SQL = f"""WITH {calendar_cte_sql()}
SELECT event_category, count(*) AS events, avg(expected_attendance) AS avg_attendance,
       avg(surge_multiplier_estimate) AS avg_surge
FROM calendar GROUP BY event_category ORDER BY events DESC, event_category"""

OVERLAPPING_VENUE_EVENTS_SQL = f"""WITH {calendar_cte_sql()},
v AS (SELECT * FROM calendar WHERE venue_id IS NOT NULL AND event_start_ts IS NOT NULL
      AND event_end_ts IS NOT NULL AND event_start_ts <= event_end_ts)
SELECT a.venue_id, a.event_id AS event_id_a, b.event_id AS event_id_b,
       greatest(a.event_start_ts, b.event_start_ts) AS overlap_start,
       least(a.event_end_ts, b.event_end_ts) AS overlap_end
FROM v a JOIN v b ON a.venue_id = b.venue_id AND a.event_id < b.event_id
WHERE greatest(a.event_start_ts, b.event_start_ts) <= least(a.event_end_ts, b.event_end_ts)"""

VENUE_LIST_SQL = """SELECT special_venue_id AS venue_id, count(*) AS venue_cells, min(market) AS market
FROM topology WHERE special_venue_id IS NOT NULL GROUP BY special_venue_id"""

EVENT_REVISION_HISTORY_SQL = f"""WITH {calendar_cte_sql()}
SELECT f.event_id, count(*) AS deliveries, count(DISTINCT batch_date) AS batches,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       count(DISTINCT {_ts_sql('f.event_start_ts')}) AS distinct_starts,
       bool_or(c.event_id IS NOT NULL) AS in_calendar
FROM event_feed f LEFT JOIN (SELECT event_id FROM calendar) c ON f.event_id = c.event_id
GROUP BY f.event_id"""

_MEGA_CTE_SQL = f"""{calendar_cte_sql()},
mega AS (
  SELECT * FROM calendar WHERE event_id IS DISTINCT FROM 'MOCK-EVNT-01'
  UNION ALL
  SELECT 'MOCK-EVNT-01', (SELECT min(special_venue_id) FROM topology), 'Kukui Chaos Mega-Concert',
         'Concert', 55000, TIMESTAMP '{DEMO_AS_OF}' - INTERVAL 1 HOUR,
         TIMESTAMP '{DEMO_AS_OF}' + INTERVAL 3 HOUR, CAST(2.5 AS FLOAT))"""

INJECT_MEGA_EVENT_SQL = f"WITH {_MEGA_CTE_SQL} SELECT * FROM mega"

ACTIVE_EVENTS_AT_SQL = f"""WITH {_MEGA_CTE_SQL}
SELECT * FROM mega WHERE event_start_ts <= TIMESTAMP '{DEMO_AS_OF}'
                     AND TIMESTAMP '{DEMO_AS_OF}' <= event_end_ts"""

CELL_ACTIVE_EVENT_SQL = f"""WITH {_MEGA_CTE_SQL},
cell AS (SELECT min(cell_id) AS cell_id FROM topology
         WHERE special_venue_id = (SELECT min(special_venue_id) FROM topology)),
venue AS (SELECT DISTINCT t.cell_id, t.special_venue_id FROM topology t JOIN cell USING (cell_id))
SELECT v.cell_id, m.event_id, m.event_name, m.surge_multiplier_estimate
FROM venue v JOIN mega m ON m.venue_id = v.special_venue_id
WHERE m.event_start_ts <= TIMESTAMP '{DEMO_AS_OF}' AND TIMESTAMP '{DEMO_AS_OF}' <= m.event_end_ts
  AND m.event_start_ts <= m.event_end_ts
ORDER BY m.surge_multiplier_estimate DESC NULLS LAST, m.event_id LIMIT 1"""
