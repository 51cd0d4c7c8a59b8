"""Batch views of the stream jobs over stored message tables.

The functions apply the exact transforms the streaming queries run, to a
static table of messages: used for backfills, reconciliation and reports
on the live tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cellpulse.functions import parsing
from cellpulse.operators import events as ev
from cellpulse.operators.joins import dealt_by, small_side
from cellpulse.plans.calendar import DEMO_AS_OF, mega_event_calendar
from cellpulse.plans.common import passing_readings, topology, use_utc
from cellpulse.session import work_dir
from cellpulse.sources.sinks import stored
from cellpulse.sources.tables import read_table, table_path
from cellpulse.streaming import decode, jobs, live

DISPLAY_ZONE = "America/Los_Angeles"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.distinct_messages(read_table(spark, base_dir, "pm_messages"))


def message_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded JSON readings, one per distinct valid message."""
    return decode.decode_json_readings(_messages(spark, base_dir))


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored message table as a stream."""
    use_utc(spark)
    return jobs.read_message_files(spark, table_path(base_dir, name), read_table(spark, base_dir, name).schema)


def ingest_pm_json_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all JSON messages into a table of readings and one of rejects; return the readings."""
    root = work_dir(spark, "message-stream")
    for query in jobs.ingest_json_stream(_stream(spark, base_dir, "pm_messages"), f"{root}/readings", f"{root}/checkpoint",
                                         f"{root}/rejects", trigger="availableNow"):
        query.awaitTermination()
    wanted = message_readings(spark, base_dir)
    return spark.read.schema(wanted.schema).parquet(f"{root}/readings").select(*wanted.columns)


def pm_json_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages whose payload is not one valid JSON object."""
    return decode.json_rejects(_messages(spark, base_dir))


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "tower_payloads").select("msg_offset", "msg_ts", "value")


def tower_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted tower CSV lines with market and stream health flags."""
    return jobs.curated_tower_readings(_payloads(spark, base_dir), topology(spark, base_dir))


def curate_tower_csv_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all tower uploads into an archive of accepted lines and a table of rejects; return the archive."""
    root = work_dir(spark, "tower-stream")
    payloads, topo = _stream(spark, base_dir, "tower_payloads"), topology(spark, base_dir)
    for query in jobs.archive_tower_lines(payloads, topo, f"{root}/archive", f"{root}/rejects", f"{root}/checkpoint"):
        query.awaitTermination()
    wanted = tower_readings(spark, base_dir)
    return spark.read.schema(wanted.schema).parquet(f"{root}/archive").select(*wanted.columns)


def tower_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tower CSV data lines that are not a nine-field reading, with the reason."""
    lines = decode.tower_lines(_payloads(spark, base_dir))
    return decode.tower_rejects(decode.judge_tower_lines(lines))


def tower_payload_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tower site, how long after their time readings arrive, and how many were queued."""
    return payload_lag(_payloads(spark, base_dir), topology(spark, base_dir))


def payload_lag(payloads: DataFrame, topology_df: DataFrame) -> DataFrame:
    """Delay between reading time and arrival of tower uploads, one row per site.

    Every line with a cell id and a readable time counts, whatever else it
    holds. A line is queued if its payload also has a later reading of the same
    cell. Cells without a topology row form the row of the NULL site.
    """
    fields = F.split(F.col("line"), ",", -1)
    time = F.get(fields, 1)
    lines = (decode.tower_lines(payloads, ("msg_offset", "msg_ts"))
             .select("msg_offset", "msg_ts", F.get(fields, 0).alias("cell_id"),
                     F.when(time.rlike(decode.TOWER_TS_PATTERN), parsing.utc_timestamp(time)).alias("read_at"))
             .filter((F.col("cell_id") != "") & F.col("read_at").isNotNull()))
    newest = F.max("read_at").over(Window.partitionBy("msg_offset", "cell_id"))
    # Whole microseconds add up exactly, in any order.
    lag = F.unix_micros("msg_ts") - F.unix_micros("read_at")
    per_cell = (lines.withColumn("lag", lag).withColumn("queued", (F.col("read_at") < newest).cast("long"))
                .groupBy("msg_offset", "cell_id")
                .agg(F.count(F.lit(1)).alias("lines"), F.count("lag").alias("timed"), F.sum("lag").alias("total"),
                     F.max("lag").alias("longest"), F.sum("queued").alias("queued")))
    sites = topology_df.groupBy("cell_id").agg(F.min("site_id").alias("site_id"))
    per_payload = (per_cell.join(small_side(sites), "cell_id", "left").groupBy("site_id", "msg_offset")
                   .agg(*[F.sum(c).alias(c) for c in ("lines", "timed", "total", "queued")],
                        F.max("longest").alias("longest")))
    slowest = F.when(F.col("longest").isNotNull(), F.struct("longest", -F.col("msg_offset")))
    return per_payload.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("payloads"), F.sum("lines").alias("lines"),
        F.try_divide(F.sum("total"), F.sum("timed") * F.lit(1e6)).alias("mean_lag_s"),
        (F.max("longest") / F.lit(1e6)).alias("max_lag_s"),
        F.count_if(F.col("queued") > 0).alias("queued_payloads"), F.sum("queued").alias("queued_lines"),
        F.max_by("msg_offset", slowest).alias("slowest_msg_offset"))


def live_window_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live windows the stream emits with payloads arriving in offset order.

    Uploads are short to store and long to read, so they are first dealt to all cores.
    """
    payloads = dealt_by(_payloads(spark, base_dir), "msg_offset")
    return live.replay_live_windows(jobs.curated_tower_readings(payloads, topology(spark, base_dir)))


def latest_windows(windows: DataFrame, k: int = 3, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Each cell's ``k`` newest windows with the start also in a display zone."""
    w = Window.partitionBy("cell_id").orderBy(F.col("window_start").desc())
    return (windows.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("cell_id", "rank", "window_start",
                    F.from_utc_timestamp("window_start", zone).alias("local_window_start"),
                    *live.MEASURES))


def latest_live_windows(spark: SparkSession, base_dir: str, k: int = 3,
                        zone: str = DISPLAY_ZONE) -> DataFrame:
    """Newest ``k`` live windows per cell."""
    return latest_windows(live_window_features(spark, base_dir), k, zone)


def live_windows_at_active_events(spark: SparkSession, base_dir: str, as_of: str = DEMO_AS_OF,
                                  k: int = 5) -> DataFrame:
    """Alert view: newest live windows of venue cells hosting an active event."""
    windows = live_window_features(spark, base_dir)
    topo = (topology(spark, base_dir).select("cell_id", "market", "special_venue_id")
            .dropDuplicates(["cell_id"]))
    active = ev.active_at(mega_event_calendar(spark, base_dir, as_of),
                          F.lit(as_of).cast("timestamp")).select(
        "event_id", "venue_id", "event_name", "expected_attendance")
    paired = (windows.join(small_side(topo), "cell_id", "inner")
              .join(small_side(active), F.col("special_venue_id") == F.col("venue_id"), "inner"))
    order = [F.col("window_start").desc(), F.col("rolling_ul_utilization_pct").desc_nulls_last(),
             F.col("cell_id").asc(), F.col("event_id").asc()]
    return paired.orderBy(*order).limit(k).select(
        "cell_id", "market", "event_id", "event_name", "expected_attendance",
        "rolling_ul_utilization_pct", "rolling_active_ue_count", "window_start")


def purge_cell(live_rows: DataFrame, cell_id) -> DataFrame:
    """Live rows of every other cell (NULL ids kept): a delete as a transform."""
    return live_rows.filter(F.col("cell_id").isNull() | (F.col("cell_id") != cell_id))


def run_purge_cell(spark: SparkSession, live_path: str, cell_id: str) -> int:
    """Delete one cell's rows from the live table at ``live_path``.

    The kept rows are staged beside the table and read back before the
    table is replaced, so it is never overwritten while being read. Running
    it again leaves the same rows. Returns the rows kept.
    """
    from cellpulse.sources import sinks
    staged = live_path.rstrip("/") + ".staged"
    kept = purge_cell(spark.read.parquet(live_path), F.lit(cell_id))
    parts = ["window_date"] if "window_date" in kept.columns else None
    sinks.replace(kept, staged, parts)
    sinks.replace(spark.read.parquet(staged), live_path, parts)
    return spark.read.parquet(live_path).count()


def purge_cell_live_rows(spark: SparkSession, base_dir: str, cell_id: str | None = None) -> DataFrame:
    """The live table without one cell's rows (default: its smallest cell)."""
    rows = stored(live_window_features(spark, base_dir), "live-windows")
    if cell_id is None:
        cell_id = rows.agg(F.min("cell_id")).first()[0]
    return purge_cell(rows, F.lit(cell_id))


def stream_batch_reconcile(spark: SparkSession, base_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Stream readings versus curated file readings per (cell, time)."""
    stream = message_readings(spark, base_dir).filter(
        F.col("cell_id").isNotNull() & F.col("collection_timestamp").isNotNull())
    key = ["cell_id", "collection_timestamp"]
    measures = ["dl_prb_utilization_pct", "ul_prb_utilization_pct", "availability_pct"]
    s_counts = stream.groupBy(*key).agg(F.count(F.lit(1)).alias("stream_rows"))
    batch = passing_readings(spark, base_dir).select(*key, *measures)
    b_counts = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("batch_rows"))
    s_vals = stream.select(*key, *[F.col(m).alias(f"s_{m}") for m in measures]).distinct()
    b_vals = batch.select(*key, *[F.col(m).alias(f"b_{m}") for m in measures]).distinct()

    def close(m):
        a, b = F.col(f"s_{m}"), F.col(f"b_{m}")
        return (a.isNull() & b.isNull()) | (F.abs(a - b) <= F.lit(tolerance + 1e-9))

    agree = (s_vals.join(b_vals, key, "inner")
             .filter(close(measures[0]) & close(measures[1]) & close(measures[2]))
             .select(*key).distinct().withColumn("_match", F.lit(True)))
    out = (s_counts.join(b_counts, key, "left").join(agree, key, "left")
           .withColumn("batch_rows", F.coalesce("batch_rows", F.lit(0)).cast("bigint")))
    status = (F.when(F.col("batch_rows") == 0, "stream_only")
              .when(F.col("_match"), "match").otherwise("differ"))
    return out.select(*key, "stream_rows", "batch_rows", status.alias("status"))


def _tower_number_sql(i: int, name: str, is_int: bool) -> str:
    tok = f"trim(fields[{i + 1}])"
    if is_int:
        return (f"CASE WHEN TRY_CAST({tok} AS DOUBLE) = floor(TRY_CAST({tok} AS DOUBLE)) "
                f"AND abs(TRY_CAST({tok} AS DOUBLE)) <= 2147483647 "
                f"THEN CAST(TRY_CAST({tok} AS DOUBLE) AS INTEGER) END AS {name}")
    return f"TRY_CAST({tok} AS FLOAT) AS {name}"


def _tower_lines_sql() -> str:
    from cellpulse import schemas
    numbers = ",\n    ".join(_tower_number_sql(i, n, t.simpleString() == "int")
                             for i, (n, t) in enumerate(schemas.TOWER_CSV_FIELDS)
                             if n not in ("cell_id", "collection_timestamp", "technology"))
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
    return f"""raw_lines AS (
  SELECT msg_offset, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS raw_line
  FROM (SELECT msg_offset, string_split(value, chr(10)) AS parts FROM tower_payloads)),
lines AS (
  SELECT msg_offset, line_no, regexp_replace(raw_line, chr(13) || '$', '') AS line FROM raw_lines),
data_lines AS (
  SELECT *, string_split(line, ',') AS fields FROM lines
  WHERE trim(line) <> '' AND split_part(line, ',', 1) <> 'cell_id'),
judged AS (
  SELECT msg_offset, line_no, line,
    CASE WHEN len(fields) <> 9 THEN 'FIELDS: expected 9 fields'
         WHEN coalesce(fields[1], '') = '' THEN 'CRITICAL: Null cell_id'
         WHEN NOT regexp_matches(fields[2], '{pattern}')
              OR coalesce(try_strptime(fields[2], '%Y-%m-%dT%H:%M:%S'),
                          try_strptime(fields[2], '%Y-%m-%dT%H:%M:%S.%f')) IS NULL
              THEN 'FORMAT: unreadable collection_timestamp' END AS reason,
    fields[1] AS cell_id,
    coalesce(try_strptime(fields[2], '%Y-%m-%dT%H:%M:%S'),
             try_strptime(fields[2], '%Y-%m-%dT%H:%M:%S.%f')) AS collection_timestamp,
    fields[3] AS technology,
    {numbers}
  FROM data_lines)"""


CURATE_TOWER_CSV_STREAM_SQL = f"""WITH {_tower_lines_sql()},
m AS (SELECT DISTINCT cell_id, market FROM topology)
SELECT j.msg_offset, j.line_no, j.cell_id, j.collection_timestamp, j.technology, j.dl_prb_utilization_pct,
       j.ul_prb_utilization_pct, j.dl_throughput_mbps, j.active_ue_count, j.rrc_connected_avg,
       j.availability_pct, m.market, coalesce(j.availability_pct < 95, false) AS is_outage,
       coalesce(j.dl_prb_utilization_pct > 85, false) AS is_saturated,
       j.dl_prb_utilization_pct IS NOT NULL AS dq_passed
FROM judged j LEFT JOIN m USING (cell_id) WHERE j.reason IS NULL"""

TOWER_LINE_REJECTS_SQL = f"""WITH {_tower_lines_sql()}
SELECT msg_offset, line_no, line, reason FROM judged WHERE reason IS NOT NULL"""


TOWER_PAYLOAD_LAG_SQL = f"""WITH {_tower_lines_sql()},
sites AS (SELECT cell_id, min(site_id) AS site_id FROM topology GROUP BY cell_id),
timed AS (
  SELECT j.msg_offset, s.site_id, epoch_us(p.msg_ts) - epoch_us(j.collection_timestamp) AS lag,
         j.collection_timestamp < max(j.collection_timestamp) OVER (PARTITION BY j.msg_offset, j.cell_id) AS queued
  FROM judged j JOIN tower_payloads p USING (msg_offset) LEFT JOIN sites s ON s.cell_id = j.cell_id
  WHERE j.cell_id <> '' AND j.collection_timestamp IS NOT NULL
    AND regexp_matches(split_part(j.line, ',', 2),
                       '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?$'))
SELECT site_id, count(DISTINCT msg_offset) AS payloads, count(*) AS lines, avg(lag) / 1e6 AS mean_lag_s,
       max(lag) / 1e6 AS max_lag_s, count(DISTINCT msg_offset) FILTER (queued) AS queued_payloads,
       count(*) FILTER (queued) AS queued_lines,
       (array_agg(msg_offset ORDER BY lag DESC, msg_offset))[1] AS slowest_msg_offset
FROM timed GROUP BY site_id"""


def _json_field_sql(name: str, kind: str) -> str:
    t = f"CASE WHEN json_valid(value) THEN json_type(value, '$.{name}') END"
    if kind == "string":
        return f"CASE WHEN {t} IS NOT NULL AND {t} <> 'NULL' THEN json_extract_string(value, '$.{name}') END AS {name}"
    if kind == "float":
        return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN CAST(CAST(json_extract(value, '$.{name}') AS DOUBLE) AS FLOAT) END AS {name}")
    if kind == "int":
        return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') AND abs(CAST(json_extract(value, '$.{name}') AS DOUBLE)) "
                f"<= 2147483647 THEN CAST(json_extract(value, '$.{name}') AS INTEGER) END AS {name}")
    if kind == "bool":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(value, '$.{name}') AS BOOLEAN) END AS {name}"
    raise ValueError(kind)


def _json_messages_sql() -> str:
    from cellpulse import schemas
    kinds = {"string": "string", "float": "float", "int": "int", "boolean": "bool"}
    cols = []
    for f in schemas.PM_MESSAGE_TEXT.fields:
        cols.append(_json_field_sql(f.name, kinds[f.dataType.simpleString()]))
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
    ts = "regexp_replace(collection_timestamp, 'Z$', '')"
    return f"""messages AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM pm_messages),
judged_messages AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok
  FROM messages),
decoded_text AS (
  SELECT msg_partition, msg_offset, {', '.join(cols)} FROM judged_messages WHERE ok),
decoded AS (
  SELECT msg_partition, msg_offset, cell_id, enb_id,
    CASE WHEN regexp_matches(collection_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN CAST(try_strptime(collection_date, '%Y-%m-%d') AS DATE) END AS collection_date,
    CASE WHEN regexp_matches({ts}, '{pattern}')
         THEN coalesce(try_strptime({ts}, '%Y-%m-%dT%H:%M:%S'), try_strptime({ts}, '%Y-%m-%dT%H:%M:%S.%f'))
    END AS collection_timestamp,
    market, technology, dl_prb_utilization_pct, ul_prb_utilization_pct, dl_throughput_mbps,
    active_ue_count, rrc_connected_avg, availability_pct, is_outage, is_saturated, dq_passed
  FROM decoded_text)"""


INGEST_PM_JSON_STREAM_SQL = f"WITH {_json_messages_sql()} SELECT * FROM decoded"

PM_JSON_REJECTS_SQL = f"""WITH {_json_messages_sql()}
SELECT msg_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, value,
       'MALFORMED: invalid JSON' AS reason
FROM judged_messages WHERE NOT ok"""


def _reconcile_sql() -> str:
    from cellpulse.plans.common import CURATION_CTE_SQL
    close = " AND ".join(
        f"((s.{m} IS NULL AND b.{m} IS NULL) OR abs(s.{m} - b.{m}) <= 0.005 + 1e-9)"
        for m in ("dl_prb_utilization_pct", "ul_prb_utilization_pct", "availability_pct"))
    return f"""WITH {_json_messages_sql()}, {CURATION_CTE_SQL},
s AS (SELECT * FROM decoded WHERE cell_id IS NOT NULL AND collection_timestamp IS NOT NULL),
keys AS (SELECT cell_id, collection_timestamp, count(*) AS stream_rows FROM s GROUP BY ALL),
bc AS (SELECT cell_id, collection_timestamp, count(*) AS batch_rows FROM passing GROUP BY ALL),
agree AS (SELECT DISTINCT s.cell_id, s.collection_timestamp FROM s JOIN passing b
          ON s.cell_id = b.cell_id AND s.collection_timestamp = b.collection_timestamp WHERE {close})
SELECT k.cell_id, k.collection_timestamp, k.stream_rows, coalesce(bc.batch_rows, 0) AS batch_rows,
       CASE WHEN coalesce(bc.batch_rows, 0) = 0 THEN 'stream_only'
            WHEN a.cell_id IS NOT NULL THEN 'match' ELSE 'differ' END AS status
FROM keys k LEFT JOIN bc USING (cell_id, collection_timestamp)
LEFT JOIN agree a USING (cell_id, collection_timestamp)"""


STREAM_BATCH_RECONCILE_SQL = _reconcile_sql()


def _live_sql() -> str:
    """DuckDB statement of the live windows: watermark per payload, three
    15-minute windows per line, emitted up to the final watermark."""
    accepted = CURATE_TOWER_CSV_STREAM_SQL
    return f"""acc AS ({accepted}),
per_payload AS (SELECT msg_offset, max(collection_timestamp) AS pmax FROM acc GROUP BY msg_offset),
marks AS (SELECT msg_offset, max(pmax) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING
                                              AND 1 PRECEDING) - INTERVAL 1 MINUTE AS wm FROM per_payload),
spread_lines AS (
  SELECT a.*, to_timestamp(floor(epoch(a.collection_timestamp) / 300) * 300)::TIMESTAMP
              - INTERVAL (k * 5) MINUTE AS window_start
  FROM acc a, range(3) r(k)),
counted AS (SELECT s.* FROM spread_lines s JOIN marks m USING (msg_offset)
            WHERE m.wm IS NULL OR s.window_start + INTERVAL 15 MINUTE > m.wm),
live AS (
  SELECT cell_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
         avg(ul_prb_utilization_pct) AS rolling_ul_utilization_pct,
         avg(dl_throughput_mbps) AS rolling_dl_throughput_mbps,
         avg(active_ue_count) AS rolling_active_ue_count
  FROM counted GROUP BY cell_id, window_start
  HAVING window_start + INTERVAL 15 MINUTE
         <= (SELECT max(collection_timestamp) - INTERVAL 1 MINUTE FROM acc))"""


LIVE_WINDOW_FEATURES_SQL = f"WITH {_live_sql()} SELECT * FROM live"

LATEST_LIVE_WINDOWS_SQL = f"""WITH {_live_sql()}
SELECT cell_id, CAST(rank AS INTEGER) AS rank, window_start,
       timezone('{DISPLAY_ZONE}', window_start::TIMESTAMPTZ)::TIMESTAMP AS local_window_start,
       rolling_ul_utilization_pct, rolling_dl_throughput_mbps, rolling_active_ue_count
FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY window_start DESC) AS rank FROM live)
WHERE rank <= 3"""

PURGE_CELL_LIVE_ROWS_SQL = f"""WITH {_live_sql()}
SELECT * FROM live WHERE cell_id IS NULL OR cell_id <> (SELECT min(cell_id) FROM live)"""


def _alert_sql() -> str:
    from cellpulse.plans.calendar import _MEGA_CTE_SQL
    return f"""WITH {_live_sql()}, {_MEGA_CTE_SQL},
topo AS (SELECT DISTINCT cell_id, market, special_venue_id FROM topology),
active AS (SELECT * FROM mega WHERE event_start_ts <= TIMESTAMP '{DEMO_AS_OF}'
                                AND TIMESTAMP '{DEMO_AS_OF}' <= event_end_ts)
SELECT l.cell_id, t.market, a.event_id, a.event_name, a.expected_attendance,
       l.rolling_ul_utilization_pct, l.rolling_active_ue_count, l.window_start
FROM live l JOIN topo t USING (cell_id) JOIN active a ON a.venue_id = t.special_venue_id
ORDER BY l.window_start DESC, l.rolling_ul_utilization_pct DESC NULLS LAST, l.cell_id, a.event_id
LIMIT 5"""


LIVE_WINDOWS_AT_ACTIVE_EVENTS_SQL = _alert_sql()
