"""Raw PM curation and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark import StorageLevel

from cellpulse import schemas
from cellpulse.functions import parsing
from cellpulse.operators import curation
from cellpulse.plans.common import (CURATION_CTE_SQL, curation_rows, passing_readings, raw_pm,
                                    topology, use_utc)
from cellpulse.session import work_dir
from cellpulse.sources import sinks
from cellpulse.sources.sinks import stored


def curate_pm_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the curated and the quarantine table; return every row with its quality outcome.

    Passing rows carry the batch health flags; rejected rows carry the first
    failing rule in ``dq_failure_reason`` and NULL flags.
    """
    # Raw rows are read in even shares, so the judged ones are written where they are.
    judged = stored(curation_rows(spark, base_dir), "judged-readings", balanced=True, compression="zstd")
    write_tables(judged, work_dir(spark, "curated"), work_dir(spark, "quarantine"))
    return judged.select(*schemas.CURATION_RESULT_COLUMNS)


def write_tables(judged: DataFrame, curated_path: str, quarantine_path: str, load_ts=None) -> None:
    """Append judged rows to the table where they belong; curated rows are partitioned by date."""
    sinks.append(curation.to_curated(curation.passing(judged), load_ts), curated_path, ["collection_date"])
    sinks.append(curation.to_quarantine(curation.rejected(judged)), quarantine_path)


def run_curation(raw: DataFrame, topo: DataFrame, curated_path: str,
                 quarantine_path: str, load_ts=None) -> dict[str, int]:
    """Curate raw rows and append them to the curated and quarantine tables.

    The judged rows are persisted once (memory and disk, recomputable from
    lineage if an executor is lost) and both tables are written from them.
    Returns row counts.
    """
    judged = curation.curate(raw, topo).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_tables(judged, curated_path, quarantine_path, load_ts)
        counts = judged.agg(F.count_if(F.col("dq_failure_reason").isNull()).alias("c"),
                            F.count_if(F.col("dq_failure_reason").isNotNull()).alias("q")).first()
        return {"curated": counts["c"], "quarantined": counts["q"]}
    finally:
        judged.unpersist()


def conform_curated_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-by-column report on the curated layout: type and null counts."""
    good = curation.to_curated(passing_readings(spark, base_dir))
    return curation.schema_report(good, schemas.CURATED, schemas.CURATED_REQUIRED)


def dq_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per raw-file month and reason, with their share of the month.

    One aggregation on (month, outcome); the month totals are a window over
    that small result, not a second pass over the readings.
    """
    rows = curation_rows(spark, base_dir).withColumn("file_month", F.substring("file_name", 1, 7))
    per = rows.groupBy("file_month", "dq_failure_reason").agg(F.count(F.lit(1)).alias("rejected"))
    month_total = F.sum("rejected").over(Window.partitionBy("file_month"))
    return (per.withColumn("_all", month_total)
            .filter(F.col("dq_failure_reason").isNotNull())
            .select("file_month", "dq_failure_reason", "rejected",
                    (F.col("rejected") / F.col("_all")).alias("share")))


def enb_id_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-station id derived from the cell number versus the topology's."""
    cells = passing_readings(spark, base_dir).select("cell_id").distinct()
    topo = topology(spark, base_dir).select("cell_id", F.col("enb_id").alias("topology_enb_id")) \
        .dropDuplicates(["cell_id"])
    return (cells.join(topo, "cell_id", "inner")
            .select("cell_id", parsing.derived_enb_id("cell_id").alias("derived_enb_id"),
                    "topology_enb_id")
            .withColumn("matches", F.col("derived_enb_id") == F.col("topology_enb_id")))


def duplicate_readings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cell, time) keys reported more than once: copies versus conflicts."""
    rows = passing_readings(spark, base_dir)
    counters = F.struct(*[F.col(c) for c in schemas.PM_COUNTER_NAMES])
    return (rows.groupBy("cell_id", "collection_timestamp")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(counters).alias("distinct_values"),
                 F.count_distinct("file_name").alias("files"))
            .filter(F.col("rows") > 1)
            .withColumn("conflicting", F.col("distinct_values") > 1))


def late_file_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows filed under a later month than the month they were measured."""
    use_utc(spark)
    parsed = curation.parse_raw_rows(raw_pm(spark, base_dir))
    reading_month = F.date_format("collection_timestamp", "yyyy-MM")
    return (parsed.filter(F.col("collection_timestamp").isNotNull()
                          & (reading_month < F.substring("file_name", 1, 7)))
            .select("file_name", "cell_id", "collection_timestamp"))


def orphan_readings_by_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting cells with no topology row, with counts and time range."""
    rows = passing_readings(spark, base_dir)
    known = topology(spark, base_dir).select("cell_id")
    orphans = rows.join(known, "cell_id", "left_anti")
    return orphans.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("collection_timestamp").alias("distinct_times"),
        F.min("collection_timestamp").alias("first_ts"),
        F.max("collection_timestamp").alias("last_ts"))


def mask_device_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated readings with device counts rounded to the nearest ten."""
    rows = passing_readings(spark, base_dir)
    return rows.select("cell_id", "collection_timestamp",
                       F.round(F.col("active_ue_count"), -1).cast("int")
                       .alias("active_ue_count_masked"))


# DuckDB statements of what the reports above return, for cross-checks.
CURATE_PM_FILES_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT cell_id, collection_timestamp, collection_date, enb_id, market, technology, frequency_band,
       dl_prb_utilization_pct, ul_prb_utilization_pct, dl_throughput_mbps, active_ue_count,
       rrc_connected_avg, volte_sessions_active, handover_success_rate, cqi_mean, sinr_mean_db,
       availability_pct, is_outage, is_saturated, dq_failure_reason
FROM curation"""

DQ_FAILURE_SUMMARY_SQL = f"""WITH {CURATION_CTE_SQL},
months AS (SELECT substr(file_name, 1, 7) AS file_month, dq_failure_reason FROM curation)
SELECT file_month, dq_failure_reason, count(*) AS rejected,
       count(*) / (SELECT count(*) FROM months m WHERE m.file_month = o.file_month) AS share
FROM months o WHERE dq_failure_reason IS NOT NULL GROUP BY file_month, dq_failure_reason"""

ENB_ID_MISMATCHES_SQL = f"""WITH {CURATION_CTE_SQL},
cells AS (SELECT DISTINCT p.cell_id, t.enb_id AS topology_enb_id
          FROM passing p JOIN (SELECT DISTINCT cell_id, enb_id FROM topology) t USING (cell_id)),
d AS (SELECT cell_id, topology_enb_id,
             'ENB' || substr(lpad(CAST(CAST(floor(CAST(regexp_extract(cell_id, '([0-9]+)', 1) AS HUGEINT) / 3) AS HUGEINT) AS VARCHAR), 5, '0'), 1, 5) AS derived_enb_id
      FROM cells)
SELECT cell_id, derived_enb_id, topology_enb_id, derived_enb_id = topology_enb_id AS matches FROM d"""

DUPLICATE_READINGS_REPORT_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT cell_id, collection_timestamp, count(*) AS rows,
       count(DISTINCT [dl_prb_utilization_pct, ul_prb_utilization_pct, dl_throughput_mbps,
                       active_ue_count, rrc_connected_avg, volte_sessions_active,
                       handover_success_rate, cqi_mean, sinr_mean_db, availability_pct]::VARCHAR) AS distinct_values,
       count(DISTINCT file_name) AS files,
       count(DISTINCT [dl_prb_utilization_pct, ul_prb_utilization_pct, dl_throughput_mbps,
                       active_ue_count, rrc_connected_avg, volte_sessions_active,
                       handover_success_rate, cqi_mean, sinr_mean_db, availability_pct]::VARCHAR) > 1 AS conflicting
FROM passing GROUP BY cell_id, collection_timestamp HAVING count(*) > 1"""

LATE_FILE_ROWS_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT file_name, cell_id, collection_timestamp FROM curation
WHERE collection_timestamp IS NOT NULL
  AND strftime(collection_timestamp, '%Y-%m') < substr(file_name, 1, 7)"""

ORPHAN_READINGS_BY_CELL_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT cell_id, count(*) AS readings, count(DISTINCT collection_timestamp) AS distinct_times,
       min(collection_timestamp) AS first_ts, max(collection_timestamp) AS last_ts
FROM passing WHERE cell_id NOT IN (SELECT cell_id FROM topology)
GROUP BY cell_id"""

MASK_DEVICE_COUNTS_SQL = f"""WITH {CURATION_CTE_SQL}
SELECT cell_id, collection_timestamp,
       CAST(floor((active_ue_count + 5) / 10.0) * 10 AS INTEGER) AS active_ue_count_masked
FROM passing"""


def _conform_sql() -> str:
    from cellpulse.operators.curation import _TYPE_NAMES
    parts = []
    for i, f in enumerate(schemas.CURATED.fields):
        expr = "0" if f.name in ("dq_passed", "load_ts") else \
            f"(SELECT count(*) - count({f.name}) FROM passing)"
        parts.append(f"SELECT '{f.name}' AS column_name, {i + 1} AS position, "
                     f"'{_TYPE_NAMES[f.dataType.simpleString()]}' AS data_type, "
                     f"{str(f.name in schemas.CURATED_REQUIRED).lower()} AS required, "
                     f"CAST({expr} AS BIGINT) AS null_count")
    return " UNION ALL ".join(parts)


CONFORM_CURATED_SCHEMA_SQL = f"""WITH {CURATION_CTE_SQL}, r AS ({_conform_sql()})
SELECT *, required AND null_count > 0 AS violation FROM r"""
