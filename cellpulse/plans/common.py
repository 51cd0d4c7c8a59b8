"""Inputs shared by many jobs: curated readings and the feature readings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse import schemas
from cellpulse.operators import curation
from cellpulse.session import use_utc
from cellpulse.sources.tables import read_table

RAW_COLUMNS = ["file_name", "meas_obj_ldn", "meas_results", "suspect_flag"]


def raw_pm(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pm_xml_rows").select(*RAW_COLUMNS)


def topology(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topology")


Days = tuple[str, str]


def curation_rows(spark: SparkSession, base_dir: str, days: Days | None = None) -> DataFrame:
    """Every raw reading row parsed, enriched and judged (file_name kept), of ``days`` if given."""
    return curation.curate(_raw_of_days(spark, base_dir, days), topology(spark, base_dir))


def _raw_of_days(spark: SparkSession, base_dir: str, days: Days | None) -> DataFrame:
    """Raw reading rows; ``days`` (first and last, ``yyyy-MM-dd``) limits the scan: times are ISO text, which sorts by date."""
    use_utc(spark)
    raw = raw_pm(spark, base_dir)
    if days:
        after = (date.fromisoformat(days[1]) + timedelta(days=1)).isoformat()
        raw = raw.where((F.col("suspect_flag") >= days[0]) & (F.col("suspect_flag") < after))
    return raw


def passing_readings(spark: SparkSession, base_dir: str, days: Days | None = None) -> DataFrame:
    """Readings that passed every quality rule, repeats kept."""
    return curation.passing(curation_rows(spark, base_dir, days))


def unique_passing(spark: SparkSession, base_dir: str, drop_outages: bool,
                   days: Days | None = None) -> DataFrame:
    """Passing readings, exact repeats once, conflicting (cell, time) dropped.

    The time-series features need one reading per cell and instant; a key
    with conflicting values cannot be trusted and is left out.
    """
    rows = curation.passing(curation.classify(curation.parse_raw_rows(_raw_of_days(spark, base_dir, days))))
    if drop_outages:
        rows = rows.filter(F.col("is_outage") == F.lit(False))
    unique = curation.unique_readings(rows.drop("file_name", "dq_failure_reason", "collection_date"))
    # What follows from the key is added to the rows that are left: it is neither moved nor compared.
    return curation.enrich(unique.withColumn("collection_date", F.to_date("collection_timestamp")), topology(spark, base_dir)) \
        .select(*[c for c in schemas.CURATION_RESULT_COLUMNS if c != "dq_failure_reason"])


def feature_readings(spark: SparkSession, base_dir: str, load_ts=None, days: Days | None = None) -> DataFrame:
    """Unique non-outage readings in the curated layout: the feature base."""
    return curation.to_curated(unique_passing(spark, base_dir, drop_outages=True, days=days), load_ts)


def days_until(day: str, lookback_days: int) -> Days:
    """The range of days from ``lookback_days`` before ``day`` to ``day``."""
    return (date.fromisoformat(day) - timedelta(days=lookback_days)).isoformat(), day



def _counter_sql(i: int, name: str, is_int: bool) -> str:
    token = f"parts[{i + 1}]"
    if is_int:
        return (f"CASE WHEN TRY_CAST({token} AS DOUBLE) = floor(TRY_CAST({token} AS DOUBLE)) "
                f"AND abs(TRY_CAST({token} AS DOUBLE)) <= 2147483647 "
                f"THEN CAST(TRY_CAST({token} AS DOUBLE) AS INTEGER) END AS {name}")
    return f"TRY_CAST({token} AS FLOAT) AS {name}"


_COUNTERS_SQL = ",\n    ".join(
    _counter_sql(i, name, dtype.simpleString() == "int")
    for i, (name, dtype) in enumerate(schemas.PM_COUNTERS))

# DuckDB statement of the curation rules: every raw row parsed, enriched from
# topology and judged. Used as a common table expression named ``curation``.
CURATION_CTE_SQL = f"""
curation_parsed AS (
  SELECT file_name,
    CASE WHEN strpos(meas_obj_ldn, 'CellID=') > 0
         THEN substr(meas_obj_ldn, strpos(meas_obj_ldn, 'CellID=') + 7)
         WHEN meas_obj_ldn IS NOT NULL THEN '' END AS cell_id,
    CASE WHEN regexp_matches(suspect_flag, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?$')
         THEN coalesce(try_strptime(suspect_flag, '%Y-%m-%dT%H:%M:%S'),
                       try_strptime(suspect_flag, '%Y-%m-%dT%H:%M:%S.%f')) END AS collection_timestamp,
    {_COUNTERS_SQL}
  FROM (SELECT *, string_split(meas_results, ' ') AS parts FROM pm_xml_rows)
),
curation_topology AS (
  SELECT DISTINCT cell_id, enb_id, market, carrier_technology AS technology,
         carrier_band AS frequency_band FROM topology
),
curation_judged AS (
  SELECT p.*, CAST(p.collection_timestamp AS DATE) AS collection_date,
         t.enb_id, t.market, t.technology, t.frequency_band,
    CASE WHEN p.cell_id IS NULL THEN '{'CRITICAL: Null cell_id'}'
         WHEN NOT regexp_matches(p.cell_id, '^CELL[0-9]+$') THEN 'FORMAT: Invalid cell_id structure'
         WHEN p.dl_prb_utilization_pct IS NOT NULL AND (isnan(p.dl_prb_utilization_pct)
              OR p.dl_prb_utilization_pct < 0 OR p.dl_prb_utilization_pct > 100)
              THEN 'ANOMALY: PRB utilization out of logical bounds'
         WHEN p.availability_pct IS NOT NULL AND (isnan(p.availability_pct)
              OR p.availability_pct < 0 OR p.availability_pct > 100)
              THEN 'ANOMALY: Availability out of logical bounds'
         WHEN p.dl_prb_utilization_pct IS NULL OR p.availability_pct IS NULL
              OR p.collection_timestamp IS NULL THEN 'MISSING: Null required measure'
    END AS dq_failure_reason
  FROM curation_parsed p LEFT JOIN curation_topology t ON p.cell_id = t.cell_id
),
curation AS (
  SELECT *,
    CASE WHEN dq_failure_reason IS NULL THEN availability_pct < 100 END AS is_outage,
    CASE WHEN dq_failure_reason IS NULL THEN dl_prb_utilization_pct >= 80 END AS is_saturated
  FROM curation_judged
),
passing AS (SELECT * FROM curation WHERE dq_failure_reason IS NULL)
"""
