"""File exports and loaders for the telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse import schemas
from cellpulse.functions import parsing
from cellpulse.operators.curation import conform
from cellpulse.plans.common import passing_readings, use_utc
from cellpulse.session import work_dir
from cellpulse.sources import files, sinks
from cellpulse.sources.tables import read_table


def export_pm_xml(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write passing readings as gzip XML per cell and month; return the manifest."""
    root = root or work_dir(spark, "pm-xml")
    readings = passing_readings(spark, base_dir)
    return files.export_pm_xml(readings, root)


def core_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core-network counters with the collection time read as UTC."""
    use_utc(spark)
    raw = read_table(spark, base_dir, "core_counters")
    typed = raw.withColumn("collection_timestamp", parsing.utc_timestamp("collection_timestamp"))
    return conform(typed, schemas.CORE_COUNTERS)


def export_core_csv(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write core counters as gzip header CSV per month; return rows per month."""
    root = root or work_dir(spark, "core-csv")
    return files.export_csv_by_month(core_counters(spark, base_dir), root,
                                     "collection_timestamp", "core_counters")


def load_topology(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load topology from header CSV with declared types, replacing the table."""
    df = files.read_csv(spark, csv_path, schemas.TOPOLOGY)
    sinks.replace(df, table_path)
    return spark.read.parquet(table_path)


def load_neighbors(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load neighbor relations from header CSV as text, replacing the table."""
    df = files.read_csv(spark, csv_path, schemas.NEIGHBORS)
    sinks.replace(df, table_path)
    return spark.read.parquet(table_path)


def load_events_calendar(spark: SparkSession, json_path: str, table_path: str) -> DataFrame:
    """Load the event calendar from a multi-line JSON array, replacing the table."""
    use_utc(spark)
    df = files.read_events_json(spark, json_path)
    sinks.replace(df, table_path)
    return spark.read.parquet(table_path)


# DuckDB statements of the export manifests, for cross-checks.
def _manifest_sql() -> str:
    from cellpulse.plans.common import CURATION_CTE_SQL
    return f"""WITH {CURATION_CTE_SQL}
SELECT cell_id, strftime(collection_timestamp, '%Y-%m') AS month, count(*) AS rows
FROM passing GROUP BY ALL"""


EXPORT_PM_XML_SQL = _manifest_sql()

EXPORT_CORE_CSV_SQL = """SELECT CASE WHEN regexp_matches(collection_timestamp,
         '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$')
       THEN strftime(coalesce(try_strptime(collection_timestamp, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(collection_timestamp, '%Y-%m-%dT%H:%M:%S.%f')), '%Y-%m') END AS month,
       count(*) AS rows
FROM core_counters GROUP BY ALL"""
