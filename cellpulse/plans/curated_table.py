"""One curated table for all feeds, kept up to date with the KPI windows built on it.

The table is partitioned by date, then by feed and by batch: the load or
micro-batch that brought the rows. A batch that is written again after a crash
replaces its own partitions and nothing else, so every row arrives exactly once
although several jobs write to the table.

Tables below one root folder:

* ``curated``: the curated layout with ``source`` and ``batch``
* ``kpi_windows``: five-minute KPI windows of the file readings, by date
* ``applied_files``: the raw files that both tables contain
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellpulse import schemas
from cellpulse.operators import curation, kpi
from cellpulse.plans.common import raw_pm, topology, use_utc
from cellpulse.session import work_dir
from cellpulse.sources import sinks
from cellpulse.sources.files import path_exists
from cellpulse.sources.tables import read_table, table_path
from cellpulse.streaming import decode, jobs, offsets

PARTITIONS = ["collection_date", "source", "batch"]
TABLE = StructType([*schemas.CURATED.fields]).add("source", "string").add("batch", "string")
APPLIED = "file_name string, run int"
NEW_MONTH = "2024-03"


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated table below ``root``; before anything was written it is empty."""
    path = f"{root}/curated"
    # Partition values such as 2024-03 must stay text, so types are given, not guessed.
    return (spark.read.schema(TABLE).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], TABLE)).select(*TABLE.names)


def write_batch(rows: DataFrame, root: str, source: str) -> None:
    """Write rows that carry ``batch``, replacing what an earlier attempt of the same batch wrote."""
    kept = curation.conform(rows.withColumn("source", F.lit(source)).withColumn("load_ts", F.current_timestamp()), TABLE)
    sinks.replace_partitions(kept, f"{root}/curated", PARTITIONS)


def load_files(raw: DataFrame, topo: DataFrame, root: str) -> None:
    """Add the raw files that the tables lack and rebuild the KPI windows of the days that got rows.

    The list of applied files is written last. A run that breaks off before
    then is repeated under the same batch names by the next one; a run without
    new files changes nothing.
    """
    spark = use_utc(raw.sparkSession)
    ledger = f"{root}/applied_files"
    run = 0
    if path_exists(spark, ledger):
        applied = spark.read.schema(APPLIED).parquet(ledger)
        run = (applied.agg(F.max("run")).first()[0] or 0) + 1
        raw = raw.join(applied.select("file_name"), "file_name", "left_anti")
    rows = curation.passing(curation.curate(raw, topo))
    batch = F.concat(F.substring("file_name", 1, 7), F.lit(f".{run}"))
    write_batch(rows.withColumn("dq_passed", F.lit(True)).withColumn("batch", batch), root, "file")
    # Names of partitions answer this, so no row is read; there are as many days as the files span.
    days = [r[0] for r in read_curated(spark, root).where(F.col("batch").endswith(f".{run}") & (F.col("source") == "file"))
            .select("collection_date").distinct().collect()]
    rebuild_kpis(spark, root, days)
    names = raw.select("file_name").distinct().withColumn("run", F.lit(run))
    sinks.replace_partitions(names, ledger, ["run"])


def rebuild_kpis(spark: SparkSession, root: str, days: list) -> None:
    """Replace the KPI windows of ``days`` by those of the file readings in the curated table."""
    readings = read_curated(spark, root).where(
        F.col("collection_date").isin(days) & (F.col("source") == "file") & F.col("market").isNotNull())
    windows = kpi.kpi_windows(readings).withColumn("window_date", F.to_date("window_start"))
    sinks.replace_partitions(windows, f"{root}/kpi_windows", ["window_date"])


def month_report(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Per date with rows from files of ``month``: rows of earlier months and of this one, and KPI windows.

    ``late`` marks dates before the month. All figures come from the stored
    tables, so a repeated load reports the same.
    """
    of_month = F.substring("batch", 1, 7)
    rows = read_curated(spark, root).where(F.col("source") == "file").groupBy("collection_date").agg(
        F.count_if(of_month < month).alias("rows_before"), F.count_if(of_month == month).alias("rows_added"))
    windows = (spark.read.schema("window_start timestamp, window_date date").parquet(f"{root}/kpi_windows")
               .groupBy(F.col("window_date").alias("collection_date")).agg(F.count(F.lit(1)).alias("kpi_windows")))
    return rows.where("rows_added > 0").join(windows, "collection_date", "left").select(
        "collection_date", (F.col("collection_date") < F.lit(f"{month}-01").cast("date")).alias("late"),
        "rows_before", "rows_added", F.coalesce("kpi_windows", F.lit(0)).alias("kpi_windows"))


def apply_month_files(spark: SparkSession, base_dir: str, month: str = NEW_MONTH) -> DataFrame:
    """Load all files before ``month``, then add those of ``month``, and report the days touched."""
    root = work_dir(spark, "curated-month")
    raw, topo = raw_pm(spark, base_dir), topology(spark, base_dir)
    load_files(raw.where(F.col("file_name") < month), topo, root)
    load_files(raw.where(F.col("file_name").startswith(month)), topo, root)
    return month_report(spark, root, month)


def into_table(readings: DataFrame, root: str, source: str, trigger: str | None = None) -> StreamingQuery:
    """Stream readings into the curated table, from where this feed's checkpoint left off."""
    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.withColumn("batch", F.lit(str(batch_id))), root, source)

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoints/{source}")
    return jobs.with_trigger(writer, trigger).start()


def message_readings(messages: DataFrame) -> DataFrame:
    """Readings of a stream of JSON messages, each message once."""
    return decode.decode_json_readings(offsets.first_deliveries(messages))


def tower_readings(payloads: DataFrame, topo: DataFrame) -> DataFrame:
    """Readings of a stream of tower uploads, with the base station and the UTC date."""
    readings = curation.enrich(jobs.curated_tower_readings(payloads, topo), topo, {"enb_id": "enb_id"})
    return readings.withColumn("collection_date", F.to_date("collection_timestamp"))


def fill(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Bring the curated table below ``root`` up to date with raw files, JSON messages and tower uploads.

    Feeds keep their own outage and saturation thresholds, and a reading that
    came by two feeds stays twice. Running it again adds only what is new.
    """
    use_utc(spark)
    topo = topology(spark, base_dir)
    load_files(raw_pm(spark, base_dir), topo, root)

    def stream(name: str) -> DataFrame:
        return jobs.read_message_files(spark, table_path(base_dir, name), read_table(spark, base_dir, name).schema)

    feeds = {"message": message_readings(stream("pm_messages")), "tower": tower_readings(stream("tower_payloads"), topo)}
    for query in [into_table(readings, root, source) for source, readings in feeds.items()]:
        query.awaitTermination()
    return read_curated(spark, root)


def fill_curated_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table after all feeds were appended."""
    return fill(spark, base_dir, work_dir(spark, "curated-table")).select("source", *schemas.CURATED.names)
