"""Reading the input tables of a telemetry folder.

A folder holds one Parquet dataset per table (``<name>.parquet``). Every
reader selects columns by name so Catalyst prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ["pm_xml_rows", "pm_messages", "tower_payloads", "topology",
                "cell_neighbors", "event_feed", "core_counters",
                "congestion_examples"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small typed table from local rows (literal events, labelled examples)."""
    return spark.createDataFrame(list(rows), schema)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table, for a quick look."""
    return df.limit(n)
