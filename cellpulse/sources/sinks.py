"""Table writes: append, full replace, and idempotent partition replace.

Parquet folders stand in for catalog tables. Writes that add a day use
dynamic partition overwrite, so a retried or rerun job replaces that day
instead of appending a second copy. Output files are sized by AQE's
rebalance, which splits a hot partition value (one busy day) over many
tasks instead of funnelling it into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellpulse.session import work_dir


def stored(df: DataFrame, purpose: str, partition_by=None, balanced: bool = False, **options: str) -> DataFrame:
    """``df`` written to a fresh working folder and read back.

    For rows that are read more than once and costly to compute: the raw text
    is then parsed once, and a lost executor does not bring that work back.
    ``balanced`` rows already lie evenly and are written where they are.
    """
    path = work_dir(df.sparkSession, purpose)
    replace(df, path, partition_by, balanced, **options)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _balanced(df: DataFrame, partition_by) -> DataFrame:
    cols = list(partition_by or [])
    return df.hint("rebalance", *cols) if cols else df.hint("rebalance")


def append(df: DataFrame, path: str, partition_by=None) -> None:
    """Append rows; use for streams and for tables without a natural day key."""
    writer = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace(df: DataFrame, path: str, partition_by=None, balanced: bool = False, **options: str) -> None:
    """Replace the table's data and schema; ``balanced`` rows are not shuffled once more."""
    writer = (df if balanced else _balanced(df, partition_by)).write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Overwrite only the partitions present in ``df``; others stay.

    Writing an empty DataFrame touches nothing, which makes an empty day a
    no-op and a rerun of a day idempotent.
    """
    (_balanced(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
