"""Helpers for joins and shuffles that go by the estimated size of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (topology, calendar, neighbor lists) are broadcast only
# when Catalyst's size estimate for them is at most this many bytes.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (an upper bound for filters and aggregates)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df``.

    The estimate comes from the optimized plan (file sizes scaled through
    projections, filters and aggregates), so the check runs no job. Beyond
    the bound the join is left to Catalyst and AQE, which pick a shuffle
    join or convert to a broadcast from runtime sizes.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


#: Estimated bytes of one partition at most, about, where an operator keeps all rows of a partition in memory.
PARTITION_BYTES = 8 * 1024 * 1024
#: Catalyst answers with about the largest number there is if it knows no size.
UNKNOWN_BYTES = 1 << 55


def dealt_by(df: DataFrame, key: str, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """``df`` partitioned by ``key``: one partition for each core, and more as the rows need them.

    Left to itself, Spark joins partitions until they hold 64 MB of compressed
    rows, which take more than twenty times as much memory in an aggregation and
    a sort, and are then spilled to disk.
    """
    size = estimated_bytes(df)
    if size > UNKNOWN_BYTES:
        return df.repartition(key)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-size // partition_bytes)), key)
