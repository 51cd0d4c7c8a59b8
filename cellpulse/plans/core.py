"""Core-network node reports over the 15-minute core counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.plans.exports import core_counters


def core_node_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per core node and UTC day: intervals reported, CPU, sessions, bearers, latency.

    Exact re-exports of an interval (same node and time) count once; rows
    whose time cannot be read are left out. Peak and mean CPU, peak
    sessions, bearers and throughput, and mean latency over reported values.
    """
    rows = (core_counters(spark, base_dir).filter(F.col("collection_timestamp").isNotNull())
            .dropDuplicates(["node_id", "collection_timestamp"]))
    cpu = F.col("pgw_upf_cpu_utilization_pct")
    return (rows.groupBy("node_id", "node_type", "region",
                         F.to_date("collection_timestamp").alias("collection_date"))
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.max(cpu).alias("max_cpu_pct"), F.avg(cpu).alias("mean_cpu_pct"),
                 F.max("pgw_upf_session_count").alias("max_sessions"),
                 F.max("active_bearers").alias("max_bearers"),
                 F.max("s1u_throughput_gbps").alias("max_s1u_throughput_gbps"),
                 F.avg("average_latency_ms").alias("mean_latency_ms")))


CORE_NODE_DAILY_LOAD_SQL = """WITH t AS (
  SELECT DISTINCT ON (node_id, ts) *, ts AS collection_ts FROM (
    SELECT *, CASE WHEN regexp_matches(collection_timestamp,
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$')
               THEN coalesce(try_strptime(collection_timestamp, '%Y-%m-%dT%H:%M:%S'),
                             try_strptime(collection_timestamp, '%Y-%m-%dT%H:%M:%S.%f')) END AS ts
    FROM core_counters) WHERE ts IS NOT NULL)
SELECT node_id, node_type, region, CAST(ts AS DATE) AS collection_date, count(*) AS intervals,
       max(pgw_upf_cpu_utilization_pct) AS max_cpu_pct, avg(pgw_upf_cpu_utilization_pct) AS mean_cpu_pct,
       max(pgw_upf_session_count) AS max_sessions, max(active_bearers) AS max_bearers,
       max(s1u_throughput_gbps) AS max_s1u_throughput_gbps, avg(average_latency_ms) AS mean_latency_ms
FROM t GROUP BY ALL"""
