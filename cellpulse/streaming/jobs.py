"""Streaming queries: sources, sinks, checkpoints and triggers.

Each job takes a streaming DataFrame with the message columns (as a Kafka
source or a file source yields them) and writes with its own checkpoint, so
a restart resumes from the last committed offsets without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellpulse.operators.curation import cell_dimension
from cellpulse.operators.joins import small_side
from cellpulse.streaming import decode, live, offsets


def read_topic(spark: SparkSession, topic: str, options: dict, starting: str = "latest") -> DataFrame:
    """Subscribe to a Kafka topic; ``value`` is cast to text.

    ``failOnDataLoss`` is off so an expired offset does not stop the job.
    """
    raw = (spark.readStream.format("kafka").options(**options).option("subscribe", topic)
           .option("startingOffsets", starting).option("failOnDataLoss", "false").load())
    return raw.select(F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_ts"),
                      F.col("value").cast("string").alias("value"))


def read_message_files(spark: SparkSession, path: str, schema: StructType,
                       per_trigger: int | None = None) -> DataFrame:
    """Message files (Parquet) as a stream; one file per trigger if asked."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if per_trigger:
        reader = reader.option("maxFilesPerTrigger", per_trigger)
    return reader.parquet(path)


def with_trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def ingest_json_stream(messages: DataFrame, sink_path: str, checkpoint: str,
                       rejects_path: str, trigger: str | None = "30 seconds") -> list[StreamingQuery]:
    """Decode JSON readings and append them (with ``load_ts``) to the curated sink.

    Re-delivered messages (same partition and offset) are dropped however
    late they come, and no message is dropped for being late. Invalid payloads go to ``rejects_path``.
    Returns the two running queries (readings, rejects).
    """
    unique = offsets.first_deliveries(messages)
    readings = decode.decode_json_readings(unique).withColumn(
        "load_ts", F.current_timestamp())
    rejects = decode.json_rejects(unique)
    q1 = with_trigger(readings.writeStream.format("parquet").option("path", sink_path)
                  .option("checkpointLocation", f"{checkpoint}/readings")
                  .partitionBy("collection_date").outputMode("append"), trigger).start()
    q2 = with_trigger(rejects.writeStream.format("parquet").option("path", rejects_path)
                  .option("checkpointLocation", f"{checkpoint}/rejects")
                  .outputMode("append"), trigger).start()
    return [q1, q2]


def curated_tower_readings(payloads: DataFrame, topology: DataFrame) -> DataFrame:
    """Accepted tower lines with market from a static topology (stream-static join)."""
    judged = decode.judge_tower_lines(decode.tower_lines(payloads))
    markets = cell_dimension(topology, {"market": "market"})
    readings = decode.tower_readings(judged)
    return readings.join(small_side(markets), "cell_id", "left").select(
        "msg_offset", "line_no", "cell_id", "collection_timestamp", "technology",
        "dl_prb_utilization_pct", "ul_prb_utilization_pct", "dl_throughput_mbps",
        "active_ue_count", "rrc_connected_avg", "availability_pct", "market",
        "is_outage", "is_saturated", "dq_passed")


def archive_tower_lines(payloads: DataFrame, topology: DataFrame, archive_path: str, rejects_path: str,
                        checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Queries that append accepted lines to the archive and the others, with a reason, to the rejects."""
    judged = decode.judge_tower_lines(decode.tower_lines(payloads))
    outputs = {"archive": (curated_tower_readings(payloads, topology), archive_path),
               "rejects": (decode.tower_rejects(judged), rejects_path)}
    return [with_trigger(rows.writeStream.format("parquet").option("path", path)
                         .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"), trigger).start()
            for name, (rows, path) in outputs.items()]


def run_tower_streams(payloads: DataFrame, topology: DataFrame, archive_path: str,
                      rejects_path: str, live_path: str, checkpoint: str,
                      trigger: str | None = None) -> list[StreamingQuery]:
    """Archive, reject and live-window queries over one source definition.

    Each query has its own checkpoint folder. The live query aggregates with
    a 1-minute watermark in append mode and writes windows partitioned by
    window date.
    """
    readings = curated_tower_readings(payloads, topology)
    archive, rejects = archive_tower_lines(payloads, topology, archive_path, rejects_path, checkpoint, trigger)
    windows = live.live_features(readings).withColumn("window_date", F.to_date("window_start"))
    live_q = with_trigger(windows.writeStream.format("parquet").option("path", live_path)
                      .option("checkpointLocation", f"{checkpoint}/live")
                      .partitionBy("window_date").outputMode("append"), trigger).start()
    return [archive, rejects, live_q]


def await_any(spark: SparkSession, queries: list[StreamingQuery],
              timeout_seconds: float | None = None) -> None:
    """Block until any of the session's stream queries ends, then stop the rest.

    The archive, reject and live queries share one source definition but
    commit independently; a failure in one stops the others so the tables
    do not drift apart silently. The failing query's error is re-raised.
    """
    try:
        if timeout_seconds is None:
            spark.streams.awaitAnyTermination()
        else:
            spark.streams.awaitAnyTermination(int(max(1, timeout_seconds)))
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
