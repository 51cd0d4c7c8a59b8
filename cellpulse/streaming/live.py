"""Live sliding-window load features per cell.

Windows last 15 minutes and slide by 5 (epoch aligned); a line belongs to
three windows. The stream job uses a 1-minute watermark and append mode, so
each window is emitted once, when the watermark passes its end, and is never
revised. ``replay_live_windows`` computes exactly what that stream emits
when payloads arrive one per micro-batch in offset order, as a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cellpulse.operators.joins import small_side
from cellpulse.sources.sinks import stored

SIZE_MIN, SLIDE_MIN, DELAY_MIN = 15, 5, 1
MEASURES = {"rolling_ul_utilization_pct": "ul_prb_utilization_pct",
            "rolling_dl_throughput_mbps": "dl_throughput_mbps",
            "rolling_active_ue_count": "active_ue_count"}
OUTPUT = ["cell_id", "window_start", "window_end", *MEASURES]


def live_features(readings: DataFrame, ts: str = "collection_timestamp",
                  size: str = f"{SIZE_MIN} minutes", slide: str = f"{SLIDE_MIN} minutes",
                  delay: str = f"{DELAY_MIN} minute") -> DataFrame:
    """Streaming aggregate: watermark, sliding window, per-cell means."""
    return (readings.withWatermark(ts, delay)
            .groupBy(F.window(ts, size, slide).alias("w"), "cell_id")
            .agg(*[F.avg(src).alias(dst) for dst, src in MEASURES.items()])
            .select("cell_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), *MEASURES))


def exclusive_prefix_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                         bucket_size: int = 1 << 16) -> DataFrame:
    """Running max of ``value_col`` over strictly earlier ``order_col`` rows.

    A two-level scan, so no single task sees every row: rows are cut into
    contiguous ``order_col`` buckets; bucket maxima (one row per bucket) get
    an exclusive prefix max; within each bucket a window adds the running
    max of earlier rows. ``order_col`` must be unique.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_size))
    keyed = df.withColumn("_bucket", b)
    per_bucket = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    carried = per_bucket.withColumn("_carry", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    inner = keyed.withColumn("_inner", F.max(value_col).over(
        Window.partitionBy("_bucket").orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)))
    return (inner.join(small_side(carried), "_bucket", "left")
            .withColumn(out_col, F.greatest("_carry", "_inner"))
            .drop("_bucket", "_carry", "_inner"))


def replay_live_windows(readings: DataFrame, ts: str = "collection_timestamp") -> DataFrame:
    """Windows the streaming job emits when each payload is one micro-batch.

    The watermark at a payload is the latest reading time of all earlier
    payloads minus the delay; a line counts in a window only if the window
    ends after it. A window is emitted once the final watermark reaches its
    end. Readings are stored, as they are looked at for both watermarks and for
    the windows, and reading upload text is most of the work.
    """
    readings = stored(readings.select("msg_offset", "cell_id", ts, *MEASURES.values()), "live-readings", balanced=True)
    per_payload = readings.groupBy("msg_offset").agg(F.max(ts).alias("_pmax"))
    marks = exclusive_prefix_max(per_payload, "msg_offset", "_pmax", "_seen").select(
        "msg_offset", (F.col("_seen") - F.expr(f"INTERVAL {DELAY_MIN} MINUTE")).alias("_wm"))
    # The final watermark is one scalar; it becomes a literal filter bound.
    final_wm = readings.agg((F.max(ts) - F.expr(f"INTERVAL {DELAY_MIN} MINUTE")).alias("w")).first()["w"]
    slide_s, size_s = SLIDE_MIN * 60, SIZE_MIN * 60
    first_start = F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1e6 * slide_s)) * slide_s)
    starts = F.array(*[first_start - F.expr(f"INTERVAL {i * SLIDE_MIN} MINUTES")
                       for i in range(SIZE_MIN // SLIDE_MIN)])
    lines = (readings.join(marks, "msg_offset", "left")
             .withColumn("window_start", F.explode(starts))
             .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS"))
             .filter(F.col("_wm").isNull() | (F.col("window_end") > F.col("_wm"))))
    agg = (lines.groupBy("cell_id", "window_start", "window_end")
           .agg(*[F.avg(src).alias(dst) for dst, src in MEASURES.items()]))
    if final_wm is None:
        return agg.limit(0).select(*OUTPUT)
    return agg.filter(F.col("window_end") <= F.lit(final_wm)).select(*OUTPUT)
