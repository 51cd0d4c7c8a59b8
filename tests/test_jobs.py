"""Table-writing jobs: complete splits, idempotent reruns, stream restarts."""

import os

from pyspark.sql import functions as F

from cellpulse import schemas
from cellpulse.plans import calendar, common, curation, kpis, nightly
from cellpulse.sources.tables import read_table
from cellpulse.streaming import decode, jobs


def test_curation_writes_every_row_once(spark, small_dir, scratch_dir):
    cur, qua = os.path.join(scratch_dir, "curated"), os.path.join(scratch_dir, "quarantine")
    counts = curation.run_curation(common.raw_pm(spark, small_dir), common.topology(spark, small_dir),
                                   cur, qua, load_ts="2024-03-07 00:00:00")
    good, bad = spark.read.parquet(cur), spark.read.parquet(qua)
    assert good.count() == counts["curated"] and bad.count() == counts["quarantined"]
    assert good.count() + bad.count() == common.raw_pm(spark, small_dir).count()
    assert good.filter(~F.col("dq_passed")).count() == 0
    assert bad.filter(F.col("dq_failure_reason").isNull()).count() == 0
    assert set(f.name for f in schemas.CURATED.fields) == set(good.columns)
    assert any(d.startswith("collection_date=") for d in os.listdir(cur))


def test_daily_kpis_replace_their_day_and_skip_empty_days(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "kpi")
    readings = common.passing_readings(spark, small_dir)
    first = kpis.run_daily_kpis(readings, "2024-02-29", path)
    again = kpis.run_daily_kpis(readings, "2024-02-29", path)
    other = kpis.run_daily_kpis(readings, "2024-03-01", path)
    assert first == again > 0 and other > 0
    table = spark.read.parquet(path)
    assert table.count() == first + other
    assert table.groupBy("cell_id", "market", "window_start").count().filter("count > 1").count() == 0
    assert kpis.run_daily_kpis(readings, "2030-01-01", path) == 0
    assert spark.read.parquet(path).count() == first + other


def test_event_sync_rerun_changes_nothing(spark, small_dir, scratch_dir):
    feed = calendar.event_feed(spark, small_dir)
    cal = os.path.join(scratch_dir, "calendar")
    for day in ("2024-02-15", "2024-02-16", "2024-02-17"):
        n = calendar.run_event_sync(spark, feed, day, cal, os.path.join(scratch_dir, "archive"),
                                    os.path.join(scratch_dir, "outbox"))
    sent = spark.read.text(os.path.join(scratch_dir, "outbox", "*")).count()
    before = sorted(map(tuple, spark.read.parquet(cal).collect()))
    for day in ("2024-02-17", "2024-02-15", "2024-02-16"):
        again = calendar.run_event_sync(spark, feed, day, cal, os.path.join(scratch_dir, "archive"),
                                        os.path.join(scratch_dir, "outbox"))
        assert again == n == len(before)
        assert spark.read.text(os.path.join(scratch_dir, "outbox", "*")).count() == sent
    assert sorted(map(tuple, spark.read.parquet(cal).collect())) == before
    replay = sorted(map(tuple, calendar.calendar(spark, small_dir, "2024-02-17").collect()))
    assert before == replay
    assert os.path.isdir(os.path.join(scratch_dir, "archive", "2024", "02", "17"))


def test_nightly_rerun_is_idempotent(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    a = sorted(map(tuple, nightly.run_nightly(spark, small_dir, "2024-03-05", root).collect()))
    b = sorted(map(tuple, nightly.run_nightly(spark, small_dir, "2024-03-05", root).collect()))
    assert a == b
    store = spark.read.parquet(os.path.join(root, "ml_feature_store"))
    assert store.groupBy("cell_id", "collection_timestamp").count().filter("count > 1").count() == 0


def test_json_stream_restart_loses_and_repeats_nothing(spark, small_dir, scratch_dir):
    msgs = read_table(spark, small_dir, "pm_messages").orderBy("msg_offset")
    rows = msgs.collect()
    half = len(rows) // 2
    src = os.path.join(scratch_dir, "msgs")
    for i, chunk in enumerate((rows[:half], rows[:10] + rows[half:])):  # the second repeats 10
        spark.createDataFrame(chunk, msgs.schema).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        stream = jobs.read_message_files(spark, src, msgs.schema)
        for q in jobs.ingest_json_stream(stream, os.path.join(scratch_dir, "sink"),
                                         os.path.join(scratch_dir, "ckpt"),
                                         os.path.join(scratch_dir, "rejects"), trigger="availableNow"):
            q.awaitTermination()
    sink = spark.read.parquet(os.path.join(scratch_dir, "sink"))
    want = decode.decode_json_readings(decode.distinct_messages(msgs))
    assert sink.count() == want.count()
    assert sink.select("msg_partition", "msg_offset").distinct().count() == sink.count()
    assert sink.filter(F.col("load_ts").isNull()).count() == 0
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects")).count()
    assert rejects + sink.count() == decode.distinct_messages(msgs).count()


def test_event_backfill_rewrites_store(spark, small_dir, scratch_dir):
    from cellpulse.plans import features
    store, out = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "store2")
    feats = features.build_feature_store(spark, small_dir)
    features.run_feature_build(feats, store)
    features.run_event_backfill(spark, store, common.topology(spark, small_dir),
                                calendar.calendar(spark, small_dir), out)
    got = spark.read.parquet(out).select("cell_id", "collection_timestamp", "active_event_flag",
                                         "active_surge_multiplier", "active_attendance")
    want = features.backfill_event_features(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_purge_rewrites_live_table(spark, scratch_dir):
    from cellpulse.plans import streams
    rows = [("a", "2024-01-01 00:00:00", 1.0), ("b", "2024-01-01 00:00:00", 2.0),
            (None, "2024-01-01 00:05:00", 3.0), ("a", "2024-01-02 00:05:00", 4.0)]
    live = (spark.createDataFrame(rows, "cell_id string, t string, v double")
            .withColumn("window_start", F.col("t").cast("timestamp"))
            .withColumn("window_date", F.to_date("window_start")).drop("t"))
    path = os.path.join(scratch_dir, "live")
    live.write.partitionBy("window_date").parquet(path)
    assert streams.run_purge_cell(spark, path, "a") == 2
    assert streams.run_purge_cell(spark, path, "a") == 2
    left = sorted(((r["cell_id"] or ""), r["v"]) for r in spark.read.parquet(path).collect())
    assert left == [("", 3.0), ("b", 2.0)]
