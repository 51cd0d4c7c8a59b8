import os

from pyspark.sql import functions as F

from cellpulse.streaming import decode, jobs, live

PAYLOAD_SCHEMA = "msg_offset bigint, msg_ts timestamp, value string"
HEADER = ("cell_id,collection_timestamp,technology,dl_prb_utilization_pct,ul_prb_utilization_pct,"
          "dl_throughput_mbps,active_ue_count,rrc_connected_avg,availability_pct")


def test_tower_lines_accept_and_reject(spark):
    # An invented tower upload with blank, short and malformed lines.
    value = "\r\n".join([HEADER, "CELL000001,2024-03-04T00:00:00.123456,LTE,50,96,1,2,3,100",
                         "", "CELL000001,2024-03-04T00:05:00,LTE,60,1,2,3,100",
                         ",2024-03-04T00:05:00,LTE,1,2,3,4,5,6",
                         "CELL000002,2024-03-04 00:05:00,LTE,1,2,3,4,5,6",
                         "CELL000003,2024-03-04T00:05:00,NR,x,2,3,4.0,5,94"])
    df = spark.createDataFrame([(7, None, value)], PAYLOAD_SCHEMA)
    judged = decode.judge_tower_lines(decode.tower_lines(df))
    rej = {r["line_no"]: r["reason"] for r in decode.tower_rejects(judged).collect()}
    assert rej == {4: decode.REASON_FIELDS, 5: decode.REASON_NULL_CELL, 6: decode.REASON_BAD_TIME}
    ok = {r["line_no"]: r for r in decode.tower_readings(judged).collect()}
    assert set(ok) == {2, 7}
    assert ok[2]["ul_prb_utilization_pct"] == 96.0 and ok[2]["is_outage"] is False
    assert ok[7]["dl_prb_utilization_pct"] is None and ok[7]["is_saturated"] is False
    assert ok[7]["dq_passed"] is False and ok[7]["is_outage"] is True
    assert ok[7]["active_ue_count"] == 4


def test_json_messages_split_into_rows_and_rejects(spark):
    # Invented reading messages, one truncated, for the test.
    msgs = spark.createDataFrame([
        (0, 1, '{"cell_id": "CELL000001", "active_ue_count": "12", "collection_timestamp": "2024-03-05T00:15:00Z", "x": {"y": 1}}'),
        (0, 1, '{"cell_id": "CELL000001", "active_ue_count": "12", "collection_timestamp": "2024-03-05T00:15:00Z", "x": {"y": 1}}'),
        (0, 2, '{"cell_id": "CELL000002", "active_ue_count": 5, "collection_date": "2024-03-05"}'),
        (1, 2, '{"cell_id": "CELL0000'),
        (1, 3, '[1, 2]'),
        (1, 4, '{"market": "A", "cell_id": "CELL000003", "market": "B", "x": {"y": 1, "y": 2}}'),
    ], "msg_partition int, msg_offset bigint, value string").withColumn("msg_ts", F.current_timestamp())
    unique = decode.distinct_messages(msgs)
    rows = {(r["msg_partition"], r["msg_offset"]): r for r in decode.decode_json_readings(unique).collect()}
    rejects = {(r["msg_partition"], r["msg_offset"]) for r in decode.json_rejects(unique).collect()}
    assert set(rows) == {(0, 1), (0, 2), (1, 4)} and rejects == {(1, 2), (1, 3)}
    assert rows[(0, 1)]["active_ue_count"] is None
    assert rows[(1, 4)]["market"] == "B"
    assert str(rows[(0, 1)]["collection_timestamp"]) == "2024-03-05 00:15:00"
    assert rows[(0, 2)]["active_ue_count"] == 5 and str(rows[(0, 2)]["collection_date"]) == "2024-03-05"


def _write_batch(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def test_live_windows_late_data_and_restarts(spark, scratch_dir):
    src, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(src)
    schema = "cell_id string, t string, ul_prb_utilization_pct double"
    batches = [[("c", "2024-01-01 10:00:00", 10.0), ("c", "2024-01-01 10:05:00", 20.0),
                ("c", "2024-01-01 10:11:00", 30.0)],
               [("c", "2024-01-01 10:02:00", 90.0), ("c", "2024-01-01 09:40:00", 99.0)],
               [("c", "2024-01-01 10:40:00", 0.0)]]
    emitted = []
    for i, rows in enumerate(batches):
        staged = os.path.join(scratch_dir, f"stage{i}")
        _write_batch(spark, staged, "b", rows, schema)
        os.rename(os.path.join(staged, "b"), os.path.join(src, f"batch{i}"))
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
                  .withColumn("collection_timestamp", F.col("t").cast("timestamp"))
                  .withColumn("dl_throughput_mbps", F.lit(1.0))
                  .withColumn("active_ue_count", F.lit(1)))
        q = (live.live_features(stream).writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", ckpt).outputMode("append")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        now = {(str(r["window_start"])[11:16], r["rolling_ul_utilization_pct"])
               for r in spark.read.parquet(sink).collect()} if os.path.exists(sink) else set()
        emitted.append(now - set().union(*[set(e) for e in emitted]) if emitted else now)
    assert emitted[0] == {("09:50", 10.0), ("09:55", 15.0)}
    assert emitted[1] == set()
    assert emitted[2] == {("10:00", 37.5), ("10:05", 25.0), ("10:10", 30.0)}


def test_replay_reads_upload_text_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "readings")
    spark.sql("select 1L as msg_offset, 'c' as cell_id, timestamp'2024-01-01 10:00:00' as collection_timestamp, "
              "10.0D as ul_prb_utilization_pct, 1.0D as dl_throughput_mbps, 1 as active_ue_count").write.parquet(source)
    windows = live.replay_live_windows(spark.read.parquet(source))
    assert windows.inputFiles() and not any(source in name for name in windows.inputFiles())


def test_replay_equals_documented_sequence(spark):
    rows = [(1, "c", "2024-01-01 10:00:00", 10.0), (1, "c", "2024-01-01 10:05:00", 20.0),
            (1, "c", "2024-01-01 10:11:00", 30.0), (2, "c", "2024-01-01 10:02:00", 90.0),
            (2, "c", "2024-01-01 09:40:00", 99.0), (3, "c", "2024-01-01 10:40:00", 0.0)]
    df = spark.createDataFrame(rows, "msg_offset long, cell_id string, t string, ul_prb_utilization_pct double") \
        .withColumn("collection_timestamp", F.col("t").cast("timestamp")) \
        .withColumn("dl_throughput_mbps", F.lit(1.0)).withColumn("active_ue_count", F.lit(1))
    got = {(str(r["window_start"])[11:16], r["rolling_ul_utilization_pct"])
           for r in live.replay_live_windows(df).collect()}
    assert got == {("09:50", 10.0), ("09:55", 15.0), ("10:00", 37.5), ("10:05", 25.0),
                   ("10:10", 30.0)}


def test_prefix_max_across_buckets(spark):
    vals = [(i, (i * 37) % 101) for i in range(1, 60)]
    df = spark.createDataFrame(vals, "o long, v long")
    got = {r["o"]: r["m"] for r in live.exclusive_prefix_max(df, "o", "v", "m", bucket_size=7).collect()}
    running = None
    for o, v in vals:
        assert got[o] == running
        running = v if running is None else max(running, v)


def test_tower_stream_job_matches_replay(spark, scratch_dir, small_dir):
    from cellpulse.sources.tables import read_table
    payloads = read_table(spark, small_dir, "tower_payloads").orderBy("msg_offset").limit(12)
    src = os.path.join(scratch_dir, "payloads")
    rows = payloads.collect()
    for r in rows:
        spark.createDataFrame([r], payloads.schema).coalesce(1).write.parquet(
            os.path.join(src, f"p{r['msg_offset']:08d}"))
    topo = read_table(spark, small_dir, "topology")
    stream = (spark.readStream.schema(payloads.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    out = {k: os.path.join(scratch_dir, k) for k in ("archive", "rejects", "live", "ckpt")}
    running = jobs.run_tower_streams(stream, topo, out["archive"], out["rejects"], out["live"],
                                     out["ckpt"], trigger="availableNow")
    for q in running:
        q.awaitTermination()
    spark.streams.resetTerminated()
    jobs.await_any(spark, running, timeout_seconds=1)
    assert not any(q.isActive for q in running)
    static = spark.createDataFrame(rows, payloads.schema)
    want = live.replay_live_windows(jobs.curated_tower_readings(static, topo))
    got = spark.read.parquet(out["live"]).drop("window_date")
    key = ["cell_id", "window_start"]
    assert sorted(map(tuple, got.select(*live.OUTPUT).orderBy(*key).collect())) == \
        sorted(map(tuple, want.orderBy(*key).collect()))
    archived = spark.read.parquet(out["archive"]).count()
    assert archived == jobs.curated_tower_readings(static, topo).count()


def test_json_messages_are_strict(spark):
    # Invented payloads at the edge of valid JSON.
    accepted = ['{"cell_id":"A"}', '{"cell_id":"A"}\n', '{}']
    rejected = ['{"cell_id":"A"}{"cell_id":"B"}', '{"cell_id":"A"} x}', "{'cell_id':'A'}", '{"a":1},{"b":2}',
                '{"a":1}, "y":{"b":2}', '[1]', '', None]
    msgs = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(accepted + rejected)],
                                 "msg_partition int, msg_offset bigint, msg_ts timestamp, value string")
    assert {r.msg_offset for r in decode.decode_json_readings(msgs).collect()} == set(range(len(accepted)))
    assert decode.json_rejects(msgs).count() == len(rejected)


def test_json_fields_need_their_json_type(spark):
    msgs = spark.createDataFrame([(0, 1, None, '{"cell_id": 5, "dl_prb_utilization_pct": "NaN", "is_outage": true, '
                                   '"ul_prb_utilization_pct": 7, "collection_date": "2024-03-05Z"}')],
                                 "msg_partition int, msg_offset bigint, msg_ts timestamp, value string")
    row = decode.decode_json_readings(msgs).first()
    assert row.cell_id is None and row.dl_prb_utilization_pct is None and row.is_outage is True
    assert row.ul_prb_utilization_pct == 7 and str(row.collection_date) == "2024-03-05"


def test_late_messages_reach_the_sink_and_repeats_do_not(spark, scratch_dir):
    import datetime
    src, sink, rejects, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "sink", "rejects", "ckpt"))
    schema = "msg_partition int, msg_offset bigint, msg_ts timestamp, value string"
    day = lambda d: datetime.datetime(2024, 3, d)
    good = '{"cell_id": "CELL000001", "collection_date": "2024-03-05"}'
    # A second partition is two days behind; the last delivery repeats an old message.
    batches = [[(0, 1, day(6), good)], [(1, 1, day(4), good), (1, 2, day(4), "{")], [(0, 1, day(8), good), (0, 2, day(8), good)]]
    for i, rows in enumerate(batches):
        _write_batch(spark, src, f"b{i}", rows, schema)
        stream = jobs.read_message_files(spark, src, spark.createDataFrame([], schema).schema, 1)
        for q in jobs.ingest_json_stream(stream, sink, ckpt, rejects, trigger=None):
            q.awaitTermination()
    assert sorted((r.msg_partition, r.msg_offset) for r in spark.read.parquet(sink).collect()) == [(0, 1), (0, 2), (1, 1)]
    assert [(r.msg_partition, r.msg_offset) for r in spark.read.parquet(rejects).collect()] == [(1, 2)]
