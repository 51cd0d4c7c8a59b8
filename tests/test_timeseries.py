import math

from pyspark.sql import functions as F

from cellpulse.operators import timeseries


def test_lags_and_rolling_exclude_current_row(spark):
    df = spark.createDataFrame([("c", 1, 10.0), ("c", 2, 20.0), ("c", 3, 30.0)],
                               "cell_id string, collection_timestamp int, dl double")
    out = timeseries.add_lags_and_rolling(df, "dl", offsets=(1,), spans={"1hr": 4}) \
        .orderBy("collection_timestamp").collect()
    assert [r["prb_lag_1"] for r in out] == [None, 10.0, 20.0]
    assert [r["prb_roll_mean_1hr"] for r in out] == [None, 10.0, 15.0]
    assert out[1]["prb_roll_std_1hr"] is None
    assert math.isclose(out[2]["prb_roll_std_1hr"], 7.0710678, rel_tol=1e-6)


def test_future_rows_do_not_change_earlier_features(spark):
    base = [("c", i, float(i * 3 % 7)) for i in range(1, 30)]
    more = base + [("c", i, 99.0) for i in range(30, 40)]
    schema = "cell_id string, collection_timestamp int, dl double"
    a = timeseries.add_lags_and_rolling(spark.createDataFrame(base, schema), "dl")
    b = timeseries.add_lags_and_rolling(spark.createDataFrame(more, schema), "dl") \
        .filter(F.col("collection_timestamp") < 30)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_long_spans_equal_their_frames_without_passing_over_them(spark):
    from pyspark.sql import Window
    rows = [(c, i, None if i % 11 == 3 else float(i * i % 37) / 7) for c, n in (("a", 230), ("b", 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "cell_id string, collection_timestamp int, dl double")
    for ahead in (0, 1):
        frame = Window.partitionBy("cell_id").orderBy("collection_timestamp").rowsBetween(ahead - 96, ahead - 1)
        out = timeseries.add_rolling(df, "dl", {"24hr": 96}, ahead=ahead)
        assert "-96" not in out._jdf.queryExecution().optimizedPlan().toString()
        both = out.select("*", F.avg("dl").over(frame).alias("mean"), F.stddev_samp("dl").over(frame).alias("std")).collect()
        for r in both:
            for got, want in ((r["prb_roll_mean_24hr"], r["mean"]), (r["prb_roll_std_24hr"], r["std"])):
                assert (got is None) == (want is None) and (got is None or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12))


def test_lags_and_statistics_take_three_passes_over_the_rows(spark):
    df = spark.range(9).selectExpr("'c' cell_id", "id collection_timestamp", "cast(id as float) dl_prb_utilization_pct")
    plan = timeseries.add_lags_and_rolling(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") <= 3


def test_runs_split_on_gap_and_unflagged(spark):
    ts = ["2024-01-01 00:00:00", "2024-01-01 00:15:00", "2024-01-01 00:30:00",
          "2024-01-01 01:00:00", "2024-01-01 01:15:00", "2024-01-01 01:30:00"]
    flags = [True, True, False, True, True, True]
    rows = [("c", t, f, float(i)) for i, (t, f) in enumerate(zip(ts, flags))]
    df = spark.createDataFrame(rows, "cell_id string, t string, s boolean, v double") \
        .withColumn("collection_timestamp", F.col("t").cast("timestamp"))
    df = df.filter(F.col("t") != "2024-01-01 01:15:00")  # leave a 30-minute gap
    got = sorted((str(r["episode_start"]), r["readings"], r["max_dl"]) for r in
                 timeseries.runs(df, "s", 900, value="v").collect())
    assert got == [("2024-01-01 00:00:00", 2, 1.0), ("2024-01-01 01:00:00", 1, 3.0),
                   ("2024-01-01 01:30:00", 1, 5.0)]


def test_missing_points_equal_brute_force(spark):
    cells = spark.createDataFrame([("a",), ("b",)], "cell_id string")
    grid = timeseries.expected_grid(cells, "2024-01-01 00:00:00", "2024-01-01 01:00:00")
    seen = spark.createDataFrame([("a", "2024-01-01 00:15:00"), ("a", "2024-01-01 00:15:00"),
                                  ("b", "2024-01-01 01:00:00"), ("z", "2024-01-01 00:00:00")],
                                 "cell_id string, t string") \
        .withColumn("collection_timestamp", F.col("t").cast("timestamp"))
    got = {(r["cell_id"], str(r["collection_timestamp"])) for r in
           timeseries.missing_points(grid, seen).collect()}
    expected = {(c, f"2024-01-01 {h}") for c in "ab"
                for h in ("00:00:00", "00:15:00", "00:30:00", "00:45:00", "01:00:00")}
    expected -= {("a", "2024-01-01 00:15:00"), ("b", "2024-01-01 01:00:00")}
    assert got == expected


def test_single_purpose_operators_agree_with_combined(spark):
    rows = [("c", i, float((i * 7) % 11)) for i in range(1, 120)] + [("d", 1, 5.0)]
    df = spark.createDataFrame(rows, "cell_id string, collection_timestamp int, dl double")
    both = timeseries.add_lags_and_rolling(df, "dl")
    split = timeseries.add_rolling(timeseries.add_lags(df, "dl"), "dl")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, split.select(*both.columns).collect()))
