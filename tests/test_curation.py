from pyspark.sql import functions as F

from cellpulse.functions import quality
from cellpulse.operators import curation
from cellpulse.plans import common


def _raw(spark, rows):
    return spark.createDataFrame(
        rows, "file_name string, meas_obj_ldn string, meas_results string, suspect_flag string")


def _topology(spark):
    return spark.createDataFrame(
        [("CELL000001", "ENB00001", "M1", "LTE", "B13")],
        "cell_id string, enb_id string, market string, carrier_technology string, carrier_band string")


def test_parse_positional_counters_and_times(spark):
    raw = _raw(spark, [
        ("2024-02/a", "CellID=CELL000001", "1 2 3 96.0 5 6 0.5 8 9 100", "2024-02-29T20:45:00"),
        ("2024-02/a", "CellID=CELL000001", "1 2 3 4 5 6 7 8 9", "2024-02-29T20:45:00.000"),
        ("2024-02/a", "CellID=CELL000001", "1 2 3 4 5 6 7 8 9 10 11", "0000-00-00T00:00:00"),
        ("2024-02/a", None, None, "2024-02-29T20:45:00 "),
        ("2024-02/a", "CellID=cell000001 ", "x 2 3 4.5 5 6 7 8 9 10", None),
    ])
    rows = curation.parse_raw_rows(raw).collect()
    assert rows[0]["active_ue_count"] == 96
    assert rows[0]["availability_pct"] == 100.0
    assert rows[1]["availability_pct"] is None  # only nine counters
    assert str(rows[1]["collection_timestamp"]) == "2024-02-29 20:45:00"
    assert rows[2]["collection_timestamp"] is None and rows[2]["availability_pct"] == 10.0
    assert rows[3]["cell_id"] is None and rows[3]["collection_timestamp"] is None
    assert rows[4]["cell_id"] == "cell000001 "
    assert rows[4]["dl_prb_utilization_pct"] is None and rows[4]["active_ue_count"] is None


def test_quality_reasons_first_failure_wins(spark):
    raw = _raw(spark, [
        ("f", "CellID=CELL000001", "0 1 1 1 1 1 1 1 1 100", "2024-01-01T00:00:00"),
        ("f", "CellID=CELL000001", "100 1 1 1 1 1 1 1 1 100", "2024-01-01T00:15:00"),
        ("f", "CellID=CELL000001", "100.25 1 1 1 1 1 1 1 1 100", "2024-01-01T00:30:00"),
        ("f", "CellID=CELL000001", " 1 1 1 1 1 1 1 1 100", "2024-01-01T00:45:00"),
        ("f", "CellID=BAD", "150 1 1 1 1 1 1 1 1 100", "2024-01-01T00:45:00"),
        ("f", None, "150 1 1 1 1 1 1 1 1 100", "2024-01-01T00:45:00"),
        ("f", "CellID=CELL000002", "NaN 1 1 1 1 1 1 1 1 100", "2024-01-01T00:45:00"),
        ("f", "CellID=CELL000002", "5 1 1 1 1 1 1 1 1 101", "2024-01-01T00:45:00"),
        ("f", "CellID=CELL000002", "5 1 1 1 1 1 1 1 1 97", None),
        ("f", "", "5 1 1 1 1 1 1 1 1 97", "2024-01-01T00:45:00"),
    ])
    got = [r["dq_failure_reason"] for r in curation.curate(raw, _topology(spark)).collect()]
    assert got == [None, None, quality.REASON_DL_RANGE, quality.REASON_MISSING,
                   quality.REASON_BAD_ID, quality.REASON_NULL_ID, quality.REASON_DL_RANGE,
                   quality.REASON_AVAIL_RANGE, quality.REASON_MISSING, quality.REASON_BAD_ID]


def test_health_profiles(spark):
    df = spark.createDataFrame([(97.0, 82.0), (None, None)], "av double, dl double")
    batch = df.select(quality.outage_flag(F.col("av"), quality.BATCH).alias("o"),
                      quality.saturated_flag(F.col("dl"), quality.BATCH).alias("s")).collect()
    stream = df.select(quality.outage_flag(F.col("av"), quality.STREAM).alias("o"),
                       quality.saturated_flag(F.col("dl"), quality.STREAM).alias("s")).collect()
    assert (batch[0]["o"], batch[0]["s"]) == (True, True)
    assert (stream[0]["o"], stream[0]["s"]) == (False, False)
    assert (batch[1]["o"], batch[1]["s"]) == (None, None)
    assert (stream[1]["o"], stream[1]["s"]) == (False, False)


def test_every_raw_row_lands_in_exactly_one_table(spark, small_dir):
    judged = common.curation_rows(spark, small_dir)
    total = common.raw_pm(spark, small_dir).count()
    assert curation.passing(judged).count() + curation.rejected(judged).count() == total


def test_unique_readings_drop_conflicts_keep_one_copy(spark):
    rows = spark.createDataFrame(
        [("c", 1, 1.0, None), ("c", 1, 1.0, None), ("c", 2, 1.0, 2.0), ("c", 2, 1.5, 2.0),
         ("d", 1, None, None)], "cell_id string, collection_timestamp int, a double, b double")
    out = sorted(tuple(r) for r in curation.unique_readings(rows).collect())
    assert out == [("c", 1, 1.0, None), ("d", 1, None, None)]


def test_unique_readings_tell_null_from_value_and_never_sort(spark, small_dir):
    rows = spark.createDataFrame(
        [("c", 1, 1.0, "m"), ("c", 1, None, "m"), ("c", 2, float("nan"), "m"), ("c", 2, float("nan"), "m"), ("d", 1, 0.0, None)],
        "cell_id string, collection_timestamp int, a double, market string")
    out = {(r.cell_id, r.collection_timestamp): (str(r.a), r.market)
           for r in curation.unique_readings(rows, follows=["market"]).collect()}
    assert out == {("c", 2): ("nan", "m"), ("d", 1): ("0.0", None)}
    plan = common.unique_passing(spark, small_dir, drop_outages=True)._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_readings_move_once_before_they_are_compared(spark, small_dir):
    from cellpulse.operators import load
    judged = load.load_anomalies(common.unique_passing(spark, small_dir, drop_outages=True))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.partition("Exchange hashpartitioning(cell_id")
    assert "Window" in above and "Exchange" not in above.replace("BroadcastExchange", "")
    assert "_lo" not in below and "partial_min" not in below


def test_schema_report_flags_required_nulls(spark):
    from cellpulse import schemas
    df = spark.createDataFrame([("CELL000001", None)], "cell_id string, availability_pct float")
    rep = {r["column_name"]: r for r in
           curation.schema_report(df, schemas.CURATED, schemas.CURATED_REQUIRED).collect()}
    assert rep["cell_id"]["violation"] is False
    assert rep["availability_pct"]["violation"] is True
    assert rep["active_ue_count"]["data_type"] == "INT"
    assert [rep[c]["position"] for c in ("cell_id", "load_ts")] == [1, 16]


def test_scale_conf_sizes_shuffles_by_input():
    from cellpulse.session import scale_conf
    small = scale_conf(10 * 1024 * 1024, 8)
    big = scale_conf(100 * 1024 ** 4, 4000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (128 * 1024 ** 2))
    assert scale_conf(64 * 1024 ** 3, 100)["spark.sql.shuffle.partitions"] == "512"


def test_number_and_time_text_edges(spark):
    from cellpulse.functions import parsing
    from pyspark.sql.types import DoubleType, IntegerType
    row = spark.createDataFrame([("96d", "5f", "96.0", "2024-03-05T00:15:00.1234567", "CellID=" + "x" * 1_100_000)],
                                "a string, b string, c string, t string, ldn string").select(
        parsing.to_number(F.col("a"), DoubleType()).alias("a"), parsing.to_number(F.col("b"), IntegerType()).alias("b"),
        parsing.to_number(F.col("c"), IntegerType()).alias("c"), parsing.utc_timestamp("t").cast("string").alias("t"),
        F.length(parsing.cell_from_ldn("ldn")).alias("n")).first()
    assert (row.a, row.b, row.c, row.t, row.n) == (None, None, 96, "2024-03-05 00:15:00.123456", 1_100_000)


def test_counters_are_read_once_and_suffixes_are_refused(spark, small_dir):
    plan = common.passing_readings(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "try_cast" in line]
    # Counters and times made up for the test.
    rows = spark.createDataFrame(
        [("CellID=A", "1.5 2d 3. 4.0 5.5f 6 NaN 8\t 9D\t 10", "2024-03-05T00:15:00"), ("CellID=B", None, "2024-02-30T00:15:00"),
         ("CellID=C", "1", "0000-00-00T00:00:00"), ("CellID=D", "2 ", "2024-03-05T24:00:00")],
        "meas_obj_ldn string, meas_results string, suspect_flag string")
    got = {r["cell_id"]: tuple(r)[1:] for r in curation.parse_raw_rows(rows).withColumn("collection_timestamp", F.col("collection_timestamp").cast("string")).collect()}
    assert str(got["A"][2:]) == "(1.5, None, 3.0, 4, None, 6, nan, 8.0, None, 10.0)" and got["A"][0] == "2024-03-05 00:15:00"
    assert [got[c][0] for c in "BCD"] == [None] * 3 and got["C"][2] == 1.0


def test_partitions_of_compared_readings_follow_their_size(spark, small_dir):
    from cellpulse.operators.joins import dealt_by
    rows = common.raw_pm(spark, small_dir)
    assert dealt_by(rows, "meas_obj_ldn").rdd.getNumPartitions() == 4
    assert dealt_by(rows, "meas_obj_ldn", partition_bytes=1000).rdd.getNumPartitions() > 20


def test_judged_readings_are_stored_where_they_are(spark, small_dir, monkeypatch):
    from cellpulse.plans import curation as jobs
    from cellpulse.sources import sinks
    moved, balance = [], sinks._balanced
    monkeypatch.setattr(sinks, "_balanced", lambda df, by: moved.append(by) or balance(df, by))
    jobs.curate_pm_files(spark, small_dir)
    assert moved == [["collection_date"], None]
