"""The curated table of all feeds: exactly-once loads, new months, crashes between write and commit."""

import os

import pytest
from pyspark.sql import functions as F

from cellpulse import schemas
from cellpulse.plans import common, curated_table, kpis, streams
from cellpulse.sources.tables import read_table


def contents(frame):
    return sorted(map(str, frame.drop("load_ts", "batch").collect()))


def test_the_table_has_its_own_list_of_columns():
    assert [f.name for f in schemas.CURATED.fields] == schemas.CURATED.names
    assert curated_table.TABLE.names == [*schemas.CURATED.names, "source", "batch"]


def test_adding_a_month_equals_loading_everything(spark, small_dir, scratch_dir):
    raw, topo = common.raw_pm(spark, small_dir), common.topology(spark, small_dir)
    whole, grown = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "grown")
    curated_table.load_files(raw, topo, whole)
    for month in ("2024-02", "2024-03", "2024-03"):  # the last load repeats the one before
        curated_table.load_files(raw.where(F.col("file_name").startswith(month)), topo, grown)
    for table in ("curated", "kpi_windows"):
        one, other = (spark.read.parquet(f"{root}/{table}") for root in (whole, grown))
        assert contents(one) == contents(other.select(*one.columns)) and one.count() > 0
    report = {r.collection_date: r for r in curated_table.month_report(spark, grown, "2024-03").collect()}
    days = {r.collection_date: r["count"] for r in common.passing_readings(spark, small_dir).groupBy("collection_date").count().collect()}
    assert all(r.rows_before + r.rows_added == days[day] for day, r in report.items())
    assert {r.late for r in report.values()} == {True, False}
    day = max(report)
    assert report[day].kpi_windows == kpis.daily_kpi_windows(spark, small_dir, str(day)).count()


def test_a_load_that_broke_off_is_replaced(spark, small_dir, scratch_dir, monkeypatch):
    raw, topo = common.raw_pm(spark, small_dir), common.topology(spark, small_dir)

    def breaks_off(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(curated_table, "rebuild_kpis", breaks_off)
        curated_table.load_files(raw, topo, scratch_dir)
    curated_table.load_files(raw, topo, scratch_dir)
    assert curated_table.read_curated(spark, scratch_dir).count() == common.passing_readings(spark, small_dir).count()


def test_all_feeds_arrive_once(spark, small_dir, scratch_dir, monkeypatch):
    wanted = {"file": common.passing_readings(spark, small_dir).count(),
              "message": streams.message_readings(spark, small_dir).count(),
              "tower": streams.tower_readings(spark, small_dir).count()}
    whole = curated_table.write_batch

    def crashes_after_writing(rows, root, source):
        whole(rows, root, source)
        if source == "tower":
            raise RuntimeError("made up for the test: lost before the checkpoint")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="lost before the checkpoint"):
        patched.setattr(curated_table, "write_batch", crashes_after_writing)
        curated_table.fill(spark, small_dir, scratch_dir)
    for _ in range(2):
        table = curated_table.fill(spark, small_dir, scratch_dir)
        assert {r.source: r["count"] for r in table.groupBy("source").count().collect()} == wanted
    assert table.where("load_ts is null or dq_passed is null and source = 'file'").count() == 0
    towers = table.where("source = 'tower'")
    known = read_table(spark, small_dir, "topology").select("cell_id", F.col("enb_id").alias("known")).distinct()
    assert towers.join(known, "cell_id").where("enb_id <> known or enb_id is null").count() == 0
    assert towers.where("collection_date <> to_date(collection_timestamp)").count() == 0
