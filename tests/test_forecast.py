"""Forecasts see exactly what the next reading's feature row would hold."""

import math
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F
from cellpulse.operators.features import next_reading_features, present_and_next_features
from cellpulse.plans import calendar, common, features
from cellpulse.sources.tables import read_table


def test_next_reading_features_match_the_row_that_follows(spark, small_dir):
    names = ["prb_lag_1", "prb_lag_4", "prb_lag_96", "prb_lag_672", "prb_roll_mean_1hr", "prb_roll_std_24hr",
             "hour_sin", "dow_cos", "hours_to_next_event"]

    def by_key(rows):
        return {(r[0], r[1]): r[2:] for r in rows.select("cell_id", "collection_timestamp", *names).collect()}

    readings = common.feature_readings(spark, small_dir)
    ahead = by_key(next_reading_features(readings, read_table(spark, small_dir, "cell_neighbors"),
                                         common.topology(spark, small_dir), calendar.calendar(spark, small_dir)))
    stored = by_key(features.build_feature_store(spark, small_dir))
    followed = {key for key in stored if (key[0], key[1] - timedelta(minutes=15)) in stored}
    assert len(followed) > len(stored) / 2
    assert {key: ahead[key] for key in followed} == {key: stored[key] for key in followed}
    # One pass over the readings gives both.
    present, coming = present_and_next_features(readings, read_table(spark, small_dir, "cell_neighbors"),
                                                common.topology(spark, small_dir), calendar.calendar(spark, small_dir))
    assert by_key(present) == stored and by_key(coming) == ahead


def test_warm_up_rows_are_told_without_sorting_the_features_again(spark, small_dir):
    splits = features.forecast_splits(spark, small_dir, warmup=1000)
    assert "Window" not in splits._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[0]
    order = Window.partitionBy("cell_id").orderBy("collection_timestamp")
    rows = features.build_feature_store(spark, small_dir).select("cell_id", "collection_timestamp", F.row_number().over(order).alias("nth"))
    assert {tuple(r) for r in splits.select("cell_id", "collection_timestamp").collect()} == \
        {tuple(r)[:2] for r in rows.where("nth > 1000").collect()} != set()
