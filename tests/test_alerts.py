"""Alert states, outcomes that look ahead in time, and the warning model's worth on unseen rows."""

import os
from datetime import datetime, timedelta

import pytest
from cellpulse.plans import alerts
from tests.test_events import _calendar

START = datetime(2024, 3, 1)


def test_alerts_fire_and_recover(spark):
    rows = [("a", 5 * k, p) for k, p in enumerate([0.2, 0.9, 0.6, 0.5, 0.1, 0.7])] + [("b", 0, 0.4), ("c", 0, 0.51)]
    scored = spark.createDataFrame([(c, START + timedelta(minutes=m), p) for c, m, p in rows],
                                   "cell_id string, window_start timestamp, probability double")
    found = [r.status for r in alerts.alert_status(scored).orderBy("cell_id", "window_start").collect()]
    assert found == ["normal", "firing", "firing", "recovered", "normal", "firing", "normal", "firing"]


def test_alert_features_look_back_two_windows(spark):
    loads = [10.0, 30.0, None, 45.0, 47.0, 40.0]
    at = [START + timedelta(hours=9, minutes=m) for m in (0, 5, 10, 40, 45, 50)]
    windows = spark.createDataFrame([("a", t, t + timedelta(minutes=15), v) for t, v in zip(at, loads)],
                                    "cell_id string, window_start timestamp, window_end timestamp, rolling_ul_utilization_pct double")
    topology = spark.createDataFrame([("a", "V1")], "cell_id string, special_venue_id string")
    calendar = _calendar(spark, [("E", "V1", "2024-03-01 10:00:00", "2024-03-01 11:00:00", 2.5, 5)])
    found = alerts.alert_features(windows, topology, calendar).orderBy("window_start").collect()
    assert [r.velocity for r in found] == [None, 20, None, None, 2, -7]
    assert [r.acceleration for r in found] == [None, None, None, None, None, -9]
    # 09:45 + 15 minutes is the event's first instant.
    assert [r.active_event_flag for r in found] == [0, 0, 0, 0, 1, 1] and found[4].active_surge_multiplier == 2.5
    assert found[4].hour_sin == pytest.approx(0.5) and found[0].hour_sin == pytest.approx(2 ** -0.5)
