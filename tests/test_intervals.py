"""Blocks of days, and events that hardly end."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import events as ev
from cellpulse.operators import intervals
from tests.test_events import _calendar, _readings


def test_blocks_make_up_each_interval_once(spark):
    rng = random.Random(3)
    first = dt.date(1969, 1, 1)
    spans = [(d := first + dt.timedelta(rng.randrange(900)), d + dt.timedelta(rng.randrange(-3, 700))) for _ in range(60)]
    spans.append((dt.date(2024, 2, 29), dt.date(9999, 12, 31)))
    frame = spark.createDataFrame(spans, "a date, b date")
    for a, b, blocks in frame.select("a", "b", intervals.day_blocks(F.col("a"), F.col("b"))).collect():
        assert len(blocks) <= 2 * (intervals.WIDTH - 1) * intervals.SIZES
        covered = sorted((x.block * 8 ** x.size, (x.block + 1) * 8 ** x.size) for x in blocks)
        assert all(one[1] == other[0] for one, other in zip(covered, covered[1:]))
        epoch = dt.date(1970, 1, 1)
        whole = [((a - epoch).days, (b - epoch).days + 1)] if a <= b else []
        assert [(covered[0][0], covered[-1][1])] * bool(covered) == whole


@pytest.fixture()
def endless(spark):
    """An event that never ends, one in the far future and a short one inside the first."""
    return _calendar(spark, [("A", "V1", "2024-01-01 10:00:00", "9999-12-31 00:00:00", 2.0, 5),
                             ("B", "V1", "2024-03-01 11:00:00", "2024-03-01 13:00:00", 3.0, 7),
                             ("C", "V1", "9998-01-01 00:00:00", "9998-01-02 00:00:00", 1.0, 9)])


def test_endless_events(spark, endless):
    assert ev.by_day(endless).count() < 150
    readings = _readings(spark, ["2023-12-31 10:00:00", "2024-03-01 12:00:00", "2031-05-01 00:00:00"])
    assert sorted((r.t[:4], r.ev_event_id) for r in ev.readings_in_events(readings, endless).collect()) == [
        ("2024", "A"), ("2024", "B"), ("2031", "A")]
    active = {r.t[:4]: r.active_attendance for r in ev.active_event_features(readings, endless).collect()}
    assert active == {"2023": 0, "2024": 7, "2031": 5}
    hours = {r.t[:4]: r.hours_to_next_event for r in ev.hours_to_next_event(readings, endless).collect()}
    far = (dt.datetime(9998, 1, 1) - dt.datetime(2031, 5, 1)).total_seconds() / 3600
    assert hours["2023"] == 24 and hours["2031"] == far
    assert sorted((r.event_id_a, r.event_id_b) for r in ev.overlapping_pairs(endless).collect()) == [("A", "B"), ("A", "C")]


def test_no_events(spark, endless):
    readings = _readings(spark, ["2024-03-01 12:00:00"])
    none = endless.where("false")
    assert ev.readings_in_events(readings, none).count() == 0 and ev.overlapping_pairs(none).count() == 0
    assert ev.active_event_features(readings, none).first().active_event_flag == 0
    assert ev.hours_to_next_event(readings, none).first().hours_to_next_event == -1.0
