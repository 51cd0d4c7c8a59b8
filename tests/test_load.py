"""Load jobs on readings made up for the tests."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.operators import load

START = datetime(2024, 2, 20)


def readings(spark, rows):
    """Rows of cell, time and load, with an outage flag where given."""
    full = [(c, t, float(dl), outage) for c, t, dl, outage in ((*r, False)[:4] for r in rows)]
    return (spark.createDataFrame(full, "cell_id string, collection_timestamp timestamp, dl_prb_utilization_pct float, is_outage boolean")
            .withColumn("collection_date", F.to_date("collection_timestamp"))
            .withColumn("is_saturated", F.col("dl_prb_utilization_pct") >= 80))


def test_anomalies_equal_a_plain_baseline(spark):
    rng = np.random.default_rng(1)
    rows = [("a", START + timedelta(days=d, hours=h, minutes=m), round(float(rng.normal(40, 5) + (90 if (d, h, m) == (9, 3, 15) else 0)), 2))
            for d in range(12) if d != 4 for h in (3, 4) for m in (0, 15, 30, 45)]
    rows += [("flat", START + timedelta(days=d, minutes=m), 7.0 if d < 9 else 70.0) for d in range(10) for m in (0, 15)]
    found = {(r.cell_id, r.collection_timestamp): r for r in load.load_anomalies(readings(spark, rows)).collect()}
    wanted = {}
    for cell, at, dl in rows:
        base = [np.float32(v) for c, t, v in rows if c == cell and t.hour == at.hour
                and timedelta(0) < at.date() - t.date() <= timedelta(days=7)]
        if len(base) >= 14 and np.std(base, ddof=1) > 1e-6:
            score = (dl - np.mean(base, dtype=float)) / np.std(base, ddof=1, dtype=float)
            if abs(score) > 3:
                wanted[cell, at] = (len(base), score)
    assert found.keys() == wanted.keys() and ("a", START + timedelta(days=9, hours=3, minutes=15)) in found
    assert all(found[k].baseline_readings == n and found[k].score == pytest.approx(s, rel=1e-5) for k, (n, s) in wanted.items())


def test_relief_picks_the_freest_neighbor(spark):
    at, later = START, START + timedelta(minutes=15)
    rows = [("a", at, 90), ("b", at, 50), ("c", at, 50), ("d", at, 10, True), ("e", at, 85), ("f", at, 0), ("b", later, 1),
            ("a", later, 80), ("e", later, 79.9)]
    edges = spark.createDataFrame([(s, t) for s, t in ("ac", "ab", "ab", "aa", "ad", "ae", "af", "ea", "ba")],
                                  "cell_id string, neighbor_cell_id string")
    # f has no topology row; b and c tie.
    topology = spark.createDataFrame([(c, 100.0) for c in "abcde"] + [("b", 100.0)], "cell_id string, max_dl_capacity_mbps double")
    found = {(r.cell_id, r.collection_timestamp): (r.candidates, r.relief_cell_id, r.spare_mbps)
             for r in load.relief_neighbors(readings(spark, rows), edges, topology).collect()}
    assert found == {("a", at): (2, "b", 50.0), ("a", later): (2, "b", pytest.approx(99.0)), ("e", at): (0, None, None)}


def test_outlook_equals_a_plain_regression(spark):
    rng = np.random.default_rng(2)
    rows, busy = [], {"rising": [], "falling": [], "full": [], "short": []}
    for cell, (level, change, days) in {"rising": (50, 1.5, 9), "falling": (60, -1, 8), "full": (85, 0.1, 7), "short": (50, 1, 6)}.items():
        for d in range(days + 1):
            loads = np.float32(rng.uniform(0, 20, 24))
            loads[d % 24] = np.float32(level + change * d + rng.normal())
            gap = d == 2  # an hour is missing, so the day does not count
            rows += [(cell, START + timedelta(days=d, hours=h), float(v)) for h, v in enumerate(loads) if not (gap and h == 23)]
            busy[cell] += [] if gap else [(d, float(loads.max()))]
    found = {r.cell_id: r for r in load.capacity_outlook(readings(spark, rows)).collect()}
    assert found.keys() == {"rising", "falling", "full"}
    for cell, row in found.items():
        days, loads = np.array(busy[cell]).T
        slope, level = np.polyfit(days, loads, 1)
        now = level + slope * days[-1]
        assert (row.days, row.last_date) == (len(days), (START + timedelta(days=days[-1])).date())
        assert row.daily_change == pytest.approx(slope) and row.current_load == pytest.approx(now)
        left = 0 if now >= 80 else (80 - now) / slope if slope > 0 else None
        assert row.days_to_saturation == (left and pytest.approx(left))
