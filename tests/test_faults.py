"""Fault jobs on readings made up for the tests, against plain loops."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.operators import faults
from cellpulse.plans import faults as jobs

START = datetime(2024, 2, 20)
STEP = timedelta(minutes=15)


def test_incidents_equal_a_search_over_all_outages(spark):
    rng = np.random.default_rng(4)
    cells = [f"C{i}" for i in range(12)]
    rows = [(c, START + STEP * int(s), bool(rng.random() < 0.3), float(rng.integers(0, 99)))
            for c in cells for s in range(30) if rng.random() < 0.9]
    edges = [(cells[i], cells[i + 1]) for i in range(0, 11) if i != 5] + [("C1", "C0"), ("C2", "C2"), ("C3", "gone")]
    sites = {c: f"S{i // 3}" for i, c in enumerate(cells) if c != "C4"}
    found = faults.outage_incidents(
        spark.createDataFrame([(c, t, o, a) for c, t, o, a in rows],
                              "cell_id string, collection_timestamp timestamp, is_outage boolean, availability_pct float"),
        spark.createDataFrame(edges * 2, "cell_id string, neighbor_cell_id string"),
        spark.createDataFrame(list(sites.items()) * 2, "cell_id string, site_id string")).collect()

    down = {(c, t): a for c, t, o, a in rows if o}
    near = {frozenset(e) for e in edges}
    left, wanted = set(down), set()
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            c, t = todo.pop()
            group.add((c, t))
            linked = {(d, u) for d, u in left if (d == c and abs(u - t) == STEP) or (u == t and frozenset((c, d)) in near)}
            left -= linked
            todo += linked
        start = min(t for _, t in group)
        wanted.add((start, min(c for c, t in group if t == start), max(t for _, t in group), len({c for c, _ in group}),
                    len({sites[c] for c, _ in group if c in sites}), len(group), min(down[g] for g in group)))
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_shifts_equal_a_search_over_all_dates(spark):
    rng = np.random.default_rng(6)
    rows = []
    for d in range(8):
        for q in range(5):
            step = 0 if d < 5 else 4
            rows += [("a", d, float(rng.normal(90 - step)), float(rng.normal(10)), -3.0),
                     ("b", d, float(q % 2), None if d else 7.0, float("nan") if q else float(d == 3))]
    frame = (spark.createDataFrame(rows, "cell_id string, day int, handover_success_rate float, cqi_mean float, sinr_mean_db float")
             .withColumn("collection_date", F.date_add(F.lit(START.date()), F.col("day"))))
    found = {(r.cell_id, r.counter): r for r in faults.quality_shifts(frame).collect()}
    wanted = {}
    for cell in "ab":
        for at, counter in enumerate(faults.RADIO_COUNTERS, 2):
            values = [(r[1], float(np.float32(r[at]))) for r in rows if r[0] == cell and r[at] is not None and np.isfinite(r[at])]
            days, numbers = np.array([v[0] for v in values]), np.array([v[1] for v in values])
            if len(set(days)) < 2 or len(set(numbers)) < 2:
                continue
            total = ((numbers - numbers.mean()) ** 2).sum()
            tried = {}
            for d in sorted(set(days))[1:]:
                parts = numbers[days < d], numbers[days >= d]
                tried[d] = 1 - sum(((p - p.mean()) ** 2).sum() for p in parts) / total, parts[0].mean(), parts[1].mean()
            top = max(t[0] for t in tried.values())
            wanted[cell, counter] = min((int(d), *t) for d, t in tried.items() if t[0] >= top - 1e-9)
    assert found.keys() == wanted.keys() and {("a", "handover_success_rate"), ("b", "sinr_mean_db")} <= wanted.keys()
    for key, (day, explained, before, after) in wanted.items():
        r = found[key]
        assert r.shift_date == (START + timedelta(days=day)).date(), key
        assert (r.explained, r.mean_before, r.mean_after) == pytest.approx((explained, before, after), abs=1e-6)


def test_every_outage_is_in_one_incident(spark, small_dir):
    from cellpulse.plans.common import unique_passing
    total = jobs.outage_incidents(spark, small_dir).agg(F.sum("readings")).first()[0]
    assert total == unique_passing(spark, small_dir, drop_outages=False).where("is_outage").count()
    assert jobs.radio_quality_shifts(spark, small_dir).where("explained not between 0 and 1").isEmpty()
