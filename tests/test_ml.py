import os
import random

from cellpulse.ml import congestion


def _rows(spark, n=600, seed=1):
    # Invented training rows: congestion when uplink load is high and rising.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ul = rnd.uniform(0, 100)
        vel = rnd.uniform(-20, 20)
        label = 1.0 if ul + rnd.gauss(0, 2) > 80 and vel > 0 else 0.0
        rows.append((f"r{i}", ul, vel, vel - rnd.uniform(-5, 5), int(rnd.random() < 0.1),
                     1.0 + rnd.random(), rnd.uniform(-1, 1), rnd.uniform(-1, 1), label))
    rows.append(("null-feature", None, 1.0, 1.0, 0, 1.0, 0.0, 1.0, 0.0))
    return spark.createDataFrame(rows, "row_key string, ul_prb_utilization_pct double, velocity double, "
                                       "acceleration double, active_event_flag int, "
                                       "active_surge_multiplier double, hour_sin double, hour_cos double, "
                                       "label double")


def test_rows_with_a_null_feature_are_not_scored(spark):
    rows = _rows(spark, n=50)
    model = congestion.fit(congestion.without_null_features(rows), max_iter=3, max_depth=2)
    keys = {r["row_key"] for r in congestion.score(model, rows).collect()}
    assert "null-feature" not in keys and len(keys) == 50
