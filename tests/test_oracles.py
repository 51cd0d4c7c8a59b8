"""Each report against its DuckDB statement on the smallest sample folder."""

import math
import os

import duckdb
import pytest

from cellpulse.plans import (calendar, features, load,
                             streams)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-5, abs_tol=1e-4)
    return a == b


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small_dir, f)}')")
    return con


FEATURE_COLUMNS_SQL = """SELECT cell_id, enb_id, collection_date, collection_timestamp, market, technology,
  dl_prb_utilization_pct, ul_prb_utilization_pct, dl_throughput_mbps, active_ue_count, rrc_connected_avg,
  availability_pct, is_outage, is_saturated, hour_sin, hour_cos, dow_sin, dow_cos, prb_lag_1, prb_lag_4,
  prb_lag_8, prb_lag_96, prb_lag_672, prb_roll_mean_1hr, prb_roll_std_1hr, prb_roll_mean_24hr,
  prb_roll_std_24hr, neighbor_avg_prb_util_t1, neighbor_max_prb_util_t1, hours_to_next_event,
  confidence_tier{extra} FROM features_events {where}"""


def _compare(df, duck, sql):
    cols = df.columns
    mine = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    rel = duck.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    theirs = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)
    assert len(mine) == len(theirs)
    for a, b in zip(mine, theirs):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


def test_feature_store_matches_statement(spark, small_dir, duck):
    df = features.build_feature_store(spark, small_dir).drop("load_ts", "dq_passed")
    _compare(df, duck, f"WITH {features.feature_ctes_sql()} " +
             FEATURE_COLUMNS_SQL.format(extra="", where=""))


def test_daily_refresh_matches_statement(spark, small_dir, duck):
    day = features.REFRESH_DAY
    df = features.daily_feature_refresh(spark, small_dir).drop("load_ts", "dq_passed")
    sql = f"WITH {features.feature_ctes_sql(day)} " + FEATURE_COLUMNS_SQL.format(
        extra=", active_event_flag, active_surge_multiplier, active_attendance",
        where=f"WHERE collection_date = DATE '{day}'")
    _compare(df, duck, sql)
