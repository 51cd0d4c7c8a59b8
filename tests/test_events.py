import itertools

from pyspark.sql import functions as F

from cellpulse import schemas
from cellpulse.operators import events as ev

FEED = ("event_id string, batch_date date, venue_id string, event_name string, "
        "event_category string, expected_attendance bigint, event_start_ts string, "
        "event_end_ts string, surge_multiplier_estimate double")


def _feed(spark, rows):
    import datetime as dt
    fixed = [(r[0], dt.date.fromisoformat(r[1]), *r[2:]) for r in rows]
    return spark.createDataFrame(fixed, FEED)


def test_replay_and_incremental_merge_agree(spark):
    rows = [
        ("E1", "2024-02-15", "V1", "Old name", "NFL", 100, "2024-03-01T10:00:00", "2024-03-01T12:00:00", 2.0),
        ("E2", "2024-02-15", "V1", "Two", "NBA", 50, "2024-03-02T10:00:00", "2024-03-02T12:00:00", 1.5),
        ("E1", "2024-02-16", "V9", "New name", "Other", None, "2024-03-01T11:00:00.000", "2024-03-01T13:00:00", None),
        ("E3", "2024-02-16", "V2", "Dup", "Concert", 10, "2024-03-03T10:00:00", "2024-03-03T12:00:00", 1.0),
        ("E3", "2024-02-16", "V2", "Dup", "Concert", 11, "2024-03-03T10:00:00", "2024-03-03T12:00:00", 1.0),
        ("E4", "2024-02-17", "V2", "Late", "Concert", 7, "2024-03-04T10:00:00", "2024-03-04T12:00:00", 3.0),
    ]
    feed = _feed(spark, rows)
    replay = {r["event_id"]: r for r in ev.calendar_as_of(feed, "2024-02-16").collect()}
    assert set(replay) == {"E1", "E2"}  # E3 repeated in its batch, E4 later
    assert replay["E1"]["event_name"] == "Old name" and replay["E1"]["venue_id"] == "V1"
    assert replay["E1"]["expected_attendance"] is None
    assert str(replay["E1"]["event_start_ts"]) == "2024-03-01 11:00:00"

    cal = spark.createDataFrame([], schemas.EVENTS_CALENDAR)
    for day in ("2024-02-15", "2024-02-16"):
        batch = feed.filter(F.col("batch_date") == F.lit(day).cast("date"))
        cal = ev.merge_batch(cal, batch)
        again = ev.merge_batch(cal, batch)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cal.collect()))
    assert sorted(map(tuple, cal.collect())) == sorted(tuple(r) for r in replay.values())


def _calendar(spark, rows):
    df = spark.createDataFrame(rows, "event_id string, venue_id string, s string, e string, surge double, att int")
    return df.select("event_id", "venue_id", F.lit("n").alias("event_name"),
                     F.lit("c").alias("event_category"), F.col("att").alias("expected_attendance"),
                     F.col("s").cast("timestamp").alias("event_start_ts"),
                     F.col("e").cast("timestamp").alias("event_end_ts"),
                     F.col("surge").cast("float").alias("surge_multiplier_estimate"))


def _readings(spark, times, venue="V1"):
    return spark.createDataFrame([("c1", venue, t) for t in times],
                                 "cell_id string, venue_id string, t string") \
        .withColumn("collection_timestamp", F.col("t").cast("timestamp"))


def test_interval_join_closed_ends_and_strongest(spark):
    cal = _calendar(spark, [("A", "V1", "2024-01-01 10:00:00", "2024-01-01 12:00:00", 2.0, 5),
                            ("B", "V1", "2024-01-01 11:00:00", "2024-01-02 01:00:00", 3.0, 7),
                            ("C", "V1", "2024-01-01 11:00:00", "2024-01-01 11:30:00", None, 9),
                            ("D", None, "2024-01-01 00:00:00", "2024-01-03 00:00:00", 9.0, 1),
                            ("E", "V1", "2024-01-01 12:00:00", "2024-01-01 09:00:00", 9.0, 1)])
    r = _readings(spark, ["2024-01-01 10:00:00", "2024-01-01 11:15:00", "2024-01-01 12:00:00",
                          "2024-01-01 12:15:00", "2024-01-02 00:30:00", "2024-01-02 02:00:00"])
    pairs = sorted((r_["t"], r_["ev_event_id"]) for r_ in ev.readings_in_events(r, cal).collect())
    assert pairs == [("2024-01-01 10:00:00", "A"), ("2024-01-01 11:15:00", "A"),
                     ("2024-01-01 11:15:00", "B"), ("2024-01-01 11:15:00", "C"),
                     ("2024-01-01 12:00:00", "A"), ("2024-01-01 12:00:00", "B"),
                     ("2024-01-01 12:15:00", "B"), ("2024-01-02 00:30:00", "B")]
    feats = {x["t"]: x for x in ev.active_event_features(r, cal).collect()}
    assert feats["2024-01-01 10:00:00"]["active_surge_multiplier"] == 2.0
    assert feats["2024-01-01 11:15:00"]["active_attendance"] == 7
    assert feats["2024-01-02 02:00:00"]["active_event_flag"] == 0
    assert feats["2024-01-02 02:00:00"]["active_surge_multiplier"] == 1.0
    assert feats["2024-01-02 02:00:00"]["active_attendance"] == 0


def test_hours_to_next_event(spark):
    cal = _calendar(spark, [("A", "V1", "2024-01-01 12:00:00", "2024-01-01 13:00:00", 1.0, 1),
                            ("B", "V1", "2024-01-01 18:00:00", "2024-01-01 19:00:00", 1.0, 1)])
    r = _readings(spark, ["2024-01-01 10:00:00", "2024-01-01 12:00:00", "2024-01-01 19:00:00"])
    got = {x["t"]: x["hours_to_next_event"] for x in ev.hours_to_next_event(r, cal).collect()}
    assert got == {"2024-01-01 10:00:00": 2.0, "2024-01-01 12:00:00": 6.0,
                   "2024-01-01 19:00:00": -1.0}


def test_overlapping_pairs_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(40):
        start = rnd.randrange(0, 96) * 3600
        rows.append((f"E{i:02d}", f"V{rnd.randrange(3)}", start, start + rnd.randrange(0, 30) * 3600))
    rows.append(("E90", "V0", 0, 0))
    rows.append(("E91", "V0", 3600 * 5, 3600 * 4))  # ends before it starts
    df = spark.createDataFrame(rows, "event_id string, venue_id string, s long, e long")
    cal = df.select("event_id", "venue_id", F.timestamp_seconds("s").alias("event_start_ts"),
                    F.timestamp_seconds("e").alias("event_end_ts"))
    got = {(r["event_id_a"], r["event_id_b"]) for r in ev.overlapping_pairs(cal).collect()}
    want = {(a[0], b[0]) for a, b in itertools.combinations(sorted(rows), 2)
            if a[1] == b[1] and a[2] <= a[3] and b[2] <= b[3] and max(a[2], b[2]) <= min(a[3], b[3])}
    assert got == want


def test_hours_to_next_event_across_days_and_before_calendar(spark):
    import datetime as dt
    import random
    rnd = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    events = []
    for i in range(25):
        s = base + dt.timedelta(hours=rnd.randrange(0, 24 * 40))
        events.append((f"E{i}", "V1" if i % 3 else "V2", str(s), str(s + dt.timedelta(hours=2)), 1.0, 1))
    cal = _calendar(spark, events)
    times = [str(base + dt.timedelta(hours=rnd.randrange(-24 * 5, 24 * 50), minutes=15 * rnd.randrange(4)))
             for _ in range(200)]
    rows = [("c", v, t) for t in times for v in ("V1", "V2", "V3")]
    r = spark.createDataFrame(rows, "cell_id string, venue_id string, t string") \
        .withColumn("collection_timestamp", F.col("t").cast("timestamp"))
    got = {(x["venue_id"], x["t"]): x["hours_to_next_event"] for x in ev.hours_to_next_event(r, cal).collect()}
    for v in ("V1", "V2", "V3"):
        starts = sorted(dt.datetime.fromisoformat(e[2]) for e in events if e[1] == v)
        for t in times:
            tt = dt.datetime.fromisoformat(t)
            later = [s for s in starts if s > tt]
            want = (later[0] - tt).total_seconds() // 1 / 3600.0 if later else -1.0
            assert got[(v, t)] == want, (v, t)
