"""Event calendar: replaying deliveries, merging batches, and matching
readings to the events at their cell's venue.

The calendar is a dimension (hundreds to tens of thousands of rows). It is
folded into small lists of events and start times per venue and day (see
``intervals``), so a reading meets only the events near its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from cellpulse import schemas
from cellpulse.functions import parsing
from cellpulse.operators.intervals import DayIndex, day_blocks
from cellpulse.operators.joins import small_side

UPDATABLE = ["expected_attendance", "event_start_ts", "event_end_ts", "surge_multiplier_estimate"]
FIRST_WINS = ["venue_id", "event_name", "event_category"]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Calendar deliveries with typed values: UTC times, INT attendance, FLOAT surge."""
    cols = [F.col("event_id"), F.col("venue_id"), F.col("event_name"), F.col("event_category"),
            F.col("expected_attendance").try_cast("int").alias("expected_attendance"),
            parsing.utc_timestamp("event_start_ts").alias("event_start_ts"),
            parsing.utc_timestamp("event_end_ts").alias("event_end_ts"),
            F.col("surge_multiplier_estimate").cast("float").alias("surge_multiplier_estimate")]
    if "batch_date" in feed.columns:
        cols.insert(1, F.col("batch_date"))
    return feed.select(*cols)


def accepted_batch_rows(typed: DataFrame) -> DataFrame:
    """Drop every row of an event id that appears more than once in its batch."""
    per = typed.groupBy("event_id", "batch_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*[c for c in typed.columns if c not in ("event_id", "batch_date")]))
        .alias("_row"))
    return per.filter(F.col("_n") == 1).select("event_id", "batch_date", "_row.*")


def calendar_as_of(feed: DataFrame, batch_date: str | None = None) -> DataFrame:
    """The calendar after applying every batch up to ``batch_date`` in date order.

    Set-based replay of the merge: an id's first accepted row inserts it
    (venue, name and category are kept from it); every later accepted row
    overwrites attendance, start, end and surge, NULLs included. Equivalent
    to merging the batches one by one, without a driver-side loop.
    """
    typed = typed_feed(feed)
    if batch_date is not None:
        typed = typed.filter(F.col("batch_date") <= F.lit(batch_date).cast("date"))
    rows = accepted_batch_rows(typed)
    first = F.min_by(F.struct(*FIRST_WINS), "batch_date")
    last = F.max_by(F.struct(*UPDATABLE), "batch_date")
    return (rows.groupBy("event_id").agg(first.alias("_f"), last.alias("_l"))
            .select("event_id", "_f.*", "_l.*").select(*schemas.EVENT_COLUMNS))


def as_first_batch(calendar: DataFrame, schema: StructType) -> DataFrame:
    """A calendar as a delivery that is older than all others, in the feed's ``schema``."""
    text = {c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") for c in ("event_start_ts", "event_end_ts")}
    rows = calendar.withColumns(text).withColumn("batch_date", F.lit("1900-01-01"))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def merge_batch(calendar: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one batch into a calendar on ``event_id``.

    Ids repeated inside the batch are rejected. A known id takes the batch's
    attendance, times and surge (NULLs included) and keeps its venue, name
    and category; new ids are inserted whole; other calendar rows stay.
    Merging the same batch twice gives the same calendar.
    """
    typed = typed_feed(batch)
    if "batch_date" not in typed.columns:
        typed = typed.withColumn("batch_date", F.lit(None).cast("date"))
    src = accepted_batch_rows(typed).drop("batch_date").alias("s")
    tgt = calendar.select(*schemas.EVENT_COLUMNS).alias("t")
    joined = tgt.join(src, F.col("t.event_id") == F.col("s.event_id"), "full_outer")
    matched = F.col("t.event_id").isNotNull() & F.col("s.event_id").isNotNull()
    cols = [F.coalesce(F.col("t.event_id"), F.col("s.event_id")).alias("event_id")]
    for c in FIRST_WINS:
        cols.append(F.when(F.col("t.event_id").isNotNull(), F.col(f"t.{c}"))
                    .otherwise(F.col(f"s.{c}")).alias(c))
    for c in UPDATABLE:
        cols.append(F.when(matched | F.col("t.event_id").isNull(), F.col(f"s.{c}"))
                    .otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*cols).select(*schemas.EVENT_COLUMNS)


MEGA_EVENT = {
    # The demo's stand-in event: id, name, category, attendance and surge.
    "event_id": "MOCK-EVNT-01",
    "event_name": "Kukui Chaos Mega-Concert",
    "event_category": "Concert",
    "expected_attendance": 55000,
    "surge_multiplier_estimate": 2.5,
}


def inject_event(calendar: DataFrame, venue_id: Column, as_of: Column,
                 hours_before: int = 1, hours_after: int = 3, event=None) -> DataFrame:
    """Add (or replace) one event spanning ``as_of`` at a venue."""
    event = event or MEGA_EVENT
    spark = calendar.sparkSession
    start = as_of - F.expr(f"INTERVAL {hours_before} HOURS")
    end = as_of + F.expr(f"INTERVAL {hours_after} HOURS")
    row = spark.range(1).select(
        F.lit(event["event_id"]).alias("event_id"), venue_id.alias("venue_id"),
        F.lit(event["event_name"]).alias("event_name"),
        F.lit(event["event_category"]).alias("event_category"),
        F.lit(event["expected_attendance"]).cast("int").alias("expected_attendance"),
        start.alias("event_start_ts"), end.alias("event_end_ts"),
        F.lit(event["surge_multiplier_estimate"]).cast("float").alias("surge_multiplier_estimate"))
    kept = calendar.filter(~F.col("event_id").eqNullSafe(F.lit(event["event_id"])))
    return kept.select(*schemas.EVENT_COLUMNS).unionByName(row)


def valid_events(calendar: DataFrame) -> DataFrame:
    """Events that can match a reading: venue and both times known, start <= end."""
    return calendar.filter(F.col("venue_id").isNotNull() & F.col("event_start_ts").isNotNull()
                           & F.col("event_end_ts").isNotNull()
                           & (F.col("event_start_ts") <= F.col("event_end_ts")))


def active_at(calendar: DataFrame, as_of: Column) -> DataFrame:
    """Events whose closed interval contains ``as_of``."""
    return calendar.filter((F.col("event_start_ts") <= as_of) & (as_of <= F.col("event_end_ts")))


def by_day(events: DataFrame, start: str = "event_start_ts", end: str = "event_end_ts") -> DataFrame:
    """Events with the blocks of UTC days (``size``, ``block``) that their closed intervals touch."""
    return events.select("*", F.inline(day_blocks(F.to_date(start), F.to_date(end))))


def venue_readings(readings: DataFrame, topology: DataFrame) -> DataFrame:
    """Attach the cell's ``special_venue_id`` (NULL for non-venue cells)."""
    venues = (topology.select("cell_id", F.col("special_venue_id").alias("venue_id"))
              .dropDuplicates(["cell_id"]))
    return readings.join(small_side(venues), "cell_id", "left")


def readings_in_events(readings: DataFrame, calendar: DataFrame,
                       ts: str = "collection_timestamp") -> DataFrame:
    """Inner interval join: one row per (reading, event) with start <= ts <= end.

    ``readings`` carries ``venue_id``; those without one are dropped first.
    Events are found by venue and day, see ``intervals``.
    """
    ev = by_day(valid_events(calendar)).select(
        F.col("venue_id").alias("ev_venue"), "size", "block", *[F.col(c).alias(f"ev_{c}") for c in schemas.EVENT_COLUMNS])
    hits = DayIndex.of(ev, "ev_venue").matches(readings, "venue_id", F.to_date(ts))
    return hits.where((F.col("ev_event_start_ts") <= F.col(ts)) & (F.col(ts) <= F.col("ev_event_end_ts")))


def strongest_active_event(readings: DataFrame, calendar: DataFrame,
                           ts: str = "collection_timestamp") -> DataFrame:
    """Add the strongest event active at each reading's venue, or NULLs.

    A venue's events of a day come as small arrays, and each reading picks the
    one with the highest surge (NULL lowest), then the smallest id, whose
    interval contains it. Readings are not shuffled to meet a small calendar.
    """
    weaker = F.coalesce(-F.col("surge_multiplier_estimate").cast("double"), F.lit(float("inf")))
    ordered = F.struct(weaker.alias("weaker"), "event_id", F.col("event_start_ts").alias("s"), F.col("event_end_ts").alias("e"),
                       F.col("surge_multiplier_estimate").alias("surge"), F.col("expected_attendance").alias("attendance"))
    per_day = by_day(valid_events(calendar)).groupBy("venue_id", "size", "block").agg(F.collect_list(ordered).alias("events"))
    joined, found = DayIndex.of(per_day, "venue_id").looked_up(readings, "venue_id", F.to_date(ts), "events")
    t = F.col(ts)
    hits = [F.array_min(F.filter(name, lambda e: (e["s"] <= t) & (t <= e["e"]))) for name in found]
    # Without any event the type of a hit still has to be known.
    none = F.lit(None).cast("struct<weaker:double,event_id:string,s:timestamp,e:timestamp,surge:float,attendance:int>")
    return joined.withColumn("_hit", F.least(*hits, none) if hits else none).drop(*found)


def active_event_features(readings: DataFrame, calendar: DataFrame,
                          ts: str = "collection_timestamp") -> DataFrame:
    """active_event_flag, active_surge_multiplier (1.0 default), active_attendance (0)."""
    hit = strongest_active_event(readings, calendar, ts)
    return (hit.withColumn("active_event_flag", F.when(F.col("_hit").isNotNull(), 1).otherwise(0)
                           .cast("int"))
            .withColumn("active_surge_multiplier",
                        F.coalesce(F.col("_hit.surge").cast("double"), F.lit(1.0)))
            .withColumn("active_attendance",
                        F.coalesce(F.col("_hit.attendance"), F.lit(0)).cast("int"))
            .drop("_hit"))


def next_start_lookup(calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per venue and block of days the event starts that readings then may wait for.

    A day with starts has these and the first start after it; the days between
    two such days have only the latter. A second, per-venue table holds the
    first start, for readings dated before any start day.
    """
    starts = (calendar.filter(F.col("venue_id").isNotNull() & F.col("event_start_ts").isNotNull())
              .select("venue_id", F.col("event_start_ts").alias("s"))
              .distinct().withColumn("day", F.to_date("s")))
    per_day = starts.groupBy("venue_id", "day").agg(F.array_sort(F.collect_list("s")).alias("same"), F.min("s").alias("first"))
    later = Window.partitionBy("venue_id").orderBy("day")
    chained = per_day.withColumn("then", F.lead("first").over(later)).withColumn("next_day", F.lead("day").over(later))
    own = chained.select("venue_id", F.inline(day_blocks(F.col("day"), F.col("day"))),
                         F.concat("same", F.array_compact(F.array("then"))).alias("starts"))
    gaps = chained.where("next_day is not null").select(
        "venue_id", F.inline(day_blocks(F.date_add("day", 1), F.date_sub("next_day", 1))), F.array("then").alias("starts"))
    firsts = per_day.groupBy(F.col("venue_id").alias("_venue")).agg(F.min("day").alias("_first_day"),
                                                                    F.min("first").alias("_first_start"))
    return own.unionByName(gaps), firsts


def hours_to_next_event(readings: DataFrame, calendar: DataFrame,
                        ts: str = "collection_timestamp") -> DataFrame:
    """Hours from each reading to the earliest later event start at its venue.

    Whole seconds / 3600, or -1.0 when no later event exists. The lookup is
    keyed by venue and day, so a reading scans only one day's starts and the
    next start after that day, however long the calendar grows.
    """
    days, firsts = next_start_lookup(calendar)
    joined, found = DayIndex.of(days, "venue_id").looked_up(readings, "venue_id", F.to_date(ts), "starts")
    joined = joined.join(small_side(firsts), F.col("venue_id") == firsts["_venue"], "left")
    t = F.col(ts)
    from_day = [F.array_min(F.filter(name, lambda x: x > t)) for name in found]
    before_calendar = F.when(F.to_date(t) < F.col("_first_day"), F.col("_first_start"))
    nxt = F.coalesce(*from_day, before_calendar)
    secs = F.unix_timestamp(nxt) - F.unix_timestamp(t)
    hours = F.when(nxt.isNotNull() & (secs > 0), secs / F.lit(3600.0)).otherwise(F.lit(-1.0))
    return (joined.withColumn("hours_to_next_event", hours)
            .drop("_venue", *found, "_first_day", "_first_start"))


def venue_event_pairs(readings: DataFrame, calendar: DataFrame,
                      ts: str = "collection_timestamp") -> DataFrame:
    """Each reading with every event at its venue, whatever the time.

    Readings of cells without a venue, or venues without events, appear once
    with NULL event columns. ``hours_until_start`` is whole seconds / 3600
    when the start is later, else -1.0.
    """
    ev = calendar.filter(F.col("venue_id").isNotNull()).select(
        F.col("venue_id").alias("_venue"), "event_id", F.col("event_start_ts").alias("_start"))
    joined = readings.join(ev, readings["venue_id"] == ev["_venue"], "left")
    secs = F.unix_timestamp("_start") - F.unix_timestamp(ts)
    hours = F.when(F.col("event_id").isNotNull() & (secs > 0), secs / F.lit(3600.0)) \
        .otherwise(F.lit(-1.0))
    return joined.withColumn("hours_until_start", hours).drop("_venue", "_start")


def overlapping_pairs(calendar: DataFrame) -> DataFrame:
    """Pairs of events at one venue whose closed intervals intersect.

    Two events overlap if one starts while the other runs, so starts are looked
    up among the intervals like readings. Each pair is found once, at
    ``overlap_start``; of two events with the same start the one with the smaller id counts as running.
    """
    ev = valid_events(calendar).select("venue_id", "event_id", "event_start_ts", "event_end_ts")
    running = by_day(ev).withColumnsRenamed({c: f"other_{c}" for c in ev.columns})
    pairs = DayIndex.of(running, "other_venue_id").matches(ev, "venue_id", F.to_date("event_start_ts"))
    start, other = F.col("event_start_ts"), F.col("other_event_start_ts")
    met = ((other < start) | (other == start) & (F.col("other_event_id") < F.col("event_id"))) & (start <= F.col("other_event_end_ts"))
    return pairs.where(met & (F.col("other_event_id") != F.col("event_id"))).select(
        "venue_id", F.least("event_id", "other_event_id").alias("event_id_a"), F.greatest("event_id", "other_event_id").alias("event_id_b"),
        start.alias("overlap_start"), F.least("event_end_ts", "other_event_end_ts").alias("overlap_end"))
