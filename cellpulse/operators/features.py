"""ML feature store: time encodings, lags, rolling stats, neighbor load,
event proximity and active-event features.

Shuffle plan for ``build_features`` over unique readings R:

* R arrives partitioned by cell_id from the de-duplication, so every lag and
  rolling column is computed in place. These rows are stored once.
* They are then moved once, to partitions by time. There all readings of an
  instant lie together: neighbor load needs only three columns moved likewise,
  and the pairs of neighbors are made and aggregated without leaving the task.
* A partition by time holds few dates, so the store is written from there.
* Venue, calendar and topology lookups are broadcast dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cellpulse import schemas
from cellpulse.functions import timefeat
from cellpulse.operators import events as ev
from cellpulse.operators import timeseries
from cellpulse.operators.joins import small_side
from cellpulse.session import join_in_place
from cellpulse.sources.sinks import stored

FEATURE_COLUMNS = [f.name for f in schemas.CURATED.fields] + [
    "hour_sin", "hour_cos", "dow_sin", "dow_cos",
    "prb_lag_1", "prb_lag_4", "prb_lag_8", "prb_lag_96", "prb_lag_672",
    "prb_roll_mean_1hr", "prb_roll_std_1hr", "prb_roll_mean_24hr", "prb_roll_std_24hr",
    "neighbor_avg_prb_util_t1", "neighbor_max_prb_util_t1", "hours_to_next_event",
    "confidence_tier",
]
ACTIVE_COLUMNS = ["active_event_flag", "active_surge_multiplier", "active_attendance"]

TS = "collection_timestamp"
DL = "dl_prb_utilization_pct"


def clean_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed relations without self loops."""
    return (edges.select("cell_id", "neighbor_cell_id")
            .filter(F.col("cell_id") != F.col("neighbor_cell_id")).distinct())


def with_neighbor_stats(rows: DataFrame, edges: DataFrame, value: str) -> DataFrame:
    """``rows`` with the mean and max of the neighbors' ``value`` at the same time.

    ``rows`` are read twice and come out partitioned by time.
    """
    join_in_place(rows.sparkSession)
    seen = rows.select(F.col("cell_id").alias("_nbr"), TS, F.col(value).alias("_v")).repartition(TS)
    rel = clean_edges(edges)
    pairs = seen.join(small_side(rel), seen["_nbr"] == rel["neighbor_cell_id"], "inner")
    stats = pairs.groupBy("cell_id", TS).agg(
        F.avg("_v").cast("double").alias("neighbor_avg_prb_util_t1"),
        F.max("_v").alias("neighbor_max_prb_util_t1"))
    return rows.repartition(TS).join(stats, ["cell_id", TS], "left")


def build_features(readings: DataFrame, edges: DataFrame, topology: DataFrame,
                   calendar: DataFrame, day: str | None = None, numbered: bool = False) -> DataFrame:
    """The feature store rows for unique readings in the curated layout, of one ``day`` if given.

    Lags and rolling statistics see all ``readings``. The rows with these are
    stored for this call alone, so each result follows the input files as they are.
    ``numbered`` rows have ``earlier`` too, the number of the cell's readings
    before: it is known where lags are made, and later costs a shuffle and a sort.
    """
    lagged = timeseries.add_lags_and_rolling(_numbered(readings) if numbered else readings, DL)
    if day is not None:
        lagged = lagged.filter(F.col("collection_date") == F.lit(day).cast("date"))
    lagged = stored(lagged, "lagged-readings", balanced=True, compression="zstd")
    return _store_rows(lagged, edges, topology, calendar)


def _numbered(readings: DataFrame) -> DataFrame:
    return readings.withColumn("earlier", F.row_number().over(timeseries.cell_order()) - 1)


def _store_rows(lagged: DataFrame, edges: DataFrame, topology: DataFrame, calendar: DataFrame) -> DataFrame:
    timed = add_time_and_events(with_neighbor_stats(lagged, edges, "prb_lag_1"), topology, calendar)
    return timed.withColumn("confidence_tier", F.lit("HIGH")).select(
        *FEATURE_COLUMNS, *[c for c in ("earlier",) if c in lagged.columns])


def next_reading_features(readings: DataFrame, edges: DataFrame, topology: DataFrame,
                          calendar: DataFrame) -> DataFrame:
    """What each cell's next reading, 15 minutes later, would have as features.

    The reading itself is lag 1 and counts in the rolling statistics; neighbor
    values are those of its own time. ``collection_timestamp`` is moved to the
    next reading; ``earlier`` counts the cell's readings before the given one.
    """
    lagged = timeseries.add_lags_and_rolling(_numbered(readings), DL, ahead=1)
    return _next_rows(stored(lagged, "lagged-readings", balanced=True, compression="zstd"), edges, topology, calendar)


def present_and_next_features(readings: DataFrame, edges: DataFrame, topology: DataFrame,
                              calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered ``build_features`` and ``next_reading_features`` from one pass over the readings.

    What a reading would hand on to the next one is what that one has itself.
    """
    numbered = _numbered(readings)
    lagged = timeseries.add_lags_and_rolling(numbered, DL, ahead=1)
    names = [c for c in lagged.columns if c not in numbered.columns]
    own = [F.lag(c).over(timeseries.cell_order()).alias(f"own_{c}") for c in names]
    both = stored(lagged.select("*", *own), "lagged-readings", balanced=True, compression="zstd")
    present = both.select(*numbered.columns, *[F.col(f"own_{c}").alias(c) for c in names])
    return (_store_rows(present, edges, topology, calendar),
            _next_rows(both.select(*lagged.columns), edges, topology, calendar))


def _next_rows(lagged: DataFrame, edges: DataFrame, topology: DataFrame, calendar: DataFrame) -> DataFrame:
    rows = with_neighbor_stats(lagged, edges, DL)
    return add_time_and_events(rows.withColumn(TS, F.col(TS) + F.expr("INTERVAL 15 MINUTES")), topology, calendar)


def add_time_and_events(rows: DataFrame, topology: DataFrame, calendar: DataFrame) -> DataFrame:
    """Time encodings and the hours until the next event at the cell's venue."""
    hs, hc = timefeat.cyclic_hour(F.col(TS))
    ds, dc = timefeat.cyclic_weekday(F.col(TS))
    coded = rows.select("*", hs.alias("hour_sin"), hc.alias("hour_cos"),
                            ds.alias("dow_sin"), dc.alias("dow_cos"))
    return ev.hours_to_next_event(ev.venue_readings(coded, topology), calendar)


def add_active_events(features: DataFrame, topology: DataFrame, calendar: DataFrame) -> DataFrame:
    """Feature rows with active_event_flag, surge and attendance appended."""
    with_venue = ev.venue_readings(features, topology)
    return ev.active_event_features(with_venue, calendar).drop("venue_id")


def daily_features(readings: DataFrame, edges: DataFrame, topology: DataFrame,
                   calendar: DataFrame, day: str, lookback_days: int = 8) -> DataFrame:
    """Feature rows of one day computed from ``lookback_days`` of history.

    The readings are cut to [day - lookback, day] before any window, so
    lags, rolling statistics and neighbor values only see that slice;
    the day filter is applied after the windows.
    """
    d = F.lit(day).cast("date")
    sliced = readings.filter((F.col("collection_date") >= F.date_sub(d, lookback_days))
                             & (F.col("collection_date") <= d))
    return add_active_events(build_features(sliced, edges, topology, calendar, day), topology, calendar)
