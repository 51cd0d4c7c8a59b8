"""Per-cell time-series operators: lags, rolling statistics, runs, gaps.

Row-offset features use one window specification (partition by cell, order
by time) so Catalyst plans a single exchange, sort and Window node for all
of them. Inputs hold at most one row per (cell, instant), which bounds every
window partition by the time span rather than by how skewed the raw feed is.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

LAGS = (1, 4, 8, 96, 672)
ROLLING = {"1hr": 4, "24hr": 96}


def cell_order(key: str = "cell_id", ts: str = "collection_timestamp"):
    return Window.partitionBy(key).orderBy(ts)


def add_lags(df: DataFrame, col: str = "dl_prb_utilization_pct", offsets=LAGS,
             prefix: str = "prb_lag_", key: str = "cell_id",
             ts: str = "collection_timestamp") -> DataFrame:
    """Value ``n`` rows earlier in the cell's time order, NULL until it exists."""
    w = cell_order(key, ts)
    return df.select("*", *[F.lag(col, n).over(w).alias(f"{prefix}{n}") for n in offsets])


def add_rolling(df: DataFrame, col: str = "dl_prb_utilization_pct", spans=None,
                prefix: str = "prb_roll_", key: str = "cell_id",
                ts: str = "collection_timestamp", ahead: int = 0) -> DataFrame:
    """Mean and sample std of the previous ``n`` rows, current row excluded.

    With ``ahead`` they are those of a row that would follow so many rows later.

    Spark goes through a moving frame anew for each row. Frames are therefore
    put together from shorter ones that end further up, the shortest from single
    values; a longer span goes on from a shorter one that fits into it. Each
    step copies all rows once, so there are few, of up to eight frames each.
    """
    w = cell_order(key, ts)
    out, size = df, 0
    for label, length in sorted((spans or ROLLING).items(), key=lambda span: span[1]):
        if size == 0 or length % size:
            out, size = out.drop(*PARTS), 1
        while size < length or PARTS[0] not in out.columns:
            steps = max((d for d in range(2, 9) if length // size % d == 0), default=length // size)
            if PARTS[0] in out.columns:
                offsets = [size * i for i in range(1, steps)]
                seen = out.select("*", *[F.lag(c, n).over(w).alias(f"{c}_{n}") for n in offsets for c in PARTS])
                parts = [PARTS] + [[f"{c}_{n}" for c in PARTS] for n in offsets]
                out = _merged(seen, [tuple(map(F.col, names)) for names in parts], out.columns)
            else:
                names = [f"_value_{i}" for i in range(steps)]
                seen = out.select("*", *[F.lag(col, i + 1 - ahead).over(w).alias(name) for i, name in enumerate(names)])
                values = [F.col(name).cast("double") for name in names]
                out = _merged(seen, [(v.isNotNull().cast("int"), v, F.lit(0.0)) for v in values], [*out.columns, *PARTS])
            size *= steps
        n, total, spread = map(F.col, PARTS)
        out = out.withColumns({f"{prefix}mean_{label}": F.try_divide(total, n),
                               f"{prefix}std_{label}": F.when(n > 1, F.sqrt(F.try_divide(spread, n - 1)))})
    return out.drop(*PARTS)


#: Count, sum and sum of squared deviations of the values in a frame.
PARTS = ["_n", "_sum", "_spread"]


def _merged(df: DataFrame, parts: list[tuple[Column, Column, Column]], columns: list[str]) -> DataFrame:
    """``columns`` of ``df``, with ``PARTS`` of all values in ``parts``.

    Means are compared with the first known one, not with zero, so that no
    digits are lost. Counts and sums are null before a cell's first row.
    """
    zero = F.lit(0.0)
    means = df.select("*", *[F.try_divide(total, n).alias(f"_mean_{i}") for i, (n, total, _) in enumerate(parts)])
    near = means.withColumn("_near", F.coalesce(*[f"_mean_{i}" for i in range(len(parts))]))
    apart = near.select("*", *[F.coalesce(F.col(f"_mean_{i}") - F.col("_near"), zero).alias(f"_apart_{i}") for i in range(len(parts))])
    counts = [F.coalesce(n, F.lit(0)) for n, _, _ in parts]
    away = [F.col(f"_apart_{i}") for i in range(len(parts))]
    sums = apart.select(*[c for c in columns if c not in PARTS], reduce(add, counts).alias("_n"),
                        reduce(add, [F.coalesce(total, zero) for _, total, _ in parts]).alias("_sum"),
                        reduce(add, [n * d for n, d in zip(counts, away)]).alias("_shift"),
                        reduce(add, [F.coalesce(spread, zero) + n * d * d for (_, _, spread), n, d in zip(parts, counts, away)]).alias("_around"))
    spread = F.col("_around") - F.coalesce(F.try_divide(F.col("_shift") * F.col("_shift"), F.col("_n")), zero)
    return sums.withColumn("_spread", spread).select(*columns)


def add_lags_and_rolling(df: DataFrame, col: str = "dl_prb_utilization_pct",
                         offsets=LAGS, spans=None, key: str = "cell_id",
                         ts: str = "collection_timestamp", ahead: int = 0) -> DataFrame:
    """Lags and rolling statistics over one sort of the rows.

    With ``ahead`` they are those of a row that would follow so many rows later.
    """
    w = cell_order(key, ts)
    lagged = df.select("*", *[F.lag(col, n - ahead).over(w).alias(f"prb_lag_{n}") for n in offsets])
    return add_rolling(lagged, col, spans, key=key, ts=ts, ahead=ahead)


def runs(df: DataFrame, flag: str, max_gap_seconds: int, key: str = "cell_id",
         ts: str = "collection_timestamp", value: str = "dl_prb_utilization_pct") -> DataFrame:
    """Maximal runs of adjacent flagged rows per key.

    A run continues while each row is flagged and at most ``max_gap_seconds``
    after the previous row; an unflagged row or a longer gap ends it. Run ids
    come from a running sum of "starts a run" markers over the shared cell
    window, then one aggregation per (key, run).
    """
    w = Window.partitionBy(key).orderBy(ts)
    prev_ts = F.lag(ts).over(w)
    prev_flag = F.lag(flag).over(w)
    gap = F.unix_timestamp(ts) - F.unix_timestamp(prev_ts)
    continues = prev_flag & (gap <= max_gap_seconds)
    marked = df.select(key, ts, value, flag,
                       F.when(F.col(flag) & ~F.coalesce(continues, F.lit(False)), 1)
                       .otherwise(0).alias("_start"))
    numbered = marked.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.filter(F.col(flag))
            .groupBy(key, "_run")
            .agg(F.min(ts).alias("episode_start"), F.max(ts).alias("episode_end"),
                 F.count(F.lit(1)).alias("readings"), F.max(value).alias("max_dl"))
            .drop("_run"))


def expected_grid(cells: DataFrame, start: str, end: str, step: str = "15 minutes",
                  key: str = "cell_id", ts: str = "collection_timestamp") -> DataFrame:
    """Every cell at every instant ``start, start + step, ... <= end``.

    A generator (``explode(sequence)``) per cell row, so the grid is built
    where the cell rows are, with no cross join.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return cells.select(key, F.explode(F.sequence(lo, hi, F.expr(f"INTERVAL {step}"))).alias(ts))


def missing_points(grid: DataFrame, readings: DataFrame, key: str = "cell_id",
                   ts: str = "collection_timestamp") -> DataFrame:
    """Grid points with no reading of that cell at exactly that instant."""
    present = readings.select(key, ts).dropDuplicates([key, ts])
    return grid.join(present, [key, ts], "left_anti")
