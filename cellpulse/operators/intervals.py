"""Find the intervals of days that hold a given day, however long the intervals are.

An interval is cut into aligned blocks of 1, 8, 64, ... days: a few for a
weekend, some dozen for one that ends in the year 9999. A day lies in one block
of each size, so it meets every interval that holds it in exactly one block, by
plain equality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.sources.sinks import stored

#: Blocks of one size that make up the next, and how many sizes there are; the largest spans 5,700 years.
WIDTH, SIZES = 8, 8


def _blocks(size: int, first: Column, after: Column) -> Column:
    """Blocks ``first`` to ``after`` (not included) of a size, none if they are not in order."""
    numbers = F.when(first < after, F.sequence(first, after - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(numbers, lambda n: F.struct(F.lit(size).alias("size"), n.alias("block")))


def day_blocks(first: Column, last: Column) -> Column:
    """The fewest blocks that make up the days from ``first`` to ``last``; none if they are not in order."""
    start, end = F.unix_date(first).cast("long"), F.unix_date(last).cast("long") + 1
    parts = []
    for size in range(SIZES):
        days = WIDTH ** size
        low, high = F.ceil(start / F.lit(days)), F.floor(end / F.lit(days))
        if size == SIZES - 1:
            parts.append(_blocks(size, low, high))
            continue
        # What whole blocks of the next size cover is left to them.
        inner, outer = F.ceil(start / F.lit(days * WIDTH)) * WIDTH, F.floor(end / F.lit(days * WIDTH)) * WIDTH
        parts += [_blocks(size, low, F.when(inner < outer, inner).otherwise(high)),
                  _blocks(size, F.when(inner < outer, outer).otherwise(high), high)]
    return F.concat(*parts)


def block_of(day: Column, size: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(WIDTH ** size))


@dataclass
class DayIndex:
    """Rows found by a key and a day: ``rows`` has the key, ``size``, ``block`` and values.

    The rows are stored, so Spark knows the true size of what it may broadcast,
    and only block sizes that occur are looked up: mostly just single days.
    """

    rows: DataFrame
    key: str
    sizes: list[int]

    @staticmethod
    def of(rows: DataFrame, key: str) -> DayIndex:
        kept = stored(rows, "day-index")
        return DayIndex(kept, key, sorted(r[0] for r in kept.select("size").distinct().collect()))

    def matches(self, points: DataFrame, key: str, day: Column) -> DataFrame:
        """Every point joined with all rows of its ``key`` whose interval holds its day."""
        places = F.array(*[F.struct(F.lit(s).alias("_size"), block_of(day, s).alias("_block")) for s in self.sizes])
        if not self.sizes:
            places = F.array().cast("array<struct<_size:int,_block:bigint>>")
        placed = points.where(F.col(key).isNotNull()).select("*", F.inline(places))
        own = self.rows.withColumnsRenamed({self.key: "_key", "size": "_own_size", "block": "_own_block"})
        same = (placed[key] == own["_key"]) & (placed["_size"] == own["_own_size"]) & (placed["_block"] == own["_own_block"])
        return placed.join(own, same).drop("_size", "_block", "_key", "_own_size", "_own_block")

    def looked_up(self, points: DataFrame, key: str, day: Column, value: str) -> tuple[DataFrame, list[str]]:
        """``points`` with a new column for each block size that holds ``value`` where a row matches.

        There must be one row at most for each key and block. Points stay in place where the index is small.
        """
        names = []
        for size in self.sizes:
            names.append(f"_{value}_{size}")
            own = self.rows.where(F.col("size") == size).select(
                F.col(self.key).alias("_key"), F.col("block").alias("_own_block"), F.col(value).alias(names[-1]))
            points = points.withColumn("_block", block_of(day, size))
            points = points.join(own, (points[key] == own["_key"]) & (points["_block"] == own["_own_block"]), "left") \
                .drop("_key", "_block", "_own_block")
        return points, names
