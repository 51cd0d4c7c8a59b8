"""Cyclic time encodings and the expected-load baseline."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cyclic_hour(ts: Column) -> tuple[Column, Column]:
    """sin and cos of 2*pi*hour/24 (hour in the session zone, UTC here)."""
    angle = F.lit(2 * math.pi) * F.hour(ts) / F.lit(24.0)
    return F.sin(angle), F.cos(angle)


def cyclic_weekday(ts: Column) -> tuple[Column, Column]:
    """sin and cos of 2*pi*dow/7 with Sunday = 1 ... Saturday = 7."""
    angle = F.lit(2 * math.pi) * F.dayofweek(ts) / F.lit(7.0)
    return F.sin(angle), F.cos(angle)


# Base DL load (%) by venue type; any other type uses OTHER_BASE_LOAD.
BASE_LOAD_BY_VENUE = {"Dense Urban": 62.0, "Urban": 45.0,
                      "Special Venue": 40.0, "Suburban": 28.0}
OTHER_BASE_LOAD = 12.0
# Weekday factors: weekend, then Monday and Friday, otherwise 1.
WEEKEND_FACTOR = 0.72
MON_FRI_FACTOR = 0.88


def expected_dl_load(venue_type: Column, ts: Column) -> Column:
    """Baseline DL load: venue base x daily curve x weekday factor.

    Clamped to [0.1, 100] and rounded to 2 decimals, halves away from zero.
    """
    base = F.lit(OTHER_BASE_LOAD)
    for name, value in reversed(list(BASE_LOAD_BY_VENUE.items())):
        base = F.when(venue_type == F.lit(name), F.lit(value)).otherwise(base)
    daily = F.lit(0.55) + F.lit(0.45) * F.sin(F.lit(math.pi) * (F.hour(ts) - 4) / F.lit(20.0))
    dow = F.dayofweek(ts)  # Sunday = 1, Saturday = 7
    weekday = (F.when(dow.isin(1, 7), F.lit(WEEKEND_FACTOR))
               .when(dow.isin(2, 6), F.lit(MON_FRI_FACTOR))
               .otherwise(F.lit(1.0)))
    raw = F.least(F.lit(100.0), F.greatest(F.lit(0.1), base * daily * weekday))
    return F.round(raw, 2)
