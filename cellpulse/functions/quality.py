"""Data-quality rules and health flags for readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarantine reasons, first failing rule wins.
REASON_NULL_ID = "CRITICAL: Null cell_id"
REASON_BAD_ID = "FORMAT: Invalid cell_id structure"
REASON_DL_RANGE = "ANOMALY: PRB utilization out of logical bounds"
REASON_AVAIL_RANGE = "ANOMALY: Availability out of logical bounds"
REASON_MISSING = "MISSING: Null required measure"

CELL_ID_PATTERN = r"^CELL[0-9]+$"


def _out_of_percent_range(col: Column) -> Column:
    return F.isnan(col) | (col < 0) | (col > 100)


def dq_reason(cell_id: Column | None = None, dl: Column | None = None,
              availability: Column | None = None,
              ts: Column | None = None) -> Column:
    """The first failing quality rule of a reading, NULL when it passes.

    Order: null id, malformed id, DL load outside [0, 100] or NaN,
    availability likewise, then a missing DL, availability or time. Every
    row gets exactly one outcome, so clean + rejected = input.
    """
    cell_id = F.col("cell_id") if cell_id is None else cell_id
    dl = F.col("dl_prb_utilization_pct") if dl is None else dl
    availability = F.col("availability_pct") if availability is None else availability
    ts = F.col("collection_timestamp") if ts is None else ts
    return (F.when(cell_id.isNull(), F.lit(REASON_NULL_ID))
            .when(~cell_id.rlike(CELL_ID_PATTERN), F.lit(REASON_BAD_ID))
            .when(dl.isNotNull() & _out_of_percent_range(dl), F.lit(REASON_DL_RANGE))
            .when(availability.isNotNull() & _out_of_percent_range(availability),
                  F.lit(REASON_AVAIL_RANGE))
            .when(dl.isNull() | availability.isNull() | ts.isNull(),
                  F.lit(REASON_MISSING)))


@dataclass(frozen=True)
class HealthProfile:
    """Thresholds for the outage and saturation flags."""

    outage_below: float
    saturated_at: float
    saturated_inclusive: bool
    null_is_false: bool


# Batch curation: outage below 100 % availability, saturated at DL >= 80 %.
BATCH = HealthProfile(outage_below=100.0, saturated_at=80.0,
                      saturated_inclusive=True, null_is_false=False)
# Live tower stream: outage below 95 %, saturated above 85 %, NULL is false.
STREAM = HealthProfile(outage_below=95.0, saturated_at=85.0,
                       saturated_inclusive=False, null_is_false=True)


def outage_flag(availability: Column, profile: HealthProfile = BATCH) -> Column:
    flag = availability < F.lit(profile.outage_below)
    return F.coalesce(flag, F.lit(False)) if profile.null_is_false else flag


def saturated_flag(dl: Column, profile: HealthProfile = BATCH) -> Column:
    limit = F.lit(profile.saturated_at)
    flag = dl >= limit if profile.saturated_inclusive else dl > limit
    return F.coalesce(flag, F.lit(False)) if profile.null_is_false else flag
