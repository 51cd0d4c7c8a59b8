"""Jobs that trace faults: outage incidents across cells and shifts in radio quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators import faults
from cellpulse.plans.common import topology, unique_passing
from cellpulse.sources.tables import read_table


def outage_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of neighboring cells that belong together, with start, end and extent."""
    return faults.outage_incidents(unique_passing(spark, base_dir, drop_outages=False),
                                   read_table(spark, base_dir, "cell_neighbors"), topology(spark, base_dir))


def radio_quality_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day on which each cell's signal or handover quality changed most."""
    return faults.quality_shifts(unique_passing(spark, base_dir, drop_outages=True))
