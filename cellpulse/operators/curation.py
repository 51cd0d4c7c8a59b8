"""Curation of raw PM readings: parse, enrich, validate, split, conform.

The flow is one narrow projection over the raw rows plus one broadcast join
with topology; the quality outcome is a single column, so the curated and
quarantined outputs are two complementary filters of the same plan and
every raw row lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from cellpulse import schemas
from cellpulse.functions import parsing, quality
from cellpulse.operators.joins import dealt_by, small_side

TOPOLOGY_ENRICH_COLUMNS = {
    "enb_id": "enb_id",
    "market": "market",
    "carrier_technology": "technology",
    "carrier_band": "frequency_band",
}


def parse_raw_rows(raw: DataFrame, counters=None) -> DataFrame:
    """Raw measValue rows -> cell, UTC time and typed counters.

    ``raw`` has ``meas_obj_ldn``, ``meas_results`` and ``suspect_flag`` text
    columns (and optionally ``file_name``, which is kept). The reading time
    travels in ``suspect_flag``; counters are positional.

    The text is parsed once per row inside one-element generators: later
    filters and conditions on parsed values (the quality split) then run on
    those values instead of being inlined back into the string expressions.
    """
    counters = counters or schemas.PM_COUNTERS
    keep = [c for c in ("file_name",) if c in raw.columns]
    stage1 = F.struct(
        parsing.cell_from_ldn("meas_obj_ldn").alias("cell_id"),
        parsing.utc_timestamp("suspect_flag").alias("collection_timestamp"),
        parsing.counter_tokens("meas_results").alias("_parts"))
    split = raw.select(*keep, F.inline(F.array(stage1)))
    numbers = F.struct(*[F.get(F.col("_parts"), i).try_cast(parsing.cast_type(dtype)).alias(name)
                         for i, (name, dtype) in enumerate(counters)])
    once = split.select(*keep, "cell_id", "collection_timestamp", F.inline(F.array(numbers)))
    typed = [parsing.whole_number(F.col(name)).alias(name) if isinstance(dtype, IntegerType) else F.col(name)
             for name, dtype in counters]
    return once.select(*keep, "cell_id", "collection_timestamp",
                       F.to_date("collection_timestamp").alias("collection_date"), *typed)


def cell_dimension(topology: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """One row per cell_id with the requested topology columns renamed."""
    columns = columns or TOPOLOGY_ENRICH_COLUMNS
    # Rows sharing a cell_id are copies, so distinct() leaves one per cell.
    return topology.select("cell_id", *[F.col(src).alias(dst) for src, dst in columns.items()]) \
        .distinct()


def enrich(readings: DataFrame, topology: DataFrame,
           columns: dict[str, str] | None = None) -> DataFrame:
    """Left join readings to their topology row on the exact cell_id."""
    dim = cell_dimension(topology, columns)
    overlap = [c for c in dim.columns if c != "cell_id" and c in readings.columns]
    return readings.drop(*overlap).join(small_side(dim), "cell_id", "left")


def classify(readings: DataFrame, profile: quality.HealthProfile = quality.BATCH) -> DataFrame:
    """Add ``dq_failure_reason`` and the health flags (NULL when rejected)."""
    reason = quality.dq_reason()
    dl = F.col("dl_prb_utilization_pct")
    av = F.col("availability_pct")
    return (readings.withColumn("dq_failure_reason", reason)
            .withColumn("is_outage", F.when(F.col("dq_failure_reason").isNull(),
                                            quality.outage_flag(av, profile)))
            .withColumn("is_saturated", F.when(F.col("dq_failure_reason").isNull(),
                                               quality.saturated_flag(dl, profile))))


def curate(raw: DataFrame, topology: DataFrame) -> DataFrame:
    """Every raw row, parsed, enriched and judged; ``file_name`` kept if present."""
    parsed = enrich(parse_raw_rows(raw), topology)
    classified = classify(parsed)
    extra = [c for c in ("file_name",) if c in raw.columns]
    return classified.select(*schemas.CURATION_RESULT_COLUMNS, *extra)


def passing(curation: DataFrame) -> DataFrame:
    return curation.filter(F.col("dq_failure_reason").isNull())


def rejected(curation: DataFrame) -> DataFrame:
    return curation.filter(F.col("dq_failure_reason").isNotNull())


def to_curated(passing_rows: DataFrame, load_ts=None) -> DataFrame:
    """Passing rows in the sixteen-column curated layout."""
    load_ts = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    return conform(passing_rows.withColumn("dq_passed", F.lit(True))
                   .withColumn("load_ts", load_ts), schemas.CURATED)


def to_quarantine(rejected_rows: DataFrame) -> DataFrame:
    return conform(rejected_rows, schemas.QUARANTINE)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types; missing -> NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


_TYPE_NAMES = {"string": "STRING", "date": "DATE", "timestamp": "TIMESTAMP",
               "float": "FLOAT", "int": "INT", "integer": "INT",
               "boolean": "BOOLEAN", "double": "DOUBLE", "bigint": "BIGINT"}


def schema_report(df: DataFrame, schema: StructType, required=()) -> DataFrame:
    """Per column of ``schema``: position, type, null count, required-violation.

    One aggregate pass computes every null count; the report itself is a
    handful of rows built from that single result row.
    """
    conformed = conform(df, schema)
    counts = conformed.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}")
                             for i, f in enumerate(schema.fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.lit(_TYPE_NAMES.get(f.dataType.simpleString(),
                                              f.dataType.simpleString().upper())).alias("data_type"),
                        F.lit(f.name in required).alias("required"),
                        F.col(f"n{i}").cast("bigint").alias("null_count"))
               for i, f in enumerate(schema.fields)]
    return (counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .withColumn("violation", F.col("required") & (F.col("null_count") > 0)))


def unique_readings(rows: DataFrame, key=("cell_id", "collection_timestamp"), follows=()) -> DataFrame:
    """One row per key: exact repeats collapse, conflicting keys are dropped.

    Rows are dealt by the first column of ``key``, the cell, and stay so: what
    follows per cell moves them no more. An aggregation then keeps the smallest
    and largest value of every column and of the set of null columns; where any
    differ, the rows of the key do. Doing this after the shuffle moves each value
    once, and needs memory for one partition only. State per key is O(1) even when
    one key holds a large group of copies. ``follows`` names columns that the key determines. They are
    grouped by, not compared: Spark aggregates by hash only while all compared
    columns have a fixed width, and sorts all rows as soon as one is text.
    """
    group = [*key, *follows]
    values = [c for c in rows.columns if c not in group]
    # One number for each 60 columns says which of them are null; min and max skip nulls.
    nulls = {f"_nulls{at}": sum((F.col(c).isNull().cast("bigint") * (1 << i) for i, c in enumerate(values[at:at + 60])),
                                F.lit(0).cast("bigint")) for at in range(0, len(values), 60)}
    compared = {c: F.col(c) for c in values} | nulls
    agg = dealt_by(rows, key[0]).groupBy(*group).agg(*[f(value).alias(f"{name}{end}") for name, value in compared.items()
                                     for f, end in ((F.min, "_lo"), (F.max, "_hi"))])
    same = F.lit(True)
    for name in compared:
        same &= F.col(f"{name}_lo").eqNullSafe(F.col(f"{name}_hi"))
    order = [*key, *[c for c in rows.columns if c not in key]]
    return agg.filter(same).select(*[F.col(c if c in group else f"{c}_lo").alias(c) for c in order])
