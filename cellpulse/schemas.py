"""Fixed schemas of the telemetry tables and message payloads.

Every column is nullable: inputs arrive from radios, towers and planners and
any field can be missing. Required columns are checked by
``operators.curation.conform`` rather than by the storage layer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, FloatType, IntegerType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw PM rows as an XML reader yields them with row tag measValue.
RAW_PM_XML = _struct(
    ("_measObjLdn", StringType()),
    ("measResults", StringType()),
    ("suspectFlag", StringType()),
)

# The ten positional counters of one measValue, in file order.
PM_COUNTERS: list[tuple[str, object]] = [
    ("dl_prb_utilization_pct", FloatType()),
    ("ul_prb_utilization_pct", FloatType()),
    ("dl_throughput_mbps", FloatType()),
    ("active_ue_count", IntegerType()),
    ("rrc_connected_avg", FloatType()),
    ("volte_sessions_active", IntegerType()),
    ("handover_success_rate", FloatType()),
    ("cqi_mean", FloatType()),
    ("sinr_mean_db", FloatType()),
    ("availability_pct", FloatType()),
]
PM_COUNTER_NAMES = [name for name, _ in PM_COUNTERS]

CURATED = _struct(
    ("cell_id", StringType()),
    ("enb_id", StringType()),
    ("collection_date", DateType()),
    ("collection_timestamp", TimestampType()),
    ("market", StringType()),
    ("technology", StringType()),
    ("dl_prb_utilization_pct", FloatType()),
    ("ul_prb_utilization_pct", FloatType()),
    ("dl_throughput_mbps", FloatType()),
    ("active_ue_count", IntegerType()),
    ("rrc_connected_avg", FloatType()),
    ("availability_pct", FloatType()),
    ("is_outage", BooleanType()),
    ("is_saturated", BooleanType()),
    ("dq_passed", BooleanType()),
    ("load_ts", TimestampType()),
)
CURATED_REQUIRED = ("cell_id", "collection_date", "collection_timestamp",
                    "dl_prb_utilization_pct", "availability_pct")

# Curated rows plus the columns only the quarantine keeps.
CURATION_RESULT_COLUMNS = [
    "cell_id", "collection_timestamp", "collection_date", "enb_id", "market",
    "technology", "frequency_band", *PM_COUNTER_NAMES,
    "is_outage", "is_saturated", "dq_failure_reason",
]

QUARANTINE = _struct(
    ("cell_id", StringType()),
    ("collection_timestamp", TimestampType()),
    *PM_COUNTERS,
    ("frequency_band", StringType()),
    ("enb_id", StringType()),
    ("dq_failure_reason", StringType()),
)

TOPOLOGY = _struct(
    ("site_id", StringType()),
    ("cell_id", StringType()),
    ("enb_id", StringType()),
    ("market", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("sector_azimuth_degrees", IntegerType()),
    ("antenna_height_m", FloatType()),
    ("carrier_technology", StringType()),
    ("carrier_band", StringType()),
    ("max_dl_capacity_mbps", FloatType()),
    ("venue_type", StringType()),
    ("special_venue_id", StringType()),
    ("cluster", StringType()),
)

NEIGHBORS = _struct(("cell_id", StringType()), ("neighbor_cell_id", StringType()))

EVENTS_CALENDAR = _struct(
    ("event_id", StringType()),
    ("venue_id", StringType()),
    ("event_name", StringType()),
    ("event_category", StringType()),
    ("expected_attendance", IntegerType()),
    ("event_start_ts", TimestampType()),
    ("event_end_ts", TimestampType()),
    ("surge_multiplier_estimate", FloatType()),
)
EVENT_COLUMNS = [f.name for f in EVENTS_CALENDAR.fields]

# JSON reading message: curated fields without load_ts. Date and time travel
# as text and are read as UTC by the decoder.
PM_MESSAGE_TEXT = _struct(
    ("cell_id", StringType()),
    ("enb_id", StringType()),
    ("collection_date", StringType()),
    ("collection_timestamp", StringType()),
    ("market", StringType()),
    ("technology", StringType()),
    ("dl_prb_utilization_pct", FloatType()),
    ("ul_prb_utilization_pct", FloatType()),
    ("dl_throughput_mbps", FloatType()),
    ("active_ue_count", IntegerType()),
    ("rrc_connected_avg", FloatType()),
    ("availability_pct", FloatType()),
    ("is_outage", BooleanType()),
    ("is_saturated", BooleanType()),
    ("dq_passed", BooleanType()),
)

# Tower CSV payload fields, in header order.
TOWER_CSV_FIELDS: list[tuple[str, object]] = [
    ("cell_id", StringType()),
    ("collection_timestamp", TimestampType()),
    ("technology", StringType()),
    ("dl_prb_utilization_pct", FloatType()),
    ("ul_prb_utilization_pct", FloatType()),
    ("dl_throughput_mbps", FloatType()),
    ("active_ue_count", IntegerType()),
    ("rrc_connected_avg", FloatType()),
    ("availability_pct", FloatType()),
]

STREAMING_KPI = _struct(
    ("cell_id", StringType()),
    ("market", StringType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("dl_prb_util_mean", FloatType()),
    ("dl_prb_util_max", FloatType()),
    ("dl_prb_util_p95", FloatType()),
    ("active_ue_count_max", IntegerType()),
    ("dl_throughput_mean", FloatType()),
    ("anomaly_flag", BooleanType()),
)

LIVE_WINDOWS = _struct(
    ("cell_id", StringType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("rolling_ul_utilization_pct", DoubleType()),
    ("rolling_dl_throughput_mbps", DoubleType()),
    ("rolling_active_ue_count", DoubleType()),
)

CORE_COUNTERS = _struct(
    ("node_id", StringType()),
    ("node_type", StringType()),
    ("collection_timestamp", TimestampType()),
    ("region", StringType()),
    ("active_bearers", IntegerType()),
    ("s1u_throughput_gbps", DoubleType()),
    ("pgw_upf_cpu_utilization_pct", DoubleType()),
    ("pgw_upf_session_count", IntegerType()),
    ("dl_packet_drop_rate", DoubleType()),
    ("ul_packet_drop_rate", DoubleType()),
    ("average_latency_ms", DoubleType()),
    ("gtp_tunnel_count", IntegerType()),
)

TRAINING_FEATURES = ["ul_prb_utilization_pct", "velocity", "acceleration",
                     "active_event_flag", "active_surge_multiplier",
                     "hour_sin", "hour_cos"]

