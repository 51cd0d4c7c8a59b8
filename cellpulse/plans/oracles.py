"""DuckDB statements of what jobs return, keyed by job name.

Each statement reads the input tables registered as views under their
names. They restate the rules independently of the Spark code, so the two
can be compared row for row.
"""

from cellpulse.plans import (calendar, core, curation, event_impact, exports, features, kpis, load,
                             network, streams)

ORACLE_SQL = {
    "curate_pm_files": curation.CURATE_PM_FILES_SQL,
    "dq_failure_summary": curation.DQ_FAILURE_SUMMARY_SQL,
    "enb_id_mismatches": curation.ENB_ID_MISMATCHES_SQL,
    "duplicate_readings_report": curation.DUPLICATE_READINGS_REPORT_SQL,
    "late_file_rows": curation.LATE_FILE_ROWS_SQL,
    "orphan_readings_by_cell": curation.ORPHAN_READINGS_BY_CELL_SQL,
    "mask_device_counts": curation.MASK_DEVICE_COUNTS_SQL,
    "daily_kpi_windows": kpis.DAILY_KPI_WINDOWS_SQL,
    "hourly_kpi_windows": kpis.HOURLY_KPI_WINDOWS_SQL,
    "busiest_kpi_windows": kpis.BUSIEST_KPI_WINDOWS_SQL,
    "daily_busiest_cells": kpis.DAILY_BUSIEST_CELLS_SQL,
    "cell_daily_availability": kpis.CELL_DAILY_AVAILABILITY_SQL,
    "market_daily_kpis": kpis.MARKET_DAILY_KPIS_SQL,
    "sync_event_batch": calendar.SYNC_EVENT_BATCH_SQL,
    "event_category_summary": calendar.EVENT_CATEGORY_SUMMARY_SQL,
    "overlapping_venue_events": calendar.OVERLAPPING_VENUE_EVENTS_SQL,
    "venue_list": calendar.VENUE_LIST_SQL,
    "event_revision_history": calendar.EVENT_REVISION_HISTORY_SQL,
    "nearest_cells": network.NEAREST_CELLS_SQL,
    "missing_neighbor_relations": network.MISSING_NEIGHBOR_RELATIONS_SQL,
    "neighbor_relation_audit": network.NEIGHBOR_RELATION_AUDIT_SQL,
    "market_inventory": network.MARKET_INVENTORY_SQL,
    "missing_readings": network.MISSING_READINGS_SQL,
    "table_row_counts": network.TABLE_ROW_COUNTS_SQL,
    "backfill_event_features": features.BACKFILL_EVENT_FEATURES_SQL,
    "peak_cells": features.PEAK_CELLS_SQL,
    "congestion_training_rows": features.CONGESTION_TRAINING_ROWS_SQL,
    "cell_feature_lookup": features.CELL_FEATURE_LOOKUP_SQL,
    "forecast_splits": features.FORECAST_SPLITS_SQL,
    "readings_during_events": event_impact.READINGS_DURING_EVENTS_SQL,
    "readings_with_venue_events": event_impact.READINGS_WITH_VENUE_EVENTS_SQL,
    "event_load_uplift": event_impact.EVENT_LOAD_UPLIFT_SQL,
    "neighbor_event_spillover": event_impact.NEIGHBOR_EVENT_SPILLOVER_SQL,
    "saturation_episodes": network.SATURATION_EPISODES_SQL,
    "expected_dl_load": network.EXPECTED_DL_LOAD_SQL,
    "inject_mega_event": calendar.INJECT_MEGA_EVENT_SQL,
    "active_events_at": calendar.ACTIVE_EVENTS_AT_SQL,
    "cell_active_event": calendar.CELL_ACTIVE_EVENT_SQL,
    "curate_tower_csv_stream": streams.CURATE_TOWER_CSV_STREAM_SQL,
    "tower_payload_lag": streams.TOWER_PAYLOAD_LAG_SQL,
    "tower_line_rejects": streams.TOWER_LINE_REJECTS_SQL,
    "conform_curated_schema": curation.CONFORM_CURATED_SCHEMA_SQL,
    "market_hourly_load_p95": kpis.MARKET_HOURLY_LOAD_P95_SQL,
    "ingest_pm_json_stream": streams.INGEST_PM_JSON_STREAM_SQL,
    "pm_json_rejects": streams.PM_JSON_REJECTS_SQL,
    "stream_batch_reconcile": streams.STREAM_BATCH_RECONCILE_SQL,
    "load_anomalies": load.LOAD_ANOMALIES_SQL,
    "saturation_relief": load.SATURATION_RELIEF_SQL,
    "cell_capacity_outlook": load.CELL_CAPACITY_OUTLOOK_SQL,
    "core_node_daily_load": core.CORE_NODE_DAILY_LOAD_SQL,
    "live_window_features": streams.LIVE_WINDOW_FEATURES_SQL,
    "latest_live_windows": streams.LATEST_LIVE_WINDOWS_SQL,
    "purge_cell_live_rows": streams.PURGE_CELL_LIVE_ROWS_SQL,
    "live_windows_at_active_events": streams.LIVE_WINDOWS_AT_ACTIVE_EVENTS_SQL,
    "export_pm_xml": exports.EXPORT_PM_XML_SQL,
    "export_core_csv": exports.EXPORT_CORE_CSV_SQL,
}
