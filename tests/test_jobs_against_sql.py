"""Each job against a SQL statement (DuckDB) of what it returns, over the small tables and
the odd copy.

The odd copy holds nulls, repeated rows and repeated keys.
"""

import pytest

from quayside.plans import (
    geo_jobs,
    geo_sql,
    message_jobs,
    message_sql,
    vessel_jobs,
    vessel_sql,
)
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "triage_responses": (vessel_jobs.triage_responses_job, vessel_sql.TRIAGE_RESPONSES_SQL),
    "read_positions": (vessel_jobs.read_positions_job, vessel_sql.READ_POSITIONS_SQL),
    "read_declarations": (vessel_jobs.read_declarations_job, vessel_sql.READ_DECLARATIONS_SQL),
    "read_arrivals": (vessel_jobs.read_arrivals_job, vessel_sql.READ_ARRIVALS_SQL),
    "read_departures": (vessel_jobs.read_departures_job, vessel_sql.READ_DEPARTURES_SQL),
    "read_ais": (vessel_jobs.read_ais_job, vessel_sql.READ_AIS_SQL),
    "read_tracker_fixes": (vessel_jobs.read_tracker_fixes_job, vessel_sql.READ_TRACKER_FIXES_SQL),
    "validate_ids": (vessel_jobs.validate_ids_job, vessel_sql.VALIDATE_IDS_SQL),
    "feed_health_hourly": (vessel_jobs.feed_health_hourly_job, vessel_sql.FEED_HEALTH_HOURLY_SQL),
    "retried_responses": (vessel_jobs.retried_responses_job, vessel_sql.RETRIED_RESPONSES_SQL),
    "keep_last_positions": (vessel_jobs.keep_last_positions_job, vessel_sql.KEEP_LAST_POSITIONS_SQL),
    "latest_declaration": (vessel_jobs.latest_declaration_job, vessel_sql.LATEST_DECLARATION_SQL),
    "decode_purpose": (vessel_jobs.decode_purpose_job, vessel_sql.DECODE_PURPOSE_SQL),
    "localize_ais_times": (vessel_jobs.localize_ais_times_job, vessel_sql.LOCALIZE_AIS_TIMES_SQL),
    "latest_ais_fix": (vessel_jobs.latest_ais_fix_job, vessel_sql.LATEST_AIS_FIX_SQL),
    "latest_tracker_fix": (vessel_jobs.latest_tracker_fix_job, vessel_sql.LATEST_TRACKER_FIX_SQL),
    "port_schedule": (vessel_jobs.port_schedule_job, vessel_sql.PORT_SCHEDULE_SQL),
    "vessel_snapshot": (vessel_jobs.vessel_snapshot_job, vessel_sql.VESSEL_SNAPSHOT_SQL),
    "ais_with_schedule": (vessel_jobs.ais_with_schedule_job, vessel_sql.AIS_WITH_SCHEDULE_SQL),
    "snapshot_with_schedule": (vessel_jobs.snapshot_with_schedule_job, vessel_sql.SNAPSHOT_WITH_SCHEDULE_SQL),
    "schedule_with_declarations": (
        vessel_jobs.schedule_with_declarations_job, vessel_sql.SCHEDULE_WITH_DECLARATIONS_SQL,
    ),
    "parse_watchlist": (vessel_jobs.parse_watchlist_job, vessel_sql.PARSE_WATCHLIST_SQL),
    "missing_vessels": (vessel_jobs.missing_vessels_job, vessel_sql.MISSING_VESSELS_SQL),
    "watchlist_coverage": (vessel_jobs.watchlist_coverage_job, vessel_sql.WATCHLIST_COVERAGE_SQL),
    "fleet_pictures_by_request": (
        vessel_jobs.fleet_pictures_by_request_job, vessel_sql.FLEET_PICTURES_BY_REQUEST_SQL,
    ),
    "eta_boards_by_request": (vessel_jobs.eta_boards_by_request_job, vessel_sql.ETA_BOARDS_BY_REQUEST_SQL),
    "fleet_picture": (vessel_jobs.fleet_picture_job, vessel_sql.FLEET_PICTURE_SQL),
    "eta_board": (vessel_jobs.eta_board_job, vessel_sql.ETA_BOARD_SQL),
    "vessel_map_snapshot": (vessel_jobs.vessel_map_snapshot_job, vessel_sql.VESSEL_MAP_SNAPSHOT_SQL),
    "filter_watchlist": (vessel_jobs.filter_watchlist_job, vessel_sql.FILTER_WATCHLIST_SQL),
    "route_tenants": (message_jobs.route_tenants_job, message_sql.ROUTE_TENANTS_SQL),
    "message_quarantine": (message_jobs.message_quarantine_job, message_sql.MESSAGE_QUARANTINE_SQL),
    "ingest_positions": (message_jobs.ingest_positions_job, message_sql.INGEST_POSITIONS_SQL),
    "ingest_movements": (message_jobs.ingest_movements_job, message_sql.INGEST_MOVEMENTS_SQL),
    "ingest_pilotage": (message_jobs.ingest_pilotage_job, message_sql.INGEST_PILOTAGE_SQL),
    "ingest_due_arrivals": (message_jobs.ingest_due_arrivals_job, message_sql.INGEST_DUE_ARRIVALS_SQL),
    "normalize_iso_times": (message_jobs.normalize_iso_times_job, message_sql.NORMALIZE_ISO_TIMES_SQL),
    "stream_latest_positions": (message_jobs.stream_latest_positions_job, message_sql.STREAM_LATEST_POSITIONS_SQL),
    "positions_with_movements": (
        message_jobs.positions_with_movements_job, message_sql.POSITIONS_WITH_MOVEMENTS_SQL,
    ),
    "register_tenants": (message_jobs.register_tenants_job, message_sql.REGISTER_TENANTS_SQL),
    "pull_dates": (message_jobs.pull_dates_job, message_sql.PULL_DATES_SQL),
    "pull_request_outbox": (message_jobs.pull_request_outbox_job, message_sql.PULL_REQUEST_OUTBOX_SQL),
    "participant_directory": (message_jobs.participant_directory_job, message_sql.PARTICIPANT_DIRECTORY_SQL),
    "load_position_table": (message_jobs.load_position_table_job, message_sql.LOAD_POSITION_TABLE_SQL),
    "load_declaration_table": (message_jobs.load_declaration_table_job, message_sql.LOAD_DECLARATION_TABLE_SQL),
    "stream_position_landing": (message_jobs.stream_position_landing_job, message_sql.STREAM_POSITION_LANDING_SQL),
    "stream_latest_authority_fixes": (
        message_jobs.stream_latest_authority_fixes_job, message_sql.STREAM_LATEST_AUTHORITY_FIXES_SQL,
    ),
    "stream_latest_tracker_fixes": (
        message_jobs.stream_latest_tracker_fixes_job, message_sql.STREAM_LATEST_TRACKER_FIXES_SQL,
    ),
    "read_zones": (geo_jobs.read_zones_job, geo_sql.READ_ZONES_SQL),
    "zone_overlay": (geo_jobs.zone_overlay_job, geo_sql.ZONE_OVERLAY_SQL),
    "anchorage_roster": (geo_jobs.anchorage_roster_job, geo_sql.ANCHORAGE_ROSTER_SQL),
    "assign_palette": (geo_jobs.assign_palette_job, geo_sql.ASSIGN_PALETTE_SQL),
    "union_fleet_layers": (geo_jobs.union_fleet_layers_job, geo_sql.UNION_FLEET_LAYERS_SQL),
    "zone_dwell_times": (geo_jobs.zone_dwell_times_job, geo_sql.ZONE_DWELL_TIMES_SQL),
    "zone_entry_alerts": (geo_jobs.zone_entry_alerts_job, geo_sql.ZONE_ENTRY_ALERTS_SQL),
    "filter_horizon": (vessel_jobs.filter_horizon_job, vessel_sql.FILTER_HORIZON_SQL),
    "report_page": (vessel_jobs.report_page_job, vessel_sql.REPORT_PAGE_SQL),
    "report_search": (vessel_jobs.report_search_job, vessel_sql.REPORT_SEARCH_SQL),
    "board_csv_export": (vessel_jobs.board_csv_export_job, vessel_sql.BOARD_CSV_EXPORT_SQL),
    "refresh_tenant_snapshot": (message_jobs.refresh_tenant_snapshot_job, message_sql.REFRESH_TENANT_SNAPSHOT_SQL),
    "daily_tracks": (geo_jobs.daily_tracks_job, geo_sql.DAILY_TRACKS_SQL),
    "boat_vessel_meetings": (geo_jobs.boat_vessel_meetings_job, geo_sql.BOAT_VESSEL_MEETINGS_SQL),
    "vessel_identities": (vessel_jobs.vessel_identities_job, vessel_sql.VESSEL_IDENTITIES_SQL),
    "eta_accuracy": (message_jobs.eta_accuracy_job, message_sql.ETA_ACCURACY_SQL),
    "port_call_timeline": (message_jobs.port_call_timeline_job, message_sql.PORT_CALL_TIMELINE_SQL),
    "eta_changes": (message_jobs.eta_changes_job, message_sql.ETA_CHANGES_SQL),
    "port_stays": (message_jobs.port_stays_job, message_sql.PORT_STAYS_SQL),
    "position_jumps": (geo_jobs.position_jumps_job, geo_sql.POSITION_JUMPS_SQL),
    "quarantine_daily": (message_jobs.quarantine_daily_job, message_sql.QUARANTINE_DAILY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    base = f"{data_root()}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)
