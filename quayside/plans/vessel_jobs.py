"""Jobs over pulled service answers and watch requests: feeds, snapshot, fleet picture, board.

Parameters that pick one watch request default to the lowest ``request_id``; that choice
is made by a one-row aggregate inside the plan, not on the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import feeds, identities, latest, reports, schedule, vessels, watchlist
from quayside.sources import responses as rs
from quayside.tables import Tables

REPORT_ORDER = [
    "imo", "eta_authority", "etd_authority", "eta_ais", "fix_time", "name", "call_sign",
    "flag", "destination_ais", "speed",
]


# ---------------------------------------------------------------- shared building blocks


def chosen_requests(watch_requests: DataFrame, request_id: int | None) -> DataFrame:
    """The watch request with ``request_id``, or the one with the lowest id when none is given.

    A given id is a literal filter that reaches the Parquet scan.
    """
    if request_id is not None:
        return watch_requests.where(F.col("request_id") == F.lit(request_id))
    lowest = watch_requests.agg(F.min("request_id").alias("request_id"))
    return watch_requests.join(lowest, "request_id", "left_semi")


def request_watchlist(t: Tables, request_id: int | None) -> DataFrame:
    return watchlist.watchlists(watchlist.parse_watchlist(chosen_requests(t.watch_requests, request_id)))


def schedule_of(resp: DataFrame) -> DataFrame:
    return schedule.port_schedule(
        rs.read_arrivals(resp, latest_only=True), rs.read_departures(resp, latest_only=True)
    )


def snapshot_of(resp: DataFrame) -> DataFrame:
    return vessels.vessel_snapshot(
        latest.keep_last_positions(rs.read_positions(resp)),
        latest.latest_declaration(rs.read_declarations(resp)),
    )


def ais_schedule_of(resp: DataFrame) -> DataFrame:
    return vessels.ais_with_schedule(latest.latest_ais_fix(rs.read_ais(resp)), schedule_of(resp))


# ---------------------------------------------------------------- feeds


def triage_responses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.triage_responses(Tables(spark, base_dir).responses)


def read_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.read_positions(Tables(spark, base_dir).responses)


def read_declarations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.read_declarations(Tables(spark, base_dir).responses)


def read_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.read_arrivals(Tables(spark, base_dir).responses)


def read_departures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.read_departures(Tables(spark, base_dir).responses)


def read_ais_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.read_ais(Tables(spark, base_dir).responses)


def read_tracker_fixes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.read_tracker_fixes(Tables(spark, base_dir).responses)


def validate_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.validate_ids(Tables(spark, base_dir).responses)


def feed_health_hourly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.feed_health_hourly(Tables(spark, base_dir).responses)


def retried_responses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.retried_responses(Tables(spark, base_dir).responses)


# ---------------------------------------------------------------- latest picks


def keep_last_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.keep_last_positions(rs.read_positions(Tables(spark, base_dir).responses))


def latest_declaration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.latest_declaration(rs.read_declarations(Tables(spark, base_dir).responses))


def decode_purpose_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from quayside.functions.purpose import purpose_labels

    d = rs.read_declarations(Tables(spark, base_dir).responses)
    return d.select("seq", "pos", "purpose", purpose_labels(F.col("purpose")).alias("purpose_labels"))


def localize_ais_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.localize_ais_times(rs.read_ais(Tables(spark, base_dir).responses))


def latest_ais_fix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.latest_ais_fix(rs.read_ais(Tables(spark, base_dir).responses))


def latest_tracker_fix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.latest_tracker_fix(rs.read_tracker_fixes(Tables(spark, base_dir).responses))


# ---------------------------------------------------------------- schedule and joins


def port_schedule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schedule_of(Tables(spark, base_dir).responses)


def filter_horizon_job(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, hours: int = 99
) -> DataFrame:
    """Arrivals of every usable list due within ``hours`` of ``as_of`` (port time).

    Without ``as_of``, the horizon starts where the latest usable arrival pull asked it to.
    """
    resp = Tables(spark, base_dir).responses
    return _within_horizon(rs.read_arrivals(resp), rs.usable(resp, rs.ARRIVALS), "eta_authority", as_of, hours)


def departures_horizon_job(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, hours: int = 99
) -> DataFrame:
    """Departures of every usable list due within ``hours`` of ``as_of`` (port time).

    Without ``as_of``, the horizon starts where the latest usable departure pull that names a
    start asked it to; without such a pull there are no rows.
    """
    resp = Tables(spark, base_dir).responses
    pulls = rs.usable(resp, rs.DEPARTURES).where(schedule.horizon_start(F.col("key")).isNotNull())
    return _within_horizon(rs.read_departures(resp), pulls, "etd_authority", as_of, hours)


def _within_horizon(rows: DataFrame, pulls: DataFrame, due: str, as_of: dt.datetime | None, hours: int) -> DataFrame:
    if as_of is not None:
        return schedule.filter_horizon(rows, as_of, hours, due)
    start = pulls.select("seq", schedule.horizon_start(F.col("key")).alias("_start")).agg(F.max_by("_start", "seq"))
    return schedule.filter_horizon(rows, start.scalar(), hours, due)


def declaration_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = Tables(spark, base_dir).responses
    return latest.declaration_history(rs.read_declarations(resp), resp)


def vessel_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_of(Tables(spark, base_dir).responses)


def ais_with_schedule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ais_schedule_of(Tables(spark, base_dir).responses)


def snapshot_with_schedule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = Tables(spark, base_dir).responses
    return vessels.snapshot_with_schedule(snapshot_of(resp), schedule_of(resp))


def schedule_with_declarations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    resp = Tables(spark, base_dir).responses
    return vessels.schedule_with_declarations(
        schedule_of(resp), latest.latest_declaration(rs.read_declarations(resp))
    )


def vessel_identities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name, call sign, flag and MMSI that each vessel was reported under."""
    resp = Tables(spark, base_dir).responses
    return identities.vessel_identities({
        rs.AUTHORITY_POSITION: rs.read_positions(resp),
        rs.DECLARATION: rs.read_declarations(resp),
        rs.ARRIVALS: rs.read_arrivals(resp),
        rs.DEPARTURES: rs.read_departures(resp),
        rs.AIS: rs.read_ais(resp),
    })


# ---------------------------------------------------------------- watch requests


def parse_watchlist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return watchlist.parse_watchlist(Tables(spark, base_dir).watch_requests)


def filter_watchlist_job(spark: SparkSession, base_dir: str, request_id: int | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return watchlist.filter_watchlist(rs.read_positions(t.responses), request_watchlist(t, request_id))


def missing_vessels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return watchlist.missing_vessels(watchlist.parse_watchlist(t.watch_requests), t.responses)


def watchlist_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    parsed = watchlist.parse_watchlist(t.watch_requests)
    return watchlist.watchlist_coverage(parsed, watchlist.missing_vessels(parsed, t.responses))


@dataclass
class RequestReport:
    """A per-request result with the side reports a caller shows next to it."""

    rows: DataFrame
    missing: DataFrame
    invalid_tokens: DataFrame
    failed_responses: DataFrame


def _side_reports(t: Tables, request_id: int | None, *reports: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    mine = watchlist.parse_watchlist(chosen_requests(t.watch_requests, request_id))
    missing = watchlist.not_seen(mine, *reports)
    invalid = mine.where(~F.col("valid")).select("request_id", "token")
    failed = rs.triage_responses(t.responses).where(F.col("label") != F.lit(rs.OK))
    return missing, invalid, failed


def fleet_picture_report(spark: SparkSession, base_dir: str, request_id: int | None = None) -> RequestReport:
    """Fleet picture of one request, with missing ids, bad tokens and failed answers."""
    t = Tables(spark, base_dir)
    resp = t.responses
    wl = request_watchlist(t, request_id)
    a = watchlist.filter_watchlist(ais_schedule_of(resp), wl)
    s = watchlist.filter_watchlist(snapshot_of(resp), wl)
    rows = vessels.fleet_by_vessel(a, s).select(*vessels.FLEET_COLUMNS)
    return RequestReport(rows, *_side_reports(t, request_id, watchlist.found_vessels(resp), rs.read_ais(resp)))


def fleet_picture_job(spark: SparkSession, base_dir: str, request_id: int | None = None) -> DataFrame:
    return fleet_picture_report(spark, base_dir, request_id).rows


def fleet_pictures_by_request_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    resp = t.responses
    wl = watchlist.watchlists(watchlist.parse_watchlist(t.watch_requests))
    return vessels.per_request(wl, vessels.fleet_by_vessel(ais_schedule_of(resp), snapshot_of(resp)))


def eta_board_report(spark: SparkSession, base_dir: str, request_id: int | None = None) -> RequestReport:
    """Arrival board of one request, with missing ids, bad tokens and failed answers."""
    t = Tables(spark, base_dir)
    resp = t.responses
    wl = request_watchlist(t, request_id)
    a = watchlist.filter_watchlist(latest.latest_ais_fix(rs.read_ais(resp)), wl)
    s = watchlist.filter_watchlist(schedule_of(resp), wl)
    rows = vessels.board_by_vessel(a, s).select(*vessels.BOARD_COLUMNS)
    return RequestReport(rows, *_side_reports(t, request_id, a, s))


def eta_board_job(spark: SparkSession, base_dir: str, request_id: int | None = None) -> DataFrame:
    return eta_board_report(spark, base_dir, request_id).rows


def eta_boards_by_request_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    resp = t.responses
    wl = watchlist.watchlists(watchlist.parse_watchlist(t.watch_requests))
    by_vessel = vessels.board_by_vessel(latest.latest_ais_fix(rs.read_ais(resp)), schedule_of(resp))
    return vessels.per_request(wl, by_vessel)


def vessel_map_snapshot_report(spark: SparkSession, base_dir: str, request_id: int | None = None,
                               store: str | None = None) -> RequestReport:
    """Joined authority snapshot of one request's vessels, read back from stored tables.

    ``store`` is the folder that keeps the parsed positions and declarations between calls: a
    call parses only answers that landed since the last one. Without it, each call stores them
    anew under the checkpoint root.
    """
    from quayside.plans.message_jobs import load_vessel_tables
    from quayside.session import new_work_dir

    t = Tables(spark, base_dir)
    store = store or new_work_dir(spark, "vessel-tables")
    load_vessel_tables(spark, base_dir, store)
    stored_positions = spark.read.parquet(f"{store}/positions")
    stored_picks = spark.read.parquet(f"{store}/declarations").where(F.col("imo").isNotNull())
    latest_decl = latest.keep_last(stored_picks, ["imo"], [F.col("seq")])
    snap = vessels.vessel_snapshot(latest.keep_last_positions(stored_positions), latest_decl)
    rows = watchlist.filter_watchlist(snap, request_watchlist(t, request_id))
    # Each usable position answer has one stored row, so no body is parsed to find them again.
    found = watchlist.pulled_vessels(t.responses.join(stored_positions.select("seq"), "seq", "left_semi"))
    return RequestReport(rows, *_side_reports(t, request_id, found))


def vessel_map_snapshot_job(spark: SparkSession, base_dir: str, request_id: int | None = None,
                            store: str | None = None) -> DataFrame:
    return vessel_map_snapshot_report(spark, base_dir, request_id, store).rows


def report_page_job(
    spark: SparkSession, base_dir: str, request_id: int | None = None, page: int = 1, size: int = 10
) -> DataFrame:
    return reports.report_page(eta_board_job(spark, base_dir, request_id), REPORT_ORDER, page, size)


def report_search_job(
    spark: SparkSession, base_dir: str, request_id: int | None = None, text: str = ""
) -> DataFrame:
    return reports.report_search(eta_board_job(spark, base_dir, request_id), text)


def board_csv_export_job(
    spark: SparkSession, base_dir: str, request_id: int | None = None, out_path: str | None = None
) -> DataFrame:
    """Write one request's arrival board as a CSV file with a header; return its rows.

    Without ``out_path`` the file goes to a new folder under the checkpoint root.
    """
    from quayside.plans.storage import write_csv_report
    from quayside.session import new_work_dir

    rows = eta_board_job(spark, base_dir, request_id)
    write_csv_report(rows, out_path or f"{new_work_dir(spark, 'board-csv')}/board")
    return rows
