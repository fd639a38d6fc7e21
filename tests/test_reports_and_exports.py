"""Reports and exports against plain-Python brute force over the odd copy of the tables."""

import csv
import datetime as dt
import glob
import json
import tempfile

from pyspark.sql import functions as F

from quayside.plans import geo_jobs, message_jobs, vessel_jobs
from quayside.plans.vessel_jobs import REPORT_ORDER
from quayside.sources import responses as rs
from tests.conftest import data_root

ODD = f"{data_root()}/odd"


def _sort_key(row):
    # Ascending, nulls last, on the report order.
    return tuple((row[c] is None, row[c] if row[c] is not None else 0) for c in REPORT_ORDER)


def test_report_pages_cover_the_board_in_order(spark):
    board = [r.asDict() for r in vessel_jobs.eta_board_job(spark, ODD).collect()]
    want = sorted(board, key=_sort_key)
    size, seen = 4, []
    for page in range(1, len(want) // size + 3):
        rows = vessel_jobs.report_page_job(spark, ODD, page=page, size=size).orderBy("row_no").collect()
        assert [r.row_no for r in rows] == list(range((page - 1) * size + 1, min(page * size, len(want)) + 1))
        seen.extend(rows)
    assert [_sort_key(r.asDict()) for r in seen] == [_sort_key(r) for r in want]


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def test_report_search_keeps_rows_matching_every_word(spark):
    board = [r.asDict() for r in vessel_jobs.eta_board_job(spark, ODD).collect()]
    assert board
    name = next(r["name"] for r in board if r["name"])
    text = f"  {name.split()[0].upper()}   {str(board[0]['imo'])[:3]} "
    got = sorted(map(str, vessel_jobs.report_search_job(spark, ODD, text=text).collect()))
    words = [w.lower() for w in text.split()]
    want = [r for r in board if all(any(_text(v) and w in _text(v).lower() for v in r.values()) for w in words)]
    assert len(got) == len(want)
    assert vessel_jobs.report_search_job(spark, ODD, text="").count() == len(board)


def test_board_csv_round_trip(spark):
    out = tempfile.mkdtemp(prefix="quayside-test-") + "/board"
    rows = vessel_jobs.board_csv_export_job(spark, ODD, out_path=out).collect()
    (path,) = glob.glob(f"{out}/*.csv")
    with open(path, newline="") as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["imo", "name", "destination_ais", "eta_ais", "eta_authority", "etd_authority",
                        "call_sign", "flag", "speed", "fix_time"]

    def cell(v):
        return "" if v is None else _text(v)

    want = sorted([[cell(r[c]) for c in lines[0]] for r in rows])
    assert sorted(lines[1:]) == want


def test_horizon_keeps_half_open_window(spark):
    as_of = dt.datetime(2025, 6, 10, 0, 0, 0)
    got = {(r.seq, r.pos) for r in vessel_jobs.filter_horizon_job(spark, ODD, as_of=as_of).collect()}
    arrivals = rs.read_arrivals(spark.read.parquet(f"{ODD}/responses.parquet")).collect()
    end = as_of + dt.timedelta(hours=99)
    assert got == {(r.seq, r.pos) for r in arrivals if r.eta_authority and as_of <= r.eta_authority < end}


def test_map_features_carry_layer_points_and_zones(spark):
    features = {(r.kind, r.id): json.loads(r.feature_json) for r in geo_jobs.fleet_map_features_job(spark, ODD).collect()}
    layers = geo_jobs.union_fleet_layers_job(spark, ODD).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    points = {(r.kind, r.id): r for r in layers.collect()}
    assert set(features) == set(points)
    for key, f in features.items():
        p = points[key]
        assert f["type"] == "Feature" and f["geometry"]["coordinates"] == [p.lon, p.lat]
        assert all(v is not None for v in f["properties"].values())
        assert f["properties"].get("colour") == p.colour
    vessel_zones = {r.seq: r.zone for r in geo_jobs.zone_overlay_job(spark, ODD).collect()}
    assert vessel_zones


def test_jobs_without_fixed_output_run_on_odd_rows(spark):
    for job in (message_jobs.flatten_records_job, geo_jobs.label_rows_job, message_jobs.refresh_tenant_snapshot_job):
        df = job(spark, ODD)
        assert df.count() > 0
    labels = geo_jobs.label_rows_job(spark, ODD).where("kind = 'vessel'").first()
    assert labels.title.endswith(")") and "name: " not in labels.label and "call_sign: " not in labels.label


def test_fleet_picture_side_reports(spark):
    report = vessel_jobs.fleet_picture_report(spark, ODD, request_id=None)
    first = spark.read.parquet(f"{ODD}/watch_requests.parquet").agg(F.min("request_id")).first()[0]
    missing = {(r.request_id, r.imo) for r in report.missing.collect()}
    every = {(r.request_id, r.imo) for r in vessel_jobs.missing_vessels_job(spark, ODD).collect()}
    reported = {r.imo for r in vessel_jobs.read_ais_job(spark, ODD).collect()}
    assert missing == {m for m in every if m[0] == first and m[1] not in reported}
    parsed = vessel_jobs.parse_watchlist_job(spark, ODD).where((F.col("request_id") == first) & ~F.col("valid"))
    assert {r.token for r in report.invalid_tokens.collect()} == {r.token for r in parsed.collect()}
    labels = {r.label for r in report.failed_responses.collect()}
    assert labels and "ok" not in labels
