"""Each request's own map: vessels and typed tracker units, either of which may be missing."""

from quayside.operators.geo import PALETTE
from quayside.operators.request_maps import ids_without_point, request_maps
from quayside.plans import geo_jobs

FLEET = ("request_id long, imo long, name string, lat double, lon double, heading double, fix_time timestamp_ntz, "
         "eta_ais timestamp_ntz, eta_authority timestamp_ntz, etd_authority timestamp_ntz")
TRACKERS = "imei string, device_name string, lat double, lon double, direction double, fix_time timestamp_ntz"


def inputs(spark):
    fleet = spark.createDataFrame(
        [(1, 9000001, "A", 1.0, 2.0, 90.0, *[None] * 4), (1, 9000002, "B", None, 2.0, 0.0, *[None] * 4), (3, 9000001, "A", 1.0, 2.0, 90.0, *[None] * 4)], FLEET)
    units = [(f"u{i}", f"boat {i}", 1.0, 1.0, 5.0, None) for i in range(21)] + [("lost", "no fix", None, 1.0, 5.0, None)]
    typed = [(1, " u5 ,lost,,u2,u5,unknown"), (2, ",".join(f"u{i}" for i in reversed(range(21)))), (3, None)]
    requests = spark.createDataFrame(typed, "request_id long, imei_list string").selectExpr("*", "timestamp'2024-01-01' as requested_at")
    return fleet, spark.createDataFrame(units, TRACKERS), requests


def test_vessels_and_trackers_share_a_map(spark):
    points = {}
    for r in request_maps(*inputs(spark)).collect():
        points.setdefault(r.request_id, {})[r.id] = (r.kind, r.colour)
    assert points[1] == {"9000001": ("vessel", "green"), "u5": ("tracker", "red"), "u2": ("tracker", "blue")}
    assert points[2] == {f"u{20 - i}": ("tracker", PALETTE[i % 19]) for i in range(21)}
    assert points[3] == {"9000001": ("vessel", "green")}


def test_ids_without_a_point_are_reported(spark):
    fleet, units, requests = inputs(spark)
    parsed = spark.createDataFrame([(1, "9000001", 9000001), (1, "9000002", 9000002), (1, "x", None)], "request_id long, token string, imo long")
    missing = ids_without_point(request_maps(fleet, units, requests), parsed, requests)
    assert {tuple(r) for r in missing.collect()} == {
        (1, "vessel", "9000002"), (1, "vessel", "x"), (1, "tracker", "lost"), (1, "tracker", "unknown")}


def test_stored_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        maps, missing = geo_jobs.request_maps_report(spark, folder)
        rows = maps.collect()
        assert {r.kind for r in rows} == {"vessel", "tracker"}
        assert not {(r.request_id, r.kind, r.id) for r in rows} & {tuple(r) for r in missing.collect()}
