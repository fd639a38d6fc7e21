"""Small hand-built inputs for the rules each job must follow.

Every value here is made up for the test: ids, names, times and bodies are invented.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from quayside.functions.purpose import NO_PURPOSE, purpose_labels
from quayside.functions.rules import wall_clock
from quayside.operators import geo, latest, schedule, vessels, watchlist
from quayside.operators.geo import PALETTE
from quayside.sources import messages as ms
from quayside.sources import responses as rs
from quayside.sources.zones import read_zones
from quayside.tables import MESSAGES_SCHEMA, RESPONSES_SCHEMA, TENANTS_SCHEMA

T0 = dt.datetime(2025, 6, 1, 0, 0, 0)


def responses(spark, rows):
    full = [(seq, feed, key, status, body, T0 + dt.timedelta(minutes=seq)) for seq, feed, key, status, body in rows]
    return spark.createDataFrame(full, RESPONSES_SCHEMA)


def position_body(imo, lon=103.8, speed=5.0, ts="2025-06-01 10:00:00", name="SHIP", call="CALL", flag="FLAG"):
    return json.dumps([{
        "vesselParticulars": {"vesselName": name, "callSign": call, "imoNumber": imo, "flag": flag},
        "latitude": 0.02, "longitude": 1.81, "latitudeDegrees": 1.25, "longitudeDegrees": lon,
        "speed": speed, "course": 10.0, "heading": 20.0, "timeStamp": ts,
    }])


def test_watchlist_trims_dedupes_and_flags_bad_tokens(spark):
    wr = spark.createDataFrame(
        [(1, "a@x", "9000001, 9000002,9000001,x", None, T0), (2, "b@x", "", None, T0)],
        "request_id bigint, email string, imo_list string, imei_list string, requested_at timestamp",
    )
    rows = {(r.token, r.imo, r.valid) for r in watchlist.parse_watchlist(wr).collect()}
    assert rows == {("9000001", 9000001, True), ("9000002", 9000002, True), ("x", None, False)}


def test_last_arrived_fix_wins_over_a_later_fix_time(spark):
    r = responses(spark, [
        (1, "authority_position", "9000001", 200, position_body("9000001", ts="2025-06-01 10:00:00")),
        (2, "authority_position", "9000001", 200, position_body("9000001", ts="2025-06-01 09:00:00")),
    ])
    last = latest.keep_last_positions(rs.read_positions(r)).collect()
    assert [x.seq for x in last] == [2]


def test_latest_declaration_skips_empty_times_and_breaks_ties_by_position(spark):
    def rec(t):
        return {"vesselParticulars": {"imoNumber": "9000001"}, "purpose": "Y", "reportedArrivalTime": t}

    body = json.dumps([rec(None), rec(""), rec("2025-06-01 10:00:00"), rec("2025-06-01 10:00:00")])
    r = responses(spark, [(1, "declaration", "9000001", 200, body)])
    got = latest.latest_declaration(rs.read_declarations(r)).collect()
    assert [(x.seq, x.pos) for x in got] == [(1, 2)]


def test_schedule_pairs_every_arrival_with_every_departure(spark):
    def arr(imo):
        return {"vesselParticulars": {"imoNumber": imo}, "duetoArriveTime": "2025-06-02 10:00:00"}

    def dep(imo):
        return {"vesselParticulars": {"imoNumber": imo}, "dueToDepart": "2025-06-03 10:00:00"}

    r = responses(spark, [
        (1, "arrivals", "2025-06-01 08:00/99", 200, json.dumps([arr("9000001"), arr("9000001")])),
        (2, "departures", "2025-06-01 08:00/99", 200, json.dumps([dep("9000001")] * 3 + [dep("9000002")])),
    ])
    rows = schedule.port_schedule(rs.read_arrivals(r, latest_only=True), rs.read_departures(r, latest_only=True)).collect()
    assert len([x for x in rows if x.imo == 9000001]) == 6
    assert not [x for x in rows if x.imo == 9000002]


def test_the_current_list_is_the_last_usable_one_however_many_failed_since(spark):
    """Made-up answers: the newest usable list lies behind two thousand broken ones."""
    good = {seq: json.dumps([{"vesselParticulars": {"imoNumber": imo}}]) for seq, imo in ((3, "9000001"), (40, "9000002"))}
    r = responses(spark, [(seq, "arrivals", "2025-06-01 08:00/99", 200, good.get(seq, "[{")) for seq in range(2100)])
    assert [(x.seq, x.imo) for x in rs.read_arrivals(r, latest_only=True).collect()] == [(40, 9000002)]
    assert rs.read_arrivals(r.where("seq > 40"), latest_only=True).count() == 0
    assert rs.read_arrivals(r.limit(0), latest_only=True).count() == 0


def _fleet(spark, auth_lon, auth_speed):
    pos = position_body("9000001", lon=auth_lon, speed=auth_speed, name="AUTH", call="AC", flag="FLAG-A")
    ais = json.dumps([{"AIS": {"IMO": 9000001, "NAME": "AISNAME", "CALLSIGN": "XC", "SPEED": 5.0, "LONGITUDE": 104.0,
                               "LATITUDE": 1.3, "HEADING": 7, "TIMESTAMP": "2025-06-01 01:00:00 UTC", "ETA": ""}}])
    decl = json.dumps([{"vesselParticulars": {"imoNumber": "9000001"}, "reportedArrivalTime": "2025-06-01 10:00:00"}])
    r = responses(spark, [
        (1, "authority_position", "9000001", 200, pos),
        (2, "ais", "9000001", 200, ais),
        (3, "declaration", "9000001", 200, decl),
    ])
    snap = vessels.vessel_snapshot(latest.keep_last_positions(rs.read_positions(r)),
                                   latest.latest_declaration(rs.read_declarations(r)))
    sched = schedule.port_schedule(rs.read_arrivals(r, latest_only=True), rs.read_departures(r, latest_only=True))
    a = vessels.ais_with_schedule(latest.latest_ais_fix(rs.read_ais(r)), sched)
    return vessels.fleet_by_vessel(a, snap).collect()


def test_fleet_picture_takes_all_seven_fields_from_the_authority_when_its_longitude_is_set(spark):
    (row,) = _fleet(spark, 103.8, None)
    assert row.source == "authority" and row.speed is None and row.name == "AUTH" and row.flag == "FLAG-A"


def test_fleet_picture_falls_back_to_ais_but_keeps_the_authority_flag(spark):
    (row,) = _fleet(spark, None, 3.0)
    assert row.source == "ais" and row.speed == 5.0 and row.name == "AISNAME" and row.flag == "FLAG-A"
    assert row.fix_time == dt.datetime(2025, 6, 1, 9, 0, 0) and row.eta_ais is None


def test_error_body_is_expired_and_other_answers_still_load(spark):
    r = responses(spark, [
        (1, "ais", "9000001", 200, '{"error": "Expired account!"}'),
        (2, "authority_position", "9000001", 200, position_body("9000001")),
        (3, "tracker", "1", 200, '{"code": 1006, "result": null}'),
        (4, "ais", "1", 200, '[{"AIS": {}}] trailing'),
        (5, "ais", "1", 503, "<html>"),
        (6, "declaration", "1", 200, "[]"),
    ])
    labels = {x.seq: x.label for x in rs.triage_responses(r).collect()}
    assert labels == {1: "expired", 2: "ok", 3: "rate_limited", 4: "malformed", 5: "http_error", 6: "empty"}
    assert rs.read_positions(r).count() == 1


def test_horizon_is_half_open(spark):
    as_of = dt.datetime(2025, 6, 1, 8, 0, 0)
    body = json.dumps([
        {"vesselParticulars": {"imoNumber": "9000001"}, "duetoArriveTime": "2025-06-01 08:00:00"},
        {"vesselParticulars": {"imoNumber": "9000002"}, "duetoArriveTime": "2025-06-05 11:00:00"},
    ])
    r = responses(spark, [(1, "arrivals", "k", 200, body)])
    got = schedule.filter_horizon(rs.read_arrivals(r), as_of, 99).collect()
    assert [x.imo for x in got] == [9000001]


def test_purpose_flags(spark):
    df = spark.createDataFrame([("Y,N,N,N,Y,N,N,N,N",), ("y,N",), (None,), ("N,N,N,N,N,N,N,N,N,Y",)], "p string")
    got = [r.l for r in df.select(purpose_labels(F.col("p")).alias("l")).collect()]
    assert got == ["#1 Loading / Unloading Cargo, #5 Changing Crew", NO_PURPOSE, NO_PURPOSE, NO_PURPOSE]


def test_iso_times_keep_the_written_wall_clock(spark):
    df = spark.createDataFrame([("2024-01-05T16:30:00.9+08:00",), ("2024-01-05 16:30:00Z",), ("soon",), ("",)], "t string")
    got = [r.w for r in df.select(wall_clock(F.col("t")).alias("w")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 16, 30), dt.datetime(2024, 1, 5, 16, 30), None, None]


def test_open_square_ring_uses_the_half_open_rule(spark):
    zones = spark.createDataFrame(
        [(1, " Square ", "Polygon", [[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0]]])],
        "feature_id bigint, name string, geometry_type string, rings array<array<array<double>>>",
    )
    z = read_zones(zones)
    assert z.first().zone == "Square" and len(z.first().ring) == 5
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 0.0, 1.0), (3, 2.0, 1.0)], "seq bigint, lon double, lat double")
    got = {r.seq: r.zone for r in geo.place_in_zones(pts, z).collect()}
    assert got == {1: "Square", 2: "Square", 3: None}


def test_twentieth_tracker_gets_the_first_colour(spark):
    fixes = spark.createDataFrame([(i, 0, f"86{i:013d}") for i in range(20)], "seq bigint, pos int, imei string")
    got = {r.ordinal: r.colour for r in geo.assign_palette(fixes).collect()}
    assert got[0] == PALETTE[0] and got[19] == PALETTE[0] and got[18] == PALETTE[18]


def _messages(spark, rows):
    full = [(seq, email, ds, body, T0 + dt.timedelta(minutes=seq)) for seq, email, ds, body in rows]
    return spark.createDataFrame(full, MESSAGES_SCHEMA)


def test_messages_route_quarantine_and_take_the_last_item(spark):
    tenants = spark.createDataFrame(
        [(1, "ops@x.example", "p1", None, T0), (2, "ops@x.example", "p2", None, T0)], TENANTS_SCHEMA
    )

    def item(imo, end=None):
        it = {"vm_vessel_particulars": [{"vessel_imo_no": imo}], "vm_vessel_movement_start_dt": "2025-06-01T01:00:00"}
        if end is not None:
            it["vm_vessel_movement_end_dt"] = end
        return it

    msgs = _messages(spark, [
        (1, " OPS@X.example ", "vessel_movement", json.dumps({"payload": [item("9000001", "x"), item("9000002")]})),
        (1, " OPS@X.example ", "vessel_movement", json.dumps({"payload": [item("9000001", "x"), item("9000002")]})),
        (2, "nobody@x.example", "vessel_movement", json.dumps({"payload": [item("9000001")]})),
        (3, "ops@x.example", "vessel_movement", '{"payload": []}'),
        (4, "ops@x.example", "vessel_movement", '{"payload": {"a": 1}}'),
        (5, "ops@x.example", "Vessel_Movement", '{"payload": [{}]}'),
    ])
    reasons = {r.seq: r.reason for r in ms.message_quarantine(msgs, tenants).collect()}
    assert reasons == {2: "unknown_tenant", 3: "empty_payload", 4: "malformed", 5: "unknown_dataset"}
    (row,) = ms.ingest_movements(msgs, tenants).collect()
    assert (row.seq, row.tenant_id, row.imo, row.end_time) == (1, 1, 9000002, None)


def test_due_arrivals_take_every_item(spark):
    tenants = spark.createDataFrame([(1, "ops@x.example", "p1", None, T0)], TENANTS_SCHEMA)
    items = [{"vda_vessel_particulars": [{"vessel_imo_no": "9000001"}], "vda_vessel_due_to_arrive_dt": t}
             for t in ("2025-06-05T16:30:00.9+08:00", "2025-06-05 17:00:00")]
    msgs = _messages(spark, [(7, "ops@x.example", "vessel_due_to_arrive", json.dumps({"payload": items}))])
    got = sorted((r.pos, r.due_time) for r in ms.ingest_due_arrivals(msgs, tenants).collect())
    assert got == [(0, dt.datetime(2025, 6, 5, 16, 30)), (1, dt.datetime(2025, 6, 5, 17, 0))]


def test_union_batches_keeps_duplicates_and_fills_missing_columns(spark):
    from quayside.operators.reports import union_batches

    a = spark.createDataFrame([(1, "x"), (1, "x")], "seq bigint, v string")
    b = spark.createDataFrame([("y", 2)], "w string, seq bigint")
    got = sorted((r.seq, r.v, r.w) for r in union_batches(a, b).collect())
    assert got == [(1, "x", None), (1, "x", None), (2, None, "y")]


def test_tracker_answer_with_a_null_error_member_is_expired_and_yields_no_fixes(spark):
    body = json.dumps({"code": 0, "error": None, "result": [{"imei": "860000000000001", "lat": 1.2, "lng": 103.8}]})
    ok_body = json.dumps({"code": 0, "result": [{"imei": "860000000000002", "lat": 1.2, "lng": 103.8}]})
    r = responses(spark, [(1, "tracker", "k", 200, body), (2, "tracker", "k", 200, ok_body)])
    assert {x.seq: x.label for x in rs.triage_responses(r).collect()} == {1: "expired", 2: "ok"}
    assert [x.imei for x in rs.read_tracker_fixes(r).collect()] == ["860000000000002"]
