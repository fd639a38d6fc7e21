"""Jobs that read a table as a stream find all its rows when it is a folder of several files.

Every value here is made up for the test: ids, names, times and bodies are invented.
"""

import datetime as dt
import json
import tempfile

import pytest

from quayside.plans import geo_jobs, message_jobs
from quayside.tables import SCHEMAS, table_path

T0 = dt.datetime(2025, 6, 1)


@pytest.fixture
def store(spark):
    """Writes tables, each as a folder of one file per row, and returns their base folder."""

    def write(**tables):
        base = tempfile.mkdtemp(prefix="quayside-test-")
        for name, rows in tables.items():
            for row in rows:
                spark.createDataFrame([row], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(table_path(base, name))
        return base

    return write


def position_answer(seq, imo, speed, status=200):
    body = json.dumps([{"vesselParticulars": {"imoNumber": imo}, "speed": speed}])
    return seq, "authority_position", imo, status, body, T0 + dt.timedelta(minutes=seq)


def test_latest_authority_fixes(spark, store):
    base = store(responses=[position_answer(1, "9000001", 1.0), position_answer(3, "9000001", 3.0), position_answer(2, "9000002", 2.0)])
    rows = message_jobs.stream_latest_authority_fixes_job(spark, base).collect()
    assert sorted((r.imo, r.seq, r.speed) for r in rows) == [(9000001, 3, 3.0), (9000002, 2, 2.0)]


def tracker_answer(seq, *imeis):
    body = json.dumps({"code": 0, "result": [{"imei": imei, "lat": seq + 0.5, "lng": 103.8} for imei in imeis]})
    return seq, "tracker", "units", 200, body, T0 + dt.timedelta(minutes=seq)


def test_latest_tracker_fixes(spark, store):
    base = store(responses=[tracker_answer(2, "860000000000001", "860000000000001"), tracker_answer(1, "860000000000001", "860000000000002")])
    rows = message_jobs.stream_latest_tracker_fixes_job(spark, base).collect()
    assert sorted((r.imei, r.seq, r.pos, r.lat) for r in rows) == [("860000000000001", 2, 1, 2.5), ("860000000000002", 1, 1, 1.5)]


TENANT = (1, "ops@x.example", "p1", None, T0)


def pushed_position(seq, imo, lat=1.25, lon=103.8):
    item = {"vessel_particulars": [{"vessel_imo_no": imo}], "vessel_latitude_degrees": lat, "vessel_longitude_degrees": lon}
    return seq, "ops@x.example", "vessel_current_position", json.dumps({"payload": [item]}), T0 + dt.timedelta(minutes=seq)


def test_latest_pushed_positions(spark, store):
    base = store(tenants=[TENANT], messages=[pushed_position(1, "9000001"), pushed_position(3, "9000001", 1.5), pushed_position(2, "9000002")])
    rows = message_jobs.stream_latest_positions_job(spark, base).collect()
    assert sorted((r.tenant_id, r.imo, r.seq, r.lat) for r in rows) == [(1, 9000001, 3, 1.5), (1, 9000002, 2, 1.25)]


def test_position_landing(spark, store):
    base = store(responses=[position_answer(1, "9000001", 1.0), position_answer(2, "9000001", 2.0), position_answer(3, "9000001", 3.0, status=503)])
    rows = message_jobs.stream_position_landing_job(spark, base).collect()
    assert sorted((r.seq, r.imo, r.speed) for r in rows) == [(1, 9000001, 1.0), (2, 9000001, 2.0)]


def test_zone_entry_alerts(spark, store):
    square = [[103.0, 1.0], [104.0, 1.0], [104.0, 2.0], [103.0, 2.0], [103.0, 1.0]]
    base = store(
        tenants=[TENANT], watch_requests=[(1, "ops@x.example", "9000001", None, T0)], anchorages=[(1, "Square", "Polygon", [square])],
        messages=[pushed_position(1, "9000001", lat=3.0), pushed_position(2, "9000001"), pushed_position(3, "9000001"), pushed_position(4, "9000002")])
    rows = geo_jobs.zone_entry_alerts_job(spark, base).collect()
    assert [(r.tenant_id, r.seq, r.imo, r.zone, r.previous_zone) for r in rows] == [(1, 2, 9000001, "Square", None)]
