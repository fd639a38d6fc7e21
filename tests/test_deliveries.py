"""Delivery notes against the tracks, compared with a plain-Python reading of the same files."""

import csv
import datetime as dt
import io
import re

import pytest

from quayside.operators import documents as docs
from quayside.plans import document_jobs, geo_jobs, vessel_jobs
from tests.conftest import data_root
from tests.test_documents import brute_classify, brute_value, files


def minute(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M") if re.fullmatch(r"[0-9-]{10} [0-9:]{5}", text or "") else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_note_gets_the_boats_of_its_days(spark, folder):
    base = f"{data_root()}/{folder}"
    met, tracked = {}, set()
    for r in geo_jobs.boat_vessel_meetings_job(spark, base).collect():
        met.setdefault((r.imo, r.day), set()).add(r.imei)
    for r in vessel_jobs.read_positions_job(spark, base).select("imo", "fix_time", "lat", "lon").collect():
        if None not in tuple(r) and abs(r.lat) <= 90 and abs(r.lon) <= 180:
            tracked.add((r.imo, r.fix_time.date()))
    expected = []
    for path, content in files(folder):
        header, kind, reason = brute_classify(path, content)
        if reason is not None or kind != "bunker_delivery_note":
            continue
        for n, rec in enumerate(list(csv.reader(io.StringIO(content, newline="")))[1:], start=1):
            cell = dict(zip(header, rec))
            imo = (cell.get("bdn_imo_no") or "").strip(" ")
            imo = int(imo) if re.fullmatch("[0-9]{7}", imo) else None
            times = [minute(cell.get(f"bdn_delivery.bdn_{x}_dt")) for x in ("commenced", "completed")]
            qty = brute_value(cell.get(docs.BUNKER_CELLS[kind][1], ""), True)
            days = [(imo, t.date()) for t in times if t]
            boats = sorted(set().union(*[met.get(d, set()) for d in days]))
            verdict = "alongside" if boats else "apart" if tracked & set(days) else "unknown"
            expected.append((path, n, imo, *times, float(qty) if isinstance(qty, (int, float)) and not isinstance(qty, bool) else None, boats, verdict))
    found = [tuple(r) for r in document_jobs.delivery_evidence_job(spark, base).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert expected
