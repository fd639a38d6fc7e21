"""Zone visits against a plain-Python walk over each vessel's fixes."""

import datetime as dt
import random

import pytest

from quayside.operators.dwell import zone_visits
from quayside.plans import geo_jobs
from tests.conftest import data_root


def brute_visits(rows):
    by_vessel = {}
    for imo, seq, t, zone in rows:
        if imo is not None and t is not None:
            by_vessel.setdefault(imo, []).append((t, seq, zone))
    out = []
    for imo, fixes in by_vessel.items():
        fixes.sort()
        run = None
        for t, _, zone in fixes:
            if run is not None and run[0] == zone:
                run[2], run[3] = t, run[3] + 1
            else:
                if run is not None and run[0] is not None:
                    out.append((imo, *run))
                run = [zone, t, t, 1]
        if run is not None and run[0] is not None:
            out.append((imo, *run))
    return sorted(out)


@pytest.mark.parametrize("bucket_minutes", [30, 1440])
def test_visits_match_a_walk_over_made_up_fixes(spark, bucket_minutes):
    # Made-up fixes: two vessels hopping between three zones and open water over four days.
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 6, 1)
    rows, seq = [], 0
    for imo in (9000001, 9000002):
        t = t0
        for _ in range(400):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 17, 90, 400]))
            seq += 1
            rows.append((imo, seq, t, rnd.choice(["A", "A", "A", "B", None, "C"])))
    df = spark.createDataFrame(rows, "imo bigint, seq bigint, fix_time timestamp_ntz, zone string")
    got = sorted((r.imo, r.zone, r.entered, r.left, r.fixes) for r in zone_visits(df, bucket_minutes).collect())
    assert got == brute_visits(rows)


def test_zone_dwell_times_on_the_tables(spark):
    visits = geo_jobs.zone_dwell_times_job(spark, f"{data_root()}/odd").collect()
    assert visits and all(v.dwell_minutes >= 0 and v.fixes >= 1 for v in visits)
