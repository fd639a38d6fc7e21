"""Daily tracks and meetings of boats and vessels against plain Python, on made-up fixes."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from quayside.operators import tracks

UNITS = "seq bigint, pos int, imei string, fix_time timestamp_ntz, lat double, lon double"
VESSELS = "seq bigint, imo bigint, fix_time timestamp_ntz, lat double, lon double"
MIDNIGHT = dt.datetime(2025, 6, 2)


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def made_up_fixes(rng, ids, lat, lon, spread, n):
    return [(rng.choice(ids), MIDNIGHT + dt.timedelta(minutes=rng.randint(-200, 200), seconds=rng.choice([0, 1])),
             lat + rng.uniform(-spread, spread), (lon + rng.uniform(-spread, spread) + 180) % 360 - 180) for _ in range(n)]


# The port, the date line, and a place near the pole, where degrees of longitude are short.
@pytest.mark.parametrize("lat, lon, spread", [(1.25, 103.8, 0.06), (-5.0, 180.0, 0.06), (89.97, 20.0, 0.03)])
def test_meetings_equal_a_test_of_all_pairs(spark, lat, lon, spread):
    rng = random.Random(11)
    boats = made_up_fixes(rng, ["b1", "b2", "b3"], lat, lon, spread, 150)
    vessels = made_up_fixes(rng, [9000001, 9000002], lat, lon, spread, 150)
    exact = (boats[0][1] + dt.timedelta(minutes=30), *boats[0][2:])  # just within the time, and at the same place
    vessels += [(9000003, *exact), (9000004, exact[0] + dt.timedelta(seconds=1), *exact[1:])]
    expected = defaultdict(list)
    for imei, at, *boat in boats:
        for imo, then, *vessel in vessels:
            if abs(at - then) <= dt.timedelta(minutes=30) and metres(boat, vessel) <= 1852:
                expected[imei, imo, at.date()].append((at, metres(boat, vessel)))
    odd = [("", *boats[0][1:]), (None, *boats[0][1:]), ("b9", None, lat, lon), ("b9", MIDNIGHT, 91.0, lon), ("b9", MIDNIGHT, None, lon)]
    units = spark.createDataFrame([(i, 0, *f) for i, f in enumerate([*boats, *boats[:20], *odd])], UNITS)
    found = tracks.boat_vessel_meetings(units, spark.createDataFrame([(i, *f) for i, f in enumerate([*vessels, *vessels[:9]])], VESSELS))
    rows = {(r.imei, r.imo, r.day): r for r in found.collect()}
    assert len(rows) > 3 and set(rows) == set(expected)
    assert any(r.first_time < MIDNIGHT for r in rows.values()) and any(r.last_time >= MIDNIGHT for r in rows.values())
    for key, met in expected.items():
        times = {t for t, _ in met}
        assert (rows[key].first_time, rows[key].last_time, rows[key].fixes) == (min(times), max(times), len(times))
        assert math.isclose(rows[key].min_distance_m, min(d for _, d in met), abs_tol=1e-3)


def test_a_track_follows_fix_times_and_uses_the_last_answer(spark):
    at = [MIDNIGHT + dt.timedelta(hours=h) for h in (-1, 1, 2, 3)]
    fixes = [(5, 1, at[2], 1.2, 103.8), (6, 1, at[1], 1.1, 103.7), (7, 1, at[1], 1.0, 103.7), (8, 1, at[3], 1.2, 103.8), (9, 1, at[0], 1.3, 103.9), (9, 2, None, 1.0, 1.0)]
    empty = spark.createDataFrame([], UNITS)
    for copies in (1, 3):  # answers landed again change nothing
        rows = tracks.daily_tracks(tracks.track_fixes(spark.createDataFrame(fixes * copies, VESSELS), empty)).collect()
        before, day = sorted(rows, key=lambda r: r.day)
        assert (before.fixes, before.distance_km, before.track) == (1, 0.0, [[103.9, 1.3]])
        assert (day.kind, day.id, day.fixes, day.start_time, day.end_time) == ("vessel", "1", 3, at[1], at[3])
        assert day.track == [[103.7, 1.0], [103.8, 1.2], [103.8, 1.2]]
        assert math.isclose(day.distance_km, metres((1.0, 103.7), (1.2, 103.8)) / 1000, rel_tol=1e-9)
