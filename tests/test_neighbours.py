"""Rows compared with the one before, and what is built on it, on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators import port_calls
from quayside.operators.neighbours import with_previous
from quayside.operators.tracks import position_jumps

MIDNIGHT = dt.datetime(2025, 7, 1)


def test_previous_rows_equal_a_sorted_walk_whatever_the_spans(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aaab"), n) for n in rng.sample(range(400), 150)] + [(None, 5), (None, 300), ("c", 7)]
    expected, last = set(), {}
    for key, n in sorted(rows, key=lambda r: r[1]):
        expected.add((key, n, last.get(key)))
        last[key] = n
    table = spark.createDataFrame(rows, "key string, n int")
    for width in (1, 10, 1000):
        found = with_previous(table, ["key"], [F.col("n")], F.floor(F.col("n") / width), F.struct("n"))
        assert {(r.key, r.n, r.previous and r.previous.n) for r in found.collect()} == expected


def test_a_jump_over_midnight_is_found_and_a_repeated_answer_adds_none(spark):
    def at(minutes, lon, seq, feed="ais"):
        return "vessel", "9000001", feed, seq, 0, MIDNIGHT + dt.timedelta(minutes=minutes), 0.0, lon

    rows = [at(-10, 0.0, 1), at(-5, 0.01, 9), at(5, 1.0, 3, "authority_position"), at(5, 0.5, 2), at(5, 1.0, 3, "authority_position"), at(65, 1.5, 4)]
    fixes = spark.createDataFrame(rows, "kind string, id string, feed string, seq bigint, pos int, fix_time timestamp_ntz, lat double, lon double")
    (jump,) = position_jumps(fixes).collect()
    assert (jump.from_seq, jump.to_seq, jump.from_feed, jump.to_feed) == (9, 3, "ais", "authority_position")
    assert abs(jump.distance_km - 110.08) < 0.01 and abs(jump.speed_knots - 356.6) < 0.1


def test_a_stay_ends_with_the_next_departure_unless_the_vessel_arrives_again(spark):
    def move(kind, hours, seq, tenant=1, status="COMPLETED", to="B"):
        time = MIDNIGHT + dt.timedelta(hours=hours)
        return tenant, seq, 7, kind, status, time if kind == "DEPARTURE" else None, time if kind == "ARRIVAL" else None, "A", to

    rows = [move("ARRIVAL", -30, 9), move("DEPARTURE", -30, 8), move("DEPARTURE", 6, 1, to="C"), move("DEPARTURE", 6, 2, to="D"),
            move("ARRIVAL", 6, 3), move("ARRIVAL", 9, 4), move("DEPARTURE", 7, 5, status="PLANNED"), move("DEPARTURE", 8, 6, tenant=2),
            move("DEPARTURE", 2000, 7), move("DEPARTURE", 2001, 10)]
    columns = ("tenant_id bigint, seq bigint, imo bigint, movement_type string, status string, start_time timestamp_ntz,"
               " end_time timestamp_ntz, location_from string, location_to string")
    found = port_calls.port_stays(spark.createDataFrame(rows, columns)).collect()
    assert {((r.arrived - MIDNIGHT).total_seconds() / 3600, r.went_to, r.hours) for r in found} == {(-30, "D", 36), (6, None, None), (9, "B", 1991)}
