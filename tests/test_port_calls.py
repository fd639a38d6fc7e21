"""Forecast scores and the event timeline against plain Python, on made-up rows."""

import datetime as dt
import random

from quayside.operators import port_calls

ARRIVED = dt.datetime(2025, 6, 10, 12)
MOVEMENTS = ("tenant_id bigint, seq bigint, imo bigint, movement_type string, status string, start_time timestamp_ntz, end_time timestamp_ntz,"
             " location_from string, location_to string")
UTC = dt.timezone.utc


def forecast_rows(rng, n):
    """Made-up forecasts; sequence numbers disagree with landing times."""
    rows = []
    for seq in rng.sample(range(10 * n), n):
        landed = ARRIVED - dt.timedelta(hours=8, seconds=rng.randint(-3600 * 12, 3600 * 112))  # in UTC
        eta = None if rng.random() < 0.1 else ARRIVED + dt.timedelta(minutes=rng.randint(-500, 500))
        rows.append((rng.choice([1, 2]), seq, rng.randint(0, 2), landed.replace(tzinfo=UTC), eta))
    return rows


def test_the_last_forecast_in_the_hours_before_an_arrival_counts(spark):
    rng = random.Random(8)
    arrivals = [(t, i, imo, "ARRIVAL", "COMPLETED", None, ARRIVED + dt.timedelta(minutes=37 * i), "A", "B")
                for i, (t, imo) in enumerate([(1, 1), (1, 2), (2, 1), (2, 3), (2, 3)])]
    other = [(1, 90, 1, "DEPARTURE", "COMPLETED", None, ARRIVED, "", ""), (1, 91, 1, "ARRIVAL", "CANCELLED", None, ARRIVED, "", ""),
             (None, 92, 1, "ARRIVAL", "COMPLETED", None, ARRIVED, "", ""), (1, 93, 1, "ARRIVAL", "COMPLETED", ARRIVED, None, "", "")]
    hours = dt.timedelta(hours=99)
    edges = [(2, 5000, 0, (ARRIVED + dt.timedelta(minutes=37) - dt.timedelta(hours=8)).replace(tzinfo=UTC), ARRIVED),  # lands on arrival: too late
             (1, 5001, 0, (ARRIVED - hours - dt.timedelta(hours=8)).replace(tzinfo=UTC), ARRIVED)]  # exactly 99 hours before
    sources = [forecast_rows(rng, 300) + edges, forecast_rows(rng, 40)]
    frames = [spark.createDataFrame(rows, f"imo bigint, seq bigint, pos int, received_at timestamp, {eta} timestamp_ntz")
              for rows, eta in zip(sources, ("eta_authority", "eta_ais"))]
    found = port_calls.eta_accuracy(spark.createDataFrame([*arrivals, arrivals[0], *other], MOVEMENTS), *frames)
    expected = set()
    for tenant, _, imo, *_, arrived, _, _ in arrivals:
        row = [tenant, imo, arrived]
        for rows in sources:
            local = [(seq, pos, eta) for i, seq, pos, landed, eta in rows
                     if i == imo and eta and arrived - hours <= landed.replace(tzinfo=None) + dt.timedelta(hours=8) < arrived]
            eta = max(local)[2] if local else None
            row += [eta, (eta - arrived).total_seconds() / 60 if eta else None]
        expected.add(tuple(row))
    assert {tuple(r) for r in found.collect()} == expected
    assert {r[3] is None for r in expected} == {True, False}


def test_events_merge_by_place_and_keep_the_last_status(spark):
    moves = [(1, 5, 7, "ARRIVAL", "PLANNED", ARRIVED, None, None, "B"), (1, 9, 7, "ARRIVAL", None, ARRIVED, None, None, "B"),
             (1, 6, 7, "ARRIVAL", "CANCELLED", ARRIVED, ARRIVED, "A", "B"), (2, 6, 7, "ARRIVAL", "PLANNED", ARRIVED, None, None, "B"),
             (2, 7, None, "ARRIVAL", "PLANNED", ARRIVED, None, None, "B")]
    due = spark.createDataFrame([(1, 3, 7, ARRIVED, "A", "B")] * 2, "tenant_id bigint, seq bigint, imo bigint, due_time timestamp_ntz, location_from string, location_to string")
    times = ", ".join(f"{t}_time timestamp_ntz" for t in port_calls.PILOTAGE_TIMES)
    pilots = spark.createDataFrame([(1, 4, 7, "X", "Y", ARRIVED, None, None, None, ARRIVED)],
                                   f"tenant_id bigint, seq bigint, imo bigint, loc_from_code string, loc_to_code string, {times}")
    found = port_calls.port_call_timeline(due, spark.createDataFrame(moves, MOVEMENTS), pilots)
    assert {tuple(r) for r in found.collect()} == {
        (1, 7, "due", ARRIVED, "A", "B", None, 2, 3),
        (1, 7, "movement_start", ARRIVED, None, "B", None, 2, 9),
        (1, 7, "movement_start", ARRIVED, "A", "B", "CANCELLED", 1, 6),
        (1, 7, "movement_end", ARRIVED, "A", "B", "CANCELLED", 1, 6),
        (2, 7, "movement_start", ARRIVED, None, "B", "PLANNED", 1, 6),
        (1, 7, "pilotage_cst", ARRIVED, "X", "Y", None, 1, 4),
        (1, 7, "pilotage_end", ARRIVED, "X", "Y", None, 1, 4),
    }
