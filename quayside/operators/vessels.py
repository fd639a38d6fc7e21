"""Vessel-level joins: snapshot, schedule enrichment, the fleet picture and the ETA board.

Every join is an equi-join on ``imo``. The fleet picture and the board are built once per
vessel and then joined to the watchlists: restricting both sides of a full outer join on
imo to one set of ids gives the same rows as restricting its result, so one vessel-level
join serves every watch request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.responses import POSITION_COLUMNS

DECLARATION_FIELDS = ["location", "grid", "purpose_labels", "agent", "reported_arrival"]
SNAPSHOT_COLUMNS = POSITION_COLUMNS + DECLARATION_FIELDS

FLEET_COLUMNS = [
    "imo", "name", "destination_ais", "destination_authority", "eta_ais", "eta_authority",
    "etd_authority", "call_sign", "flag", "speed", "fix_time", "lat", "lon", "heading", "source",
]
BOARD_COLUMNS = [
    "imo", "name", "destination_ais", "eta_ais", "eta_authority", "etd_authority",
    "call_sign", "flag", "speed", "fix_time",
]


def vessel_snapshot(last_positions: DataFrame, latest_declarations: DataFrame) -> DataFrame:
    """Inner join of each vessel's last fix with its latest dated declaration."""
    d = latest_declarations.select("imo", *DECLARATION_FIELDS)
    return last_positions.join(d, "imo", "inner").select(*SNAPSHOT_COLUMNS)


def ais_with_schedule(latest_ais: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every transponder vessel, with one row per matching schedule row (or nulls)."""
    a = latest_ais.alias("a")
    s = schedule.alias("s")
    return a.join(s, F.col("a.imo") == F.col("s.imo"), "left").select(
        F.col("a.imo").alias("imo"),
        F.col("a.name").alias("name"),
        F.col("a.destination_ais").alias("destination_ais"),
        F.col("s.destination_authority").alias("destination_authority"),
        F.col("a.eta_ais").alias("eta_ais"),
        F.col("s.eta_authority").alias("eta_authority"),
        F.col("s.etd_authority").alias("etd_authority"),
        F.col("a.call_sign").alias("call_sign"),
        F.col("a.speed").alias("speed"),
        F.col("a.fix_time").alias("fix_time"),
        F.col("a.lat").alias("lat"),
        F.col("a.lon").alias("lon"),
        F.col("a.heading").alias("heading"),
        F.col("s.arrival_pos").alias("arrival_pos"),
        F.col("s.departure_pos").alias("departure_pos"),
    )


def snapshot_with_schedule(snapshot: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every snapshot vessel, with one row per matching schedule row (or nulls)."""
    v = snapshot.alias("v")
    s = schedule.alias("s")
    return v.join(s, F.col("v.imo") == F.col("s.imo"), "left").select(
        F.col("v.name").alias("name"),
        F.col("v.call_sign").alias("call_sign"),
        F.col("v.imo").alias("imo"),
        F.col("v.mmsi").alias("mmsi"),
        F.col("v.lat").alias("lat"),
        F.col("v.lon").alias("lon"),
        F.col("s.eta_authority").alias("eta_authority"),
        F.col("s.etd_authority").alias("etd_authority"),
        F.col("s.destination_authority").alias("destination_authority"),
        F.col("v.course").alias("course"),
        F.col("v.speed").alias("speed"),
        F.col("v.heading").alias("heading"),
        F.col("v.fix_time").alias("fix_time"),
        F.col("s.arrival_pos").alias("arrival_pos"),
        F.col("s.departure_pos").alias("departure_pos"),
    )


def schedule_with_declarations(schedule: DataFrame, latest_declarations: DataFrame) -> DataFrame:
    """Each schedule row with its vessel's latest declaration (or nulls)."""
    s = schedule.alias("s")
    d = latest_declarations.alias("d")
    return s.join(d, F.col("s.imo") == F.col("d.imo"), "left").select(
        F.col("s.eta_authority").alias("eta_authority"),
        F.col("s.location_from").alias("location_from"),
        F.col("s.destination_authority").alias("destination_authority"),
        F.col("s.name").alias("name"),
        F.col("s.call_sign").alias("call_sign"),
        F.col("s.imo").alias("imo"),
        F.col("s.flag").alias("flag"),
        F.col("s.etd_authority").alias("etd_authority"),
        F.col("d.location").alias("location"),
        F.col("d.grid").alias("grid"),
        F.col("d.purpose_labels").alias("purpose_labels"),
        F.col("d.agent").alias("agent"),
        F.col("d.reported_arrival").alias("reported_arrival"),
        F.col("s.arrival_pos").alias("arrival_pos"),
        F.col("s.departure_pos").alias("departure_pos"),
    )


def fleet_by_vessel(ais_schedule: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Full outer join of transponder rows (A) and the authority snapshot (S) on imo.

    Where S exists and its longitude is set, lon, lat, heading, speed, fix time, name and
    call sign all come from S (``source = 'authority'``); otherwise all seven come from A,
    even when null. The seven move together, never column by column. The flag always comes
    from S; destinations and ETAs always from A.
    """
    a = ais_schedule.alias("a")
    s = snapshot.select("imo", "name", "call_sign", "flag", "speed", "fix_time", "lat", "lon", "heading").alias("s")
    use_s = F.col("s.imo").isNotNull() & F.col("s.lon").isNotNull()

    def pick(c: str, cast: str | None = None):
        av = F.col(f"a.{c}") if cast is None else F.col(f"a.{c}").cast(cast)
        return F.when(use_s, F.col(f"s.{c}")).otherwise(av).alias(c)

    return a.join(s, F.col("a.imo") == F.col("s.imo"), "full").select(
        F.coalesce(F.col("a.imo"), F.col("s.imo")).alias("imo"),
        pick("name"),
        F.col("a.destination_ais").alias("destination_ais"),
        F.col("a.destination_authority").alias("destination_authority"),
        F.col("a.eta_ais").alias("eta_ais"),
        F.col("a.eta_authority").alias("eta_authority"),
        F.col("a.etd_authority").alias("etd_authority"),
        pick("call_sign"),
        F.col("s.flag").alias("flag"),
        pick("speed"),
        pick("fix_time"),
        pick("lat"),
        pick("lon"),
        pick("heading", "double"),
        F.when(use_s, F.lit("authority")).otherwise(F.lit("ais")).alias("source"),
    )


def board_by_vessel(latest_ais: DataFrame, schedule: DataFrame) -> DataFrame:
    """Full outer join of the last transponder report (UTC times) and the schedule on imo.

    Name, call sign, destination, ship ETA, speed and fix time come from the transponder;
    authority ETA, ETD and flag from the schedule. Times are left unshifted.
    """
    a = latest_ais.alias("a")
    s = schedule.alias("s")
    return a.join(s, F.col("a.imo") == F.col("s.imo"), "full").select(
        F.coalesce(F.col("a.imo"), F.col("s.imo")).alias("imo"),
        F.col("a.name").alias("name"),
        F.col("a.destination_ais").alias("destination_ais"),
        F.col("a.eta_utc").alias("eta_ais"),
        F.col("s.eta_authority").alias("eta_authority"),
        F.col("s.etd_authority").alias("etd_authority"),
        F.col("a.call_sign").alias("call_sign"),
        F.col("s.flag").alias("flag"),
        F.col("a.speed").alias("speed"),
        F.col("a.fix_time_utc").alias("fix_time"),
    )


def per_request(watchlist: DataFrame, by_vessel: DataFrame) -> DataFrame:
    """Rows of every watched vessel tagged with each request that watches it.

    ``watchlist`` holds distinct ``(request_id, imo)``. A vessel watched by many requests
    repeats once per request; AQE splits a hot imo across tasks.
    """
    return watchlist.join(by_vessel, "imo", "inner").select("request_id", *by_vessel.columns)
