"""Tracks of vessels and tracker units: daily paths, impossible jumps, and boats alongside vessels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.geometry import cell_of, earth_xyz, great_circle_m
from quayside.functions.rules import wall_seconds
from quayside.operators.neighbours import with_previous

VESSEL = "vessel"
TRACKER_UNIT = "tracker"
KM_PER_NAUTICAL_MILE = 1.852


def on_the_map(fixes: DataFrame) -> DataFrame:
    """Fixes with a time and a possible place."""
    return fixes.where(F.col("fix_time").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def vessel_fixes(positions: DataFrame) -> DataFrame:
    """Fixes of vessels as points of a track, whose id is the IMO number as text."""
    return positions.where(F.col("imo").isNotNull()).select(
        F.lit(VESSEL).alias("kind"), F.col("imo").cast("string").alias("id"), "seq", "pos", "fix_time", "lat", "lon")


def unit_fixes(tracker_fixes: DataFrame) -> DataFrame:
    """Fixes of tracker units as points of a track, whose id is the IMEI."""
    return tracker_fixes.where(F.col("imei") != F.lit("")).select(
        F.lit(TRACKER_UNIT).alias("kind"), F.col("imei").alias("id"), "seq", "pos", "fix_time", "lat", "lon")


def track_fixes(positions: DataFrame, tracker_fixes: DataFrame) -> DataFrame:
    """Usable fixes of vessels, from the authority's answers, and of tracker units."""
    return on_the_map(vessel_fixes(positions.withColumn("pos", F.lit(0))).unionByName(unit_fixes(tracker_fixes)))


def daily_tracks(fixes: DataFrame) -> DataFrame:
    """The path of every vessel and unit for each day, in order of fix time.

    Of fixes with one time the last to land is used. That leaves one fix a second at most, so
    a day's path is bounded however many answers repeat it, and a busy vessel's history is
    spread by day.
    """
    at_time = fixes.groupBy("kind", "id", "fix_time").agg(F.max(F.struct("seq", "pos", "lon", "lat")).alias("last"))
    days = at_time.groupBy("kind", "id", F.to_date("fix_time").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("fix_time", "last.lon", "last.lat"))).alias("path"))
    path, n = F.col("path"), F.size("path")
    legs = F.zip_with(F.slice(path, 1, n - 1), F.slice(path, 2, n), lambda a, b: great_circle_m(a["lat"], a["lon"], b["lat"], b["lon"]))
    return days.select(
        "kind", "id", "day",
        path[0]["fix_time"].alias("start_time"),
        F.element_at(path, -1)["fix_time"].alias("end_time"),
        n.cast("bigint").alias("fixes"),
        (F.aggregate(legs, F.lit(0.0), lambda total, leg: total + leg) / 1000).alias("distance_km"),
        F.transform(path, lambda p: F.array(p["lon"], p["lat"])).alias("track"),
    )


def position_jumps(fixes: DataFrame, knots: float = 50.0) -> DataFrame:
    """Neighbouring fixes of one track that nothing afloat could have made in the time between.

    ``fixes`` are those of :func:`track_fixes` with their ``feed``; a vessel's feeds make one
    track. Of fixes with one time the last to land is used, so each pair takes some time. A
    long track is compared day by day, also across midnight.
    """
    at_time = fixes.groupBy("kind", "id", "fix_time").agg(F.max(F.struct("seq", "pos", "feed", "lat", "lon")).alias("at"))
    fix = F.struct("fix_time", "at.feed", "at.seq", "at.lat", "at.lon")
    pairs = with_previous(at_time, ["kind", "id"], [F.col("fix_time")], F.to_date("fix_time"), fix).where(F.col("previous").isNotNull())
    a, b = F.col("previous"), F.col("at")
    hours = (wall_seconds(F.col("fix_time")) - wall_seconds(a["fix_time"])) / F.lit(3600.0)
    moved = pairs.select(
        "kind", "id", a["fix_time"].alias("from_time"), F.col("fix_time").alias("to_time"), a["feed"].alias("from_feed"), b["feed"].alias("to_feed"),
        a["seq"].alias("from_seq"), b["seq"].alias("to_seq"), (great_circle_m(a["lat"], a["lon"], b["lat"], b["lon"]) / 1000).alias("distance_km"),
        hours.alias("hours"))
    speed = F.col("distance_km") / F.lit(KM_PER_NAUTICAL_MILE) / F.col("hours")
    return moved.withColumn("speed_knots", speed).where(F.col("speed_knots") > knots).drop("hours")


def boat_vessel_meetings(tracker_fixes: DataFrame, positions: DataFrame, metres: float = 1852.0, minutes: int = 30) -> DataFrame:
    """Which tracked boats were within ``metres`` and ``minutes`` of which vessels, by day.

    Space and time are cut into cells, four times as wide as the limits. A vessel's fix lies
    in one cell; a boat's fix is put into every cell that its limits reach, five on average.
    Fixes that share a cell are joined, and the exact distance decides. Repeated answers are
    removed first, so a cell holds one fix a second of each vessel and boat at most, and no
    vessel's or boat's history comes together in one task.
    """
    side, span = 4.0 * metres, 4.0 * 60 * minutes

    def places(fixes: DataFrame, id_: str) -> DataFrame:
        return on_the_map(fixes).select(id_, "fix_time", "lat", "lon").distinct().withColumn("at", wall_seconds(F.col("fix_time")))

    def reached(middle: Column, limit: float, size: float) -> Column:
        return F.sequence(cell_of(middle - limit, size), cell_of(middle + limit, size))

    vessels = places(positions.where(F.col("imo").isNotNull()), "imo")
    x, y, z = earth_xyz(F.col("lat"), F.col("lon"))
    vessels = vessels.select(
        "imo", F.col("lat").alias("vessel_lat"), F.col("lon").alias("vessel_lon"), F.col("at").alias("vessel_at"),
        cell_of(x, side).alias("cx"), cell_of(y, side).alias("cy"), cell_of(z, side).alias("cz"), cell_of(F.col("at"), span).alias("ct"))
    boats = places(tracker_fixes.where(F.col("imei") != F.lit("")), "imei")
    for name, middle, limit, size in (("cx", x, metres, side), ("cy", y, metres, side), ("cz", z, metres, side), ("ct", F.col("at"), 60.0 * minutes, span)):
        boats = boats.withColumn(name, F.explode(reached(middle, limit, size)))

    distance = great_circle_m(F.col("lat"), F.col("lon"), F.col("vessel_lat"), F.col("vessel_lon"))
    near = boats.join(vessels, ["cx", "cy", "cz", "ct"]).where(F.abs(F.col("at") - F.col("vessel_at")) <= 60 * minutes)
    met = near.select("imei", "imo", "fix_time", distance.alias("distance")).where(F.col("distance") <= metres)
    by_fix = met.groupBy("imei", "imo", "fix_time").agg(F.min("distance").alias("distance"))
    return by_fix.groupBy("imei", "imo", F.to_date("fix_time").alias("day")).agg(
        F.min("fix_time").alias("first_time"), F.max("fix_time").alias("last_time"), F.count("*").alias("fixes"),
        F.min("distance").alias("min_distance_m"))
