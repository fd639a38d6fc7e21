"""One map per watch request: its vessels and the tracker units typed into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.geo import PALETTE, VESSEL_COLOUR

MAP_COLUMNS = [
    "request_id", "kind", "id", "name", "lat", "lon", "angle", "fix_time", "colour", "eta_ais", "eta_authority", "etd_authority",
]


def typed_trackers(watch_requests: DataFrame) -> DataFrame:
    """Distinct tracker ids of each request, with the place where each was first typed."""
    tokens = watch_requests.select("request_id", "requested_at", F.posexplode(F.split("imei_list", ",", -1)).alias("at", "raw"))
    named = tokens.withColumn("imei", F.trim("raw")).where(F.col("imei") != "")
    return named.groupBy("request_id", "imei").agg(F.min(F.struct("requested_at", "at")).alias("typed"))


def request_maps(fleet_pictures: DataFrame, latest_trackers: DataFrame, watch_requests: DataFrame) -> DataFrame:
    """The located vessels and tracker units of every request; either kind may be missing.

    A request's trackers take the palette's colours in turn, in the order in which they were
    typed. That numbering is local to one request, so no task sees more than one typed list.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    vessels = fleet_pictures.where(located).select(
        "request_id", F.lit("vessel").alias("kind"), F.col("imo").cast("string").alias("id"), "name", "lat", "lon",
        F.col("heading").alias("angle"), "fix_time", F.lit(VESSEL_COLOUR).alias("colour"), "eta_ais", "eta_authority", "etd_authority")
    turn = F.row_number().over(Window.partitionBy("request_id").orderBy("typed", "imei")) - 1
    palette = F.array(*[F.lit(c) for c in PALETTE])
    trackers = typed_trackers(watch_requests).join(latest_trackers.where(located), "imei").select(
        "request_id", F.lit("tracker").alias("kind"), F.col("imei").alias("id"), F.col("device_name").alias("name"), "lat", "lon",
        F.col("direction").alias("angle"), "fix_time", F.get(palette, turn % len(PALETTE)).alias("colour"))
    return vessels.unionByName(trackers, allowMissingColumns=True).select(*MAP_COLUMNS)


def ids_without_point(maps: DataFrame, parsed: DataFrame, watch_requests: DataFrame) -> DataFrame:
    """Typed ids (request_id, kind, id) that a request's map does not show. ``parsed`` has the
    requests' vessel tokens; one that is no valid id is reported as typed."""
    vessels = parsed.select("request_id", F.lit("vessel").alias("kind"), F.coalesce(F.col("imo").cast("string"), "token").alias("id"))
    trackers = typed_trackers(watch_requests).select("request_id", F.lit("tracker").alias("kind"), F.col("imei").alias("id"))
    return vessels.unionByName(trackers).distinct().join(maps, ["request_id", "kind", "id"], "left_anti")
