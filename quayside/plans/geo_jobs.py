"""Map jobs: zones, zone placement, anchorage roster, tracker colours, layers, features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.rules import PORT_OFFSET_HOURS, shift_hours
from quayside.operators import geo, latest, request_maps, tracks, watchlist, zone_alerts
from quayside.plans.vessel_jobs import fleet_pictures_by_request_job
from quayside.session import new_work_dir
from quayside.sources import responses as rs
from quayside.sources.zones import read_zones
from quayside.streaming import jobs as sj
from quayside.streaming.zone_alerts import read_zone_alerts, start_zone_alerts
from quayside.tables import Tables


def read_zones_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_zones(Tables(spark, base_dir).anchorages)


def zone_overlay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return geo.zone_overlay(rs.read_positions(t.responses), read_zones(t.anchorages))


def anchorage_roster_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    last = latest.keep_last_positions(rs.read_positions(t.responses))
    return geo.anchorage_roster(last, read_zones(t.anchorages))


def assign_palette_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.assign_palette(rs.read_tracker_fixes(Tables(spark, base_dir).responses))


def _layers(t: Tables) -> DataFrame:
    fixes = rs.read_tracker_fixes(t.responses)
    return geo.union_fleet_layers(
        latest.latest_tracker_fix(fixes), geo.assign_palette(fixes),
        latest.keep_last_positions(rs.read_positions(t.responses)),
    )


def union_fleet_layers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layers(Tables(spark, base_dir))


def request_maps_report(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The map points of every watch request, and the typed ids that have no point."""
    t = Tables(spark, base_dir)
    trackers = latest.latest_tracker_fix(rs.read_tracker_fixes(t.responses))
    maps = request_maps.request_maps(fleet_pictures_by_request_job(spark, base_dir), trackers, t.watch_requests)
    return maps, request_maps.ids_without_point(maps, watchlist.parse_watchlist(t.watch_requests), t.watch_requests)


def request_maps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_maps_report(spark, base_dir)[0]


def label_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return geo.label_rows(
        latest.keep_last_positions(rs.read_positions(t.responses)),
        latest.latest_tracker_fix(rs.read_tracker_fixes(t.responses)),
    )


def fleet_map_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """GeoJSON features of every located map point, also written one per line as text."""
    t = Tables(spark, base_dir)
    features = geo.map_features(_layers(t), read_zones(t.anchorages))
    work = new_work_dir(spark, "map-features")
    features.select("feature_json").write.text(f"{work}/features")
    written = spark.read.text(f"{work}/features").withColumnRenamed("value", "feature_json")
    return written.select(
        F.get_json_object("feature_json", "$.properties.kind").alias("kind"),
        F.get_json_object("feature_json", "$.properties.id").alias("id"),
        "feature_json",
    )


def zone_dwell_times_job(spark: SparkSession, base_dir: str, bucket_minutes: int = 1440) -> DataFrame:
    """Visits of vessels to anchorage zones, from all authority fixes placed in zones."""
    from quayside.operators.dwell import zone_visits

    t = Tables(spark, base_dir)
    fixes = rs.read_positions(t.responses).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    placed = geo.place_in_zones(fixes.select("seq", "imo", "fix_time", "lat", "lon"), read_zones(t.anchorages))
    return zone_visits(placed, bucket_minutes)


def daily_tracks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's path of every vessel and tracker unit, with the distance covered."""
    resp = Tables(spark, base_dir).responses
    return tracks.daily_tracks(tracks.track_fixes(rs.read_positions(resp), rs.read_tracker_fixes(resp)))


def position_jumps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jumps between neighbouring fixes that no vessel or boat could make: wrong or faked positions."""
    resp = Tables(spark, base_dir).responses
    ais = rs.read_ais(resp).withColumn("fix_time", shift_hours(F.col("fix_time_utc"), PORT_OFFSET_HOURS))
    authority = tracks.vessel_fixes(rs.read_positions(resp).withColumn("pos", F.lit(0)))
    fixes = [(rs.AUTHORITY_POSITION, authority), (rs.AIS, tracks.vessel_fixes(ais)), (rs.TRACKER, tracks.unit_fixes(rs.read_tracker_fixes(resp)))]
    merged = reduce(DataFrame.unionByName, [rows.withColumn("feed", F.lit(feed)) for feed, rows in fixes])
    return tracks.position_jumps(tracks.on_the_map(merged))


def boat_vessel_meetings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tracked boats were alongside which vessels, by day."""
    resp = Tables(spark, base_dir).responses
    return tracks.boat_vessel_meetings(rs.read_tracker_fixes(resp), rs.read_positions(resp))


def zone_entry_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts to tenants whose watched vessels entered an anchorage, from the stream of pushed positions."""
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "zone-alerts")
    watched = zone_alerts.watched_by_tenant(t.watch_requests, t.tenants)
    stream = sj.table_stream(spark, base_dir, "messages")
    start_zone_alerts(stream, t.tenants, watched, read_zones(t.anchorages), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_zone_alerts(spark, f"{work}/out")
