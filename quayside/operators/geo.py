"""Map work: zone placement, anchorage roster, tracker colours, map layers and features.

Zone placement is an equi-join on grid cells: each zone is listed under every cell its
bounding box touches, each point looks up its own cell, and the exact half-open ray
crossing test runs only against that cell's candidates. No step pairs every point with
every zone, so the work grows with the points, not with points x zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.geometry import cell_of, ring_contains
from quayside.operators.ordinal import number_rows
from quayside.operators.spread import join_spread

# Default grid cell edge in degrees (about 2.2 km at the equator).
CELL_DEGREES = 0.02

# Map colours handed to tracker units by order of first appearance, repeating after 19.
PALETTE = [
    "red", "blue", "green", "purple", "orange", "darkred", "lightred", "beige", "darkblue",
    "darkgreen", "cadetblue", "darkpurple", "white", "pink", "lightblue", "lightgreen",
    "gray", "black", "lightgray",
]
VESSEL_COLOUR = "green"


def zone_cells(zones: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Per grid cell, the zones whose bounding box touches it, sorted by feature id."""
    xs = F.transform(F.col("ring"), lambda p: p[0])
    ys = F.transform(F.col("ring"), lambda p: p[1])
    boxed = zones.where(F.size("ring") >= 4).select(
        "feature_id", "zone", "ring",
        F.sequence(cell_of(F.array_min(xs), cell), cell_of(F.array_max(xs), cell)).alias("_cxs"),
        F.sequence(cell_of(F.array_min(ys), cell), cell_of(F.array_max(ys), cell)).alias("_cys"),
    )
    cells = boxed.select(
        "feature_id", "zone", "ring", F.explode("_cxs").alias("cx"), "_cys"
    ).select("feature_id", "zone", "ring", "cx", F.explode("_cys").alias("cy"))
    return cells.groupBy("cx", "cy").agg(
        F.sort_array(F.collect_list(F.struct("feature_id", "zone", "ring"))).alias("candidates")
    )


def place_in_zones(points: DataFrame, zones: DataFrame, lon: str = "lon", lat: str = "lat",
                   cell: float = CELL_DEGREES) -> DataFrame:
    """``points`` with ``zone_id`` and ``zone``: the lowest feature id whose ring holds it.

    Points with a null coordinate, or in no zone, get nulls. The cell table is bounded by
    the zones' area, not by the points. A busy cell's points are joined in several tasks.
    """
    x, y = F.col(lon), F.col(lat)
    keyed = points.withColumn("cx", cell_of(x, cell)).withColumn("cy", cell_of(y, cell))
    joined = join_spread(keyed, zone_cells(zones, cell), ["cx", "cy"], "left", by=points.columns)
    inside = F.filter(F.coalesce(F.col("candidates"), F.array()), lambda z: ring_contains(z["ring"], x, y))
    hit = F.try_element_at(inside, F.lit(1))
    return joined.withColumn("zone_id", hit["feature_id"]).withColumn("zone", hit["zone"]).drop(
        "cx", "cy", "candidates"
    )


def zone_overlay(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone of every authority fix with both coordinates."""
    pts = positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("seq", "imo", "lat", "lon")
    return place_in_zones(pts, zones).select("seq", "imo", "lat", "lon", "zone")


def anchorage_roster(last_positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone, how many vessels lie there by their last fix, and which (ascending ids)."""
    pts = last_positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("imo", "lat", "lon")
    placed = place_in_zones(pts, zones).where(F.col("zone_id").isNotNull())
    counts = placed.groupBy(F.col("zone_id").alias("feature_id")).agg(
        F.count(F.lit(1)).alias("vessels"), F.sort_array(F.collect_list("imo")).alias("imos")
    )
    return zones.select("feature_id", "zone").join(counts, "feature_id", "left").select(
        "feature_id", "zone",
        F.coalesce(F.col("vessels"), F.lit(0)).cast("bigint").alias("vessels"),
        F.coalesce(F.col("imos"), F.array().cast("array<bigint>")).alias("imos"),
    )


def assign_palette(fixes: DataFrame) -> DataFrame:
    """Tracker units numbered from 0 by first appearance (lowest seq, pos), with a colour.

    First appearances are a map-side combined aggregate; the numbering is distributed
    (``number_rows``), so neither step gathers the units in one task.
    """
    units = fixes.where(F.col("imei").isNotNull() & (F.col("imei") != F.lit("")))
    first = units.groupBy("imei").agg(F.min(F.struct("seq", "pos")).alias("_first"))
    palette = F.array(*[F.lit(c) for c in PALETTE])
    numbered = number_rows(first, [F.col("_first"), F.col("imei")])
    return numbered.select(
        "imei", "ordinal", F.element_at(palette, (F.col("ordinal") % len(PALETTE) + 1).cast("int")).alias("colour")
    )


LAYER_COLUMNS = ["kind", "id", "name", "lat", "lon", "angle", "fix_time", "colour"]


def union_fleet_layers(latest_trackers: DataFrame, palette: DataFrame, last_positions: DataFrame) -> DataFrame:
    """Tracker units and vessels in one point set; either side may be empty."""
    trackers = latest_trackers.join(palette.select("imei", "colour"), "imei", "left").select(
        F.lit("tracker").alias("kind"), F.col("imei").alias("id"), F.col("device_name").alias("name"),
        "lat", "lon", F.col("direction").alias("angle"), "fix_time", "colour",
    )
    vessels = last_positions.select(
        F.lit("vessel").alias("kind"), F.col("imo").cast("string").alias("id"), "name",
        "lat", "lon", F.col("heading").alias("angle"), "fix_time", F.lit(VESSEL_COLOUR).alias("colour"),
    )
    return trackers.unionByName(vessels).select(*LAYER_COLUMNS)


def _pairs(df: DataFrame, columns: list[str]) -> Column:
    """``key: value`` lines in column order; null values show as empty."""
    parts = [F.concat(F.lit(f"{c}: "), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns]
    return F.concat_ws("\n", *parts)


def label_rows(last_positions: DataFrame, latest_trackers: DataFrame) -> DataFrame:
    """Readable text for each map point: vessels titled ``name (call sign)``, with those two
    fields left out of the list; tracker units titled by their device name."""
    v_cols = [c for c in last_positions.columns if c not in ("name", "call_sign")]
    vessels = last_positions.select(
        F.lit("vessel").alias("kind"), F.col("imo").cast("string").alias("id"),
        F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(" ("), F.coalesce(F.col("call_sign"), F.lit("")), F.lit(")"))
        .alias("title"),
        _pairs(last_positions, v_cols).alias("label"),
    )
    t_cols = [c for c in latest_trackers.columns if c != "device_name"]
    trackers = latest_trackers.select(
        F.lit("tracker").alias("kind"), F.col("imei").alias("id"), F.col("device_name").alias("title"),
        _pairs(latest_trackers, t_cols).alias("label"),
    )
    return vessels.unionByName(trackers)


def map_features(layers: DataFrame, zones: DataFrame) -> DataFrame:
    """One GeoJSON point feature per located map point; null properties are omitted."""
    pts = layers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    placed = place_in_zones(pts, zones)
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
            F.struct(
                "kind", "id", "name", "colour", F.col("angle").alias("rotation"), "zone"
            ).alias("properties"),
        )
    )
    return placed.select("kind", "id", feature.alias("feature_json"))
