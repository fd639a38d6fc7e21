"""Zone visits: how long each vessel stays in each anchorage zone.

A visit is a maximal run of a vessel's consecutive fixes (in fix-time order) that lie in
the same zone. A per-vessel window would put a busy vessel's whole history in one task,
so the runs are found inside (vessel, time bucket) windows instead. A run strictly inside
a bucket is final. Only the first and last run of each bucket can continue into a
neighbouring bucket; those edge runs (at most two per vessel and bucket) are stitched in a
second, small per-vessel pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.rules import wall_seconds

VISIT_COLUMNS = ["imo", "zone", "entered", "left", "fixes", "dwell_minutes"]


def zone_visits(placed: DataFrame, bucket_minutes: int = 1440) -> DataFrame:
    """Visits from fixes with ``imo``, ``seq``, ``fix_time`` and ``zone`` (null: no zone).

    Fixes without imo or fix time are left out. Consecutive fixes outside every zone also
    form runs; they break visits but are not reported.
    """
    fixes = placed.where(F.col("imo").isNotNull() & F.col("fix_time").isNotNull()).select(
        "imo", "seq", "fix_time", "zone",
        F.floor(wall_seconds(F.col("fix_time")) / F.lit(bucket_minutes * 60)).alias("bucket"),
    )
    in_bucket = Window.partitionBy("imo", "bucket").orderBy("fix_time", "seq")
    changed = ~F.lag("zone").over(in_bucket).eqNullSafe(F.col("zone")) | F.lag("seq").over(in_bucket).isNull()
    runs_of_fixes = fixes.withColumn("_new", changed.cast("int")).withColumn(
        "run", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = runs_of_fixes.groupBy("imo", "bucket", "run").agg(
        F.first("zone").alias("zone"),
        F.min("fix_time").alias("entered"),
        F.max("fix_time").alias("left"),
        F.count(F.lit(1)).alias("fixes"),
    )
    last_run = runs.groupBy("imo", "bucket").agg(F.max("run").alias("_last"))
    runs = runs.join(last_run, ["imo", "bucket"], "inner")
    edge = (F.col("run") == 1) | (F.col("run") == F.col("_last"))
    interior = runs.where(~edge).select("imo", "zone", "entered", "left", "fixes")

    edges = runs.where(edge)
    by_vessel = Window.partitionBy("imo").orderBy("bucket", "run")
    prev_zone, prev_bucket, prev_run = (F.lag(c).over(by_vessel) for c in ("zone", "bucket", "run"))
    apart = (prev_bucket == F.col("bucket")) & (prev_run != F.col("run") - 1)
    new_visit = prev_run.isNull() | ~prev_zone.eqNullSafe(F.col("zone")) | apart
    islands = edges.withColumn("_new", new_visit.cast("int")).withColumn(
        "_island", F.sum("_new").over(by_vessel.rowsBetween(Window.unboundedPreceding, 0))
    )
    stitched = islands.groupBy("imo", "_island").agg(
        F.first("zone").alias("zone"),
        F.min("entered").alias("entered"),
        F.max("left").alias("left"),
        F.sum("fixes").alias("fixes"),
    ).drop("_island")

    visits = interior.unionByName(stitched).where(F.col("zone").isNotNull())
    minutes = (wall_seconds(F.col("left")) - wall_seconds(F.col("entered"))) / F.lit(60.0)
    return visits.select("imo", "zone", "entered", "left", F.col("fixes").cast("bigint"), minutes.alias("dwell_minutes"))
