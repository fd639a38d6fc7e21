"""Bunker delivery notes checked against the tracks of boats and vessels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.tracks import on_the_map


def delivery_evidence(notes: DataFrame, meetings: DataFrame, positions: DataFrame) -> DataFrame:
    """Whether a tracked boat was alongside the vessel on the days that a delivery note states.

    ``notes`` are those of ``delivery_notes``, ``meetings`` those of ``boat_vessel_meetings`` and
    ``positions`` the vessels' fixes. Every note stays. Its verdict is ``alongside`` if ``boats``
    holds any boat, ``apart`` if the vessel was tracked on one of the days, else ``unknown``.
    """
    tracked = on_the_map(positions.where(F.col("imo").isNotNull())).select("imo", F.to_date("fix_time").alias("day")).distinct()
    seen = tracked.unionByName(meetings.select("imo", "day", "imei"), allowMissingColumns=True)
    days = seen.groupBy("imo", "day").agg(F.collect_set("imei").alias("boats"))

    def on(column: str) -> DataFrame:
        return days.select("imo", F.col("day").alias(f"{column}_day"), F.col("boats").alias(f"{column}_boats"))

    rows = notes.withColumn("commenced_day", F.to_date("commenced")).withColumn("completed_day", F.to_date("completed"))
    for column in ("commenced", "completed"):
        rows = rows.join(on(column), ["imo", f"{column}_day"], "left")

    def boats(column: str) -> Column:
        return F.coalesce(f"{column}_boats", F.array().cast("array<string>"))

    found = rows.withColumn("boats", F.array_sort(F.array_union(boats("commenced"), boats("completed"))))
    known = F.col("commenced_boats").isNotNull() | F.col("completed_boats").isNotNull()
    verdict = F.when(F.size("boats") > 0, "alongside").when(known, "apart").otherwise("unknown")
    return found.select("path", "row_no", "imo", "commenced", "completed", "delivered_qty", "boats", verdict.alias("verdict"))
