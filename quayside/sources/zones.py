"""Anchorage zones: named, closed outer rings of ``[lon, lat]`` points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_zones(anchorages: DataFrame) -> DataFrame:
    """One row per feature: trimmed name and its first ring, closed if it was left open."""
    ring = F.try_element_at(F.col("rings"), F.lit(1))
    closed = F.when(
        (F.size(ring) > 0) & (F.element_at(ring, -1) != F.element_at(ring, 1)),
        F.concat(ring, F.array(F.element_at(ring, 1))),
    ).otherwise(ring)
    return anchorages.select("feature_id", F.trim(F.col("name")).alias("zone"), closed.alias("ring"))
