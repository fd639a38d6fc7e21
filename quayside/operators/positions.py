"""Per-tenant latest pushed positions, and their pairing with pushed movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.latest import keep_last

LATEST_POSITION_COLUMNS = ["tenant_id", "imo", "seq", "name", "fix_time", "lat", "lon", "speed", "course", "heading"]


def latest_pushed_positions(positions: DataFrame) -> DataFrame:
    """Per (tenant, vessel) the pushed position with the highest seq, whatever its fix time."""
    rows = positions.where(F.col("imo").isNotNull()).select(*LATEST_POSITION_COLUMNS)
    return keep_last(rows, ["tenant_id", "imo"], [F.col("seq")])


def positions_with_movements(latest: DataFrame, movements: DataFrame) -> DataFrame:
    """Full outer join on (tenant, imo); a null imo never matches and keeps its own row.

    Written as two one-sided joins instead of a sort-merge full outer join, which holds
    every row of the current key in memory: movements (any number per vessel) left-join
    the positions (one per key), and positions without any movement are found by an
    anti join against the distinct movement keys (a map-side combined aggregate).
    """
    keys = ["tenant_id", "imo"]
    p = latest.select(*keys, F.col("seq").alias("position_seq"), "fix_time", "lat", "lon")
    m = movements.select(
        *keys, F.col("seq").alias("movement_seq"), "movement_type", "start_time", "end_time",
        "location_from", "location_to", "status",
    )
    with_moves = m.join(p, keys, "left")
    moved = m.where(F.col("imo").isNotNull()).select(*keys).distinct()
    alone = p.join(moved, keys, "left_anti")
    columns = [
        "tenant_id", "imo", "position_seq", "fix_time", "lat", "lon", "movement_seq", "movement_type",
        "start_time", "end_time", "location_from", "location_to", "status",
    ]
    return with_moves.select(*columns).unionByName(_with_nulls(alone, m, columns))


def _with_nulls(alone: DataFrame, movements: DataFrame, columns: list[str]) -> DataFrame:
    missing = [F.lit(None).cast(movements.schema[c].dataType).alias(c) for c in columns if c not in alone.columns]
    return alone.select(*alone.columns, *missing).select(*columns)
