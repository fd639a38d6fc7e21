"""Point-in-ring test and grid cells for placing fixes in zones.

A ring is ``array<array<double>>`` of ``[lon, lat]`` points whose last point equals the first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Half-open ray-crossing test (Shimrat, CACM 1962, Algorithm 112).

    A point lies in the ring when the number of edges (xi, yi)-(xj, yj) with
    ``(yi > y) != (yj > y)`` and ``x < (xj - xi) * (y - yi) / (yj - yi) + xi`` is odd, so a
    point on an edge shared by two rings belongs to exactly one of them. The loop runs as a
    higher-order function inside the JVM.
    """

    def crossing(i: Column) -> Column:
        p, q = ring[i - 1], ring[i]
        xi, yi, xj, yj = p[0], p[1], q[0], q[1]
        straddles = (yi > y) != (yj > y)
        return F.when(straddles & (x < (xj - xi) * (y - yi) / (yj - yi) + xi), F.lit(1)).otherwise(F.lit(0))

    n = F.size(ring)
    edges = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    count = F.aggregate(edges, F.lit(0), lambda acc, i: acc + crossing(i))
    return (count % 2) == 1


def cell_of(v: Column, size: float) -> Column:
    """Grid cell index of one coordinate."""
    return F.floor(v / F.lit(size)).cast("bigint")


EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points on a sphere, given in degrees (haversine formula)."""
    half = F.pow(F.sin(F.radians(lat2 - lat) / 2), F.lit(2)) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon) / 2), F.lit(2)
    )
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.when(half >= 1, F.lit(1.0)).otherwise(F.sqrt(half)))


def earth_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """A point in metres from the earth's centre. Straight distances there never exceed those
    along the surface, and neither the poles nor the date line are special."""
    phi, lam = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)
