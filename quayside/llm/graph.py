"""Connected components of links that don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import Staging


def components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """The component of every id that ``links`` (a, b) mention: id, component (smallest id).

    Alternating star steps: every id passes its larger neighbours, then its smaller ones, on
    to the smallest id it knows, until each component is one star. The number of rounds grows
    with the logarithm of the longest path. Joins read stored tables on both sides, so Spark
    can split an id that many links share.
    """
    edges = staging.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{name}-0")
    state, turn, old = _state(edges), 0, [f"{name}-0"]
    while state[0]:
        turn += 1
        names = [f"{name}-{turn}{step}" for step in ("least", "large", "small", "")]
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = staging.store(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), names[0])
        large = staging.store(
            both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), names[1])
        least = staging.store(large.groupBy("u").agg(F.min("v").alias("m")), names[2])
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = staging.store(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct(), names[3])
        staging.drop(*old, *names[:3])
        old, before, state = [names[3]], state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
