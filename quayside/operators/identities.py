"""Every name, call sign, flag and MMSI that each vessel was reported under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["name", "call_sign", "flag", "mmsi"]


def plain_value(c: Column) -> Column:
    """Lower case, without outer blanks and with single inner ones, so that spelling never
    splits a value."""
    return F.trim(F.regexp_replace(F.lower(c), " +", " "))


def vessel_identities(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per vessel, field and value, with the feeds that reported it.

    ``feeds`` maps feed names to rows with ``imo``, ``seq`` and some of ``FIELDS``. Counts and
    feed names combine before the shuffle, so a vessel with many rows is no single task.
    """
    values = None
    for feed, rows in feeds.items():
        columns = [f for f in FIELDS if f in rows.columns]
        each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), plain_value(F.col(f).cast("string")).alias("value")) for f in columns]))
        found = rows.where(F.col("imo").isNotNull()).select("imo", "seq", F.lit(feed).alias("feed"), each.alias("v")).select("imo", "seq", "feed", "v.*")
        values = found if values is None else values.unionByName(found)
    return values.where(F.col("value") != F.lit("")).groupBy("imo", "field", "value").agg(
        F.array_sort(F.collect_set("feed")).alias("feeds"), F.count("*").alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
