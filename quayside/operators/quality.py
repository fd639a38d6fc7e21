"""Data-quality reports: rejected messages per sender and day, and how late fixes land.

Both are single aggregations combined on the map side, so a sender or feed holding a
third of all rows adds one partial row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import PORT_OFFSET_HOURS, normalized_email, wall_seconds


def utc_day(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def quarantine_daily(quarantined: DataFrame) -> DataFrame:
    """Rejected messages per normalized sender address, UTC landing day and reason.

    ``quarantined`` holds one row per rejected message with ``email``, ``reason`` and
    ``received_at``.
    """
    return quarantined.groupBy(
        normalized_email(F.col("email")).alias("email"),
        utc_day(F.col("received_at")).alias("day"),
        "reason",
    ).agg(F.count(F.lit(1)).alias("messages"))


def _lag_minutes(received_at: Column, fix_utc: Column) -> Column:
    return (F.unix_seconds(received_at) - wall_seconds(fix_utc)) / F.lit(60.0)


def position_lag_daily(positions: DataFrame, ais: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Landing delay of fixes per feed and UTC landing day: count, p50, p95 and max minutes.

    Authority fix times are port wall clock (UTC+8); transponder fix times are UTC. Fixes
    without a time are left out. Percentiles come from ``percentile_approx`` (a mergeable
    sketch with relative rank error about 1/accuracy); the maximum is exact.
    """
    auth_utc = F.col("fix_time") - F.make_dt_interval(F.lit(0), F.lit(PORT_OFFSET_HOURS))
    a = positions.where(F.col("fix_time").isNotNull()).select(
        F.lit("authority_position").alias("feed"), "received_at", auth_utc.alias("fix_utc")
    )
    b = ais.where(F.col("fix_time_utc").isNotNull()).select(
        F.lit("ais").alias("feed"), "received_at", F.col("fix_time_utc").alias("fix_utc")
    )
    lags = a.unionByName(b).select(
        "feed", utc_day(F.col("received_at")).alias("day"), _lag_minutes(F.col("received_at"), F.col("fix_utc")).alias("lag")
    )
    return lags.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_minutes"),
        F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_minutes"),
        F.max("lag").alias("max_lag_minutes"),
    )
