"""The port schedule: the current arrival list paired with the current departure list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEDULE_COLUMNS = [
    "arrival_seq", "arrival_pos", "departure_pos", "imo", "name", "call_sign", "flag",
    "eta_authority", "etd_authority", "location_from", "destination_authority",
]


def port_schedule(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Left join of the current arrival list to the current departure list on imo.

    Both inputs hold the rows of one list each: the latest usable answer of its feed (see
    ``read_arrivals(..., latest_only=True)``). m arrivals and n departures of a vessel give
    m x n rows with no time condition, an arrival without departure keeps a null
    ``etd_authority``, departure-only vessels drop out and a null imo never matches. The
    lists are port-wide, so both sides are small.
    """
    a = arrivals.alias("a")
    d = departures.select("imo", "pos", "etd_authority").alias("d")
    return a.join(d, F.col("a.imo") == F.col("d.imo"), "left").select(
        F.col("a.seq").alias("arrival_seq"),
        F.col("a.pos").alias("arrival_pos"),
        F.col("d.pos").alias("departure_pos"),
        F.col("a.imo").alias("imo"),
        F.col("a.name").alias("name"),
        F.col("a.call_sign").alias("call_sign"),
        F.col("a.flag").alias("flag"),
        F.col("a.eta_authority").alias("eta_authority"),
        F.col("d.etd_authority").alias("etd_authority"),
        F.col("a.location_from").alias("location_from"),
        F.col("a.destination_authority").alias("destination_authority"),
    )


def filter_horizon(arrivals: DataFrame, as_of: Column | dt.datetime, hours: int = 99,
                   due: str = "eta_authority") -> DataFrame:
    """Rows whose ``due`` time lies in ``[as_of, as_of + hours)`` of port wall-clock time; null times drop."""
    # A wall-clock literal built from text, so the session time zone plays no part.
    start = as_of if isinstance(as_of, Column) else F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    end = start + F.make_dt_interval(F.lit(0), F.lit(hours))
    eta = F.col(due)
    return arrivals.where((eta >= start) & (eta < end))


def horizon_start(key: Column) -> Column:
    """Start of the horizon named in a schedule pull key ``yyyy-MM-dd HH:mm/99``."""
    stamp = F.regexp_extract(key, r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2})/", 1)
    return F.when(stamp != "", F.concat(stamp, F.lit(":00")).try_cast("timestamp_ntz"))
