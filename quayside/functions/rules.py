"""Id, time and number rules applied to text fields of the feeds.

Each function takes and returns a Column, so it runs inside Spark's generated code.
Patterns use ``\\A`` and ``\\z`` because ``$`` in a Java regex also matches before a
trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Port time is UTC+8 all year (no daylight saving).
PORT_OFFSET_HOURS = 8

_SEVEN_DIGITS = r"\A[0-9]{7}\z"
# yyyy-MM-dd HH:mm:ss, or with T, then an optional fraction and an optional Z or +hh:mm/-hh:mm.
_WALL_CLOCK = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_PLAIN_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DECIMAL = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def imo_from_text(c: Column) -> Column:
    """IMO rule: text with outer blanks removed that is exactly 7 ASCII digits, as bigint."""
    t = F.trim(c)
    return F.when(t.rlike(_SEVEN_DIGITS), t.cast("bigint"))


def imo_from_number(c: Column) -> Column:
    """A numeric IMO is kept only in 1000000..9999999 (0 and other junk give null)."""
    return F.when(c.between(1000000, 9999999), c)


def wall_clock(c: Column) -> Column:
    """Time rule: the written date and clock as timestamp_ntz.

    A fraction of a second and a Z or +hh:mm/-hh:mm offset are dropped without converting.
    Null, "" and any other text give null; impossible dates give null too.
    """
    written = F.regexp_replace(c, _WALL_CLOCK, "$1 $2")
    return F.when(c.rlike(_WALL_CLOCK), written.try_cast("timestamp_ntz"))


def plain_time(c: Column) -> Column:
    """Exactly yyyy-MM-dd HH:mm:ss as timestamp_ntz; other text gives null."""
    return F.when(c.rlike(_PLAIN_TIME), c.try_cast("timestamp_ntz"))


def utc_suffixed_time(c: Column) -> Column:
    """A transponder time such as ``2025-06-01 03:15:36 UTC``, read without shifting."""
    return plain_time(F.regexp_replace(c, r" UTC\z", ""))


def number_from_text(c: Column) -> Column:
    """Decimal text (optional sign, fraction and exponent, outer blanks allowed) as double."""
    return F.when(c.rlike(_DECIMAL), F.trim(c).try_cast("double"))


def shift_hours(c: Column, hours: int) -> Column:
    """Add whole hours to a timestamp_ntz."""
    return c + F.make_dt_interval(F.lit(0), F.lit(hours))


def port_date(instant: Column) -> Column:
    """Calendar date in port time of a UTC instant, whatever the session time zone."""
    seconds = F.unix_seconds(instant) + F.lit(PORT_OFFSET_HOURS * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def hour_of(instant: Column) -> Column:
    """An instant truncated to the whole UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / F.lit(3600)) * F.lit(3600))


def normalized_email(c: Column) -> Column:
    """Emails compare after removing outer blanks and lower-casing."""
    return F.lower(F.trim(c))


def wall_seconds(ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a timestamp_ntz read as UTC wall clock.

    Built from the date and clock fields, so the session time zone plays no part.
    """
    return (
        F.unix_date(F.to_date(ntz)).cast("bigint") * F.lit(86400)
        + F.hour(ntz) * F.lit(3600) + F.minute(ntz) * F.lit(60) + F.second(ntz)
    )
