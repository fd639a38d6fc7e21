"""Latest-row picks: the last row to arrive per key, and the latest declaration.

All picks are one hash-partitioned aggregation of ``max(struct(order..., row))``. Spark
combines partial maxima on the map side before the shuffle, so a key that holds a third
of all rows still sends only one row per map partition, and no window sorts a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.purpose import purpose_labels
from quayside.functions.rules import PORT_OFFSET_HOURS, shift_hours


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (compared left to right).

    Columns and their order are those of ``df``. Ties on the whole tuple pick one row.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in rest]).alias("_row"),
    )
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick._row")[c].alias(c) for c in rest]).select(*df.columns)


def keep_last_positions(positions: DataFrame) -> DataFrame:
    """The last-arrived authority fix per vessel (highest ``seq``), whatever its fix time."""
    return keep_last(positions.where(F.col("imo").isNotNull()), ["imo"], [F.col("seq")])


def pick_per_response(declarations: DataFrame) -> DataFrame:
    """Step 1 of the latest declaration: per answer, the dated record with the latest time.

    A tie goes to the lowest ``pos``; an answer without a dated record picks nothing.
    """
    dated = declarations.where(F.col("reported_arrival").isNotNull())
    return keep_last(dated, ["seq"], [F.col("reported_arrival"), -F.col("pos")])


def latest_declaration(declarations: DataFrame) -> DataFrame:
    """Each vessel's pick from its most recent answer (step 2), with decoded purpose."""
    picks = pick_per_response(declarations).where(F.col("imo").isNotNull())
    latest = keep_last(picks, ["imo"], [F.col("seq")])
    return latest.select(
        "imo", "seq", "pos", "name", "call_sign", "flag", "location", "grid", "purpose",
        purpose_labels(F.col("purpose")).alias("purpose_labels"), "agent", "reported_arrival",
    )


def localize_ais_times(ais: DataFrame, hours: int = PORT_OFFSET_HOURS) -> DataFrame:
    """Transponder fix and arrival times shifted from UTC to port time."""
    return ais.select(
        "seq", "pos", "imo",
        shift_hours(F.col("fix_time_utc"), hours).alias("fix_time"),
        shift_hours(F.col("eta_utc"), hours).alias("eta_ais"),
    )


def latest_ais_fix(ais: DataFrame, hours: int = PORT_OFFSET_HOURS) -> DataFrame:
    """The last-arrived transponder report per vessel (highest seq, then pos), in port time."""
    last = keep_last(ais.where(F.col("imo").isNotNull()), ["imo"], [F.col("seq"), F.col("pos")])
    return last.select(
        "seq", "pos", "mmsi", "imo", "name", "call_sign", "lat", "lon", "course", "speed", "heading",
        "destination_ais", "distance_remaining", "fix_time_utc", "eta_utc",
        shift_hours(F.col("fix_time_utc"), hours).alias("fix_time"),
        shift_hours(F.col("eta_utc"), hours).alias("eta_ais"),
    )


def latest_tracker_fix(fixes: DataFrame) -> DataFrame:
    """The last-arrived fix per tracker unit (highest seq, then pos)."""
    units = fixes.where(F.col("imei").isNotNull() & (F.col("imei") != F.lit("")))
    return keep_last(units, ["imei"], [F.col("seq"), F.col("pos")])


def declaration_history(declarations: DataFrame, landed: DataFrame | None = None, spans: int = 1024) -> DataFrame:
    """Every dated declaration per vessel in landing order, to audit changes of purpose and agent.

    An answer repeats a vessel's older declarations, so changes are judged only between the
    records that are stored: each answer's latest dated one. ``purpose_changed`` and
    ``agent_changed`` are false for a vessel's first stored record and null for the others.

    The range of ``seq`` is cut into ``spans``. Rows are numbered and compared within a span,
    and each span takes over the count and the last stored record of the vessel's earlier ones,
    so a busy vessel's history is never sorted in one task. ``landed``, any table with the same
    range of ``seq``, saves finding that range in the parsed rows.
    """
    range_ = (declarations if landed is None else landed).agg(((F.max("seq") - F.min("seq")) / spans + 1).alias("width"))
    answer = Window.partitionBy("seq").orderBy(F.col("reported_arrival").desc(), "pos")
    dated = declarations.where(F.col("reported_arrival").isNotNull()).withColumn("stored", F.row_number().over(answer) == 1)
    dated = dated.where(F.col("imo").isNotNull()).withColumn("purpose_labels", purpose_labels(F.col("purpose")))
    dated = dated.withColumn("span", F.floor(F.col("seq") / range_.scalar()))
    record = F.struct("seq", "pos", "purpose_labels", "agent")

    earlier = Window.partitionBy("imo").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = dated.groupBy("imo", "span").agg(F.count("*").alias("rows"), F.max(F.when(F.col("stored"), record)).alias("last"))
    totals = totals.select("imo", "span", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"), F.max("last").over(earlier).alias("last_before"))

    landing = Window.partitionBy("imo", "span").orderBy("seq", "pos")
    stored = Window.partitionBy("imo", "span", "stored").orderBy("seq", "pos")
    rows = dated.withColumn("nth", F.row_number().over(landing)).withColumn("before", F.lag(record).over(stored)).join(totals, ["imo", "span"])
    before = F.coalesce("before", "last_before")

    def changed(column: str) -> Column:
        differs = before.isNotNull() & ~F.col(column).eqNullSafe(before[column])
        return F.when(F.col("stored"), differs).alias(column.removesuffix("_labels") + "_changed")

    return rows.select(
        "imo", (F.col("nth") + F.col("rows_before")).cast("bigint").alias("nth"), "seq", "pos", "received_at", "reported_arrival",
        "location", "grid", "purpose_labels", "agent", "stored", changed("purpose_labels"), changed("agent"))
