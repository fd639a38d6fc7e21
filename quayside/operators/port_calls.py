"""Port calls: arrivals, their forecasts and how these change, stays, and one timeline of all events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import PORT_OFFSET_HOURS, wall_seconds
from quayside.operators.neighbours import with_previous

ARRIVAL_KEY = ["tenant_id", "imo", "arrived"]
FORECAST_SPAN_HOURS = 9
PILOTAGE_TIMES = ["cst", "arrival", "onboard", "start", "end"]


def port_seconds(instant: Column) -> Column:
    """Port wall-clock seconds of an instant, with fractions, comparable with ``wall_seconds``."""
    return F.unix_micros(instant) / F.lit(1e6) + F.lit(PORT_OFFSET_HOURS * 3600)


def actual_arrivals(movements: DataFrame) -> DataFrame:
    """Completed arrivals, one row per tenant, vessel and time."""
    done = (F.col("movement_type") == F.lit("ARRIVAL")) & (F.col("status") == F.lit("COMPLETED"))
    rows = movements.where(done).select("tenant_id", "imo", F.col("end_time").alias("arrived"))
    return rows.na.drop().distinct()


def _last_before(arrivals: DataFrame, forecasts: DataFrame, hours: int) -> DataFrame:
    """For each arrival, candidates for the last forecast that landed in the ``hours`` before it.

    Landing times are cut into spans. A span that lies wholly within an arrival's hours offers
    its last forecast only; the two at the edges are compared one by one. So an arrival meets a
    dozen summaries and not every forecast, and a vessel's forecasts are spread by span.
    """
    size = FORECAST_SPAN_HOURS * 3600
    landed = forecasts.withColumn("span", F.floor(F.col("landed") / size))
    whole = landed.groupBy("imo", "span").agg(F.max("forecast").alias("forecast"))
    end = wall_seconds(F.col("arrived"))
    start = end - hours * 3600
    asked = arrivals.withColumn("span", F.explode(F.sequence(F.floor(start / size), F.floor(end / size))))
    inside = (F.col("span") * size >= start) & ((F.col("span") + 1) * size <= end)
    by_span = asked.where(inside).join(whole, ["imo", "span"])
    by_row = asked.where(~inside).join(landed, ["imo", "span"]).where((F.col("landed") >= start) & (F.col("landed") < end))
    return by_span.select(*ARRIVAL_KEY, "forecast").unionByName(by_row.select(*ARRIVAL_KEY, "forecast"))


def eta_accuracy(movements: DataFrame, listed: DataFrame, reports: DataFrame, hours: int = 99) -> DataFrame:
    """Each arrival with the authority's and the ship's last forecast of it, and their errors.

    ``listed`` (imo, seq, pos, received_at, eta_authority) are arrivals that the authority
    announced, ``reports`` (imo, seq, pos, received_at, eta_ais) transponder reports in port time.
    A forecast counts if it landed in the ``hours`` before the arrival. Errors are in minutes,
    positive if the ship came earlier than forecast. An arrival without a forecast stays.
    """
    arrivals = actual_arrivals(movements)
    merged = arrivals
    sources = {"eta_authority": listed, "eta_ais": reports}
    for eta, rows in sources.items():
        known = rows.where(F.col("imo").isNotNull() & F.col(eta).isNotNull()).select(
            "imo", port_seconds(F.col("received_at")).alias("landed"), F.struct("seq", "pos", F.col(eta).alias("eta")).alias("forecast"))
        merged = merged.unionByName(_last_before(arrivals, known, hours).withColumnRenamed("forecast", eta), allowMissingColumns=True)
    scored = merged.groupBy(*ARRIVAL_KEY).agg(*[F.max(eta)["eta"].alias(eta) for eta in sources])

    def error(eta: str) -> Column:
        return (wall_seconds(F.col(eta)) - wall_seconds(F.col("arrived"))) / F.lit(60.0)

    return scored.select(
        *ARRIVAL_KEY, "eta_authority", error("eta_authority").alias("authority_error_min"), "eta_ais", error("eta_ais").alias("ais_error_min"))


def eta_changes(listed: DataFrame, reports: DataFrame, span: int = 2**20) -> DataFrame:
    """Every change of a vessel's announced arrival time, source by source.

    Inputs are those of :func:`eta_accuracy`. Each answer's last time for a vessel is compared
    with that of the answer before it, in order of ``seq``, which is cut into spans.
    ``shift_min`` is positive if the vessel is now due later. ``previous_passed`` tells that the
    earlier time was over when the new one landed, so it may be about another call.
    """
    said = [rows.select(F.lit(source).alias("source"), "imo", "seq", "pos", "received_at", F.col(eta).alias("eta"))
            for source, eta, rows in (("authority", "eta_authority", listed), ("ais", "eta_ais", reports))]
    known = said[0].unionByName(said[1]).where(F.col("imo").isNotNull() & F.col("eta").isNotNull())
    last = known.groupBy("source", "imo", "seq").agg(F.max(F.struct("pos", "eta", "received_at")).alias("last"))
    last = last.select("source", "imo", "seq", "last.received_at", "last.eta")
    compared = with_previous(last, ["source", "imo"], [F.col("seq")], F.floor(F.col("seq") / span), F.struct("eta"))
    before, eta = F.col("previous.eta"), F.col("eta")
    return compared.where(before != eta).select(
        "source", "imo", "seq", "received_at", before.alias("previous_eta"), "eta",
        ((wall_seconds(eta) - wall_seconds(before)) / F.lit(60.0)).alias("shift_min"),
        (wall_seconds(before) <= port_seconds(F.col("received_at"))).alias("previous_passed"))


def port_stays(movements: DataFrame) -> DataFrame:
    """Each completed arrival with the departure that ended the stay, if one is known.

    Arrivals happen at their end and departures at their start. A stay ends with the vessel's
    next departure for that tenant, unless it arrives again before. Of equal movements at one
    time the last reported counts. A vessel's movements are compared month by month, also
    across the months' ends.
    """
    arrival = F.col("movement_type") == F.lit("ARRIVAL")
    done = movements.where((F.col("status") == F.lit("COMPLETED")) & F.col("movement_type").isin("ARRIVAL", "DEPARTURE") & F.col("imo").isNotNull())
    moves = done.select("tenant_id", "imo", arrival.alias("arrives"), F.when(arrival, F.col("end_time")).otherwise(F.col("start_time")).alias("at"),
                        "seq", "location_from", "location_to").where(F.col("at").isNotNull())
    moves = moves.groupBy("tenant_id", "imo", "at", "arrives").agg(F.max(F.struct("seq", "location_from", "location_to")).alias("move"))
    # Read backwards, so that the row before is the next event. Of a departure and an arrival
    # at one time the departure comes first: it ends the stay before.
    backwards = [F.col("at").desc(), F.col("arrives").desc()]
    stays = with_previous(moves, ["tenant_id", "imo"], backwards, F.trunc("at", "month"), F.struct("arrives", "at", "move")).where("arrives")
    left = F.when(~F.col("previous.arrives"), F.col("previous"))
    return stays.select(
        "tenant_id", "imo", F.col("at").alias("arrived"), F.col("move.location_from").alias("came_from"), F.col("move.location_to").alias("location"),
        left["at"].alias("departed"), left["move"]["location_to"].alias("went_to"),
        ((wall_seconds(left["at"]) - wall_seconds(F.col("at"))) / F.lit(3600.0)).alias("hours"))


def _events(rows: DataFrame, times: dict[str, str], location_from: str, location_to: str, status: Column) -> DataFrame:
    """One row per time column that is set: ``times`` maps event names to columns."""
    each = F.explode(F.array(*[F.struct(F.lit(event).alias("event"), F.col(column).alias("event_time")) for event, column in times.items()]))
    return rows.where(F.col("imo").isNotNull()).select(
        "tenant_id", "imo", "seq", F.col(location_from).alias("location_from"), F.col(location_to).alias("location_to"),
        status.alias("status"), each.alias("e")).where(F.col("e.event_time").isNotNull()).select("*", "e.*").drop("e")


def port_call_timeline(due: DataFrame, movements: DataFrame, pilotage: DataFrame) -> DataFrame:
    """All pushed times of each tenant's vessels as one list of events.

    Repeated reports of an event are one row with their number and the highest ``seq``; a
    movement's status is that of its last report. Places that are null count as equal.
    """
    none = F.lit(None).cast("string")
    events = (
        _events(due, {"due": "due_time"}, "location_from", "location_to", none)
        .unionByName(_events(movements, {"movement_start": "start_time", "movement_end": "end_time"}, "location_from", "location_to", F.col("status")))
        .unionByName(_events(pilotage, {f"pilotage_{t}": f"{t}_time" for t in PILOTAGE_TIMES}, "loc_from_code", "loc_to_code", none))
    )
    key = ["tenant_id", "imo", "event", "event_time", "location_from", "location_to"]
    merged = events.groupBy(*key).agg(F.count("*").alias("reports"), F.max(F.struct("seq", "status")).alias("last"))
    return merged.select(*key, F.col("last.status").alias("status"), "reports", F.col("last.seq").alias("last_seq"))
