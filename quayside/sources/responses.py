"""Landed service answers: triage and the feed readers.

Each answer is one row of ``responses`` whose ``body`` is JSON text. Triage labels every
row from the top-level shape of its body only. The readers keep the rows labelled ``ok``
for their feed and unpack the JSON with declared schemas.

For the list feeds one strict parse of the body checks it and yields the raw element
texts; each element is then parsed on its own with a declared schema, because Spark's
``from_json`` turns a whole array into null when one element does not fit a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.jsonshape import (
    array_elements,
    has_member,
    is_array,
    is_object,
    is_one_json_value,
    parsed_object,
    with_parsed,
)
from quayside.functions.rules import (
    imo_from_number,
    imo_from_text,
    number_from_text,
    utc_suffixed_time,
    wall_clock,
)

AUTHORITY_POSITION = "authority_position"
DECLARATION = "declaration"
AIS = "ais"
TRACKER = "tracker"
ARRIVALS = "arrivals"
DEPARTURES = "departures"

OK = "ok"
# A valid JSON text that is an empty array: brackets with only JSON white space.
_EMPTY_ARRAY = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"
LABELS = ["http_error", "malformed", "rate_limited", "expired", "empty", OK]

PARTICULARS = "struct<vesselName:string, callSign:string, imoNumber:string, flag:string>"

POSITION_ELEMENT = (
    "struct<vesselParticulars:struct<vesselName:string, callSign:string, imoNumber:string, flag:string,"
    " vesselLength:double, vesselBreadth:double, vesselDepth:double, vesselType:string,"
    " grossTonnage:double, netTonnage:double, deadweight:double, mmsiNumber:string, yearBuilt:int>,"
    " latitude:double, longitude:double, latitudeDegrees:double, longitudeDegrees:double,"
    " speed:double, course:double, heading:double, timeStamp:string>"
)
DECLARATION_ELEMENT = (
    f"struct<vesselParticulars:{PARTICULARS}, location:string, grid:string, purpose:string,"
    " agent:string, reportedArrivalTime:string>"
)
ARRIVAL_ELEMENT = (
    f"struct<vesselParticulars:{PARTICULARS}, duetoArriveTime:string, locationFrom:string, locationTo:string>"
)
DEPARTURE_ELEMENT = f"struct<vesselParticulars:{PARTICULARS}, dueToDepart:string>"
AIS_ELEMENT = (
    "struct<AIS:struct<MMSI:bigint, TIMESTAMP:string, LATITUDE:double, LONGITUDE:double, COURSE:double,"
    " SPEED:double, HEADING:int, IMO:bigint, NAME:string, CALLSIGN:string, DESTINATION:string,"
    " ETA:string, DISTANCE_REMAINING:double>>"
)
TRACKER_ELEMENT = "struct<imei:string, deviceName:string, lat:double, lng:double, direction:string, gpsTime:string>"

POSITION_COLUMNS = [
    "seq", "received_at", "imo", "name", "call_sign", "flag", "length", "breadth", "depth",
    "vessel_type", "gross_tonnage", "net_tonnage", "deadweight", "mmsi", "year_built",
    "lat_rad", "lon_rad", "lat", "lon", "speed", "course", "heading", "fix_time",
]


def response_label(feed: Column, status: Column, body: Column) -> Column:
    """The first failure that applies to one answer, else ``ok``.

    Order: a status other than 200; not one complete JSON value; an object with code 1006;
    an object with an ``error`` member; the wrong top-level shape (tracker answers are
    objects, the others arrays); an empty list (for trackers, a missing, null or empty
    ``result``).
    """
    tracker = feed == F.lit(TRACKER)
    obj = is_object(body)
    code = F.get_json_object(body, "$.code").try_cast("double")
    result = F.get_json_object(body, "$.result")
    return (
        F.when(status != 200, F.lit("http_error"))
        .when(~is_one_json_value(body), F.lit("malformed"))
        .when(obj & F.coalesce(code == 1006, F.lit(False)), F.lit("rate_limited"))
        .when(obj & has_member(body, "error"), F.lit("expired"))
        .when(tracker & ~obj, F.lit("malformed"))
        .when(~tracker & ~is_array(body), F.lit("malformed"))
        .when(~tracker & body.rlike(_EMPTY_ARRAY), F.lit("empty"))
        .when(tracker & (result.isNull() | F.coalesce(F.json_array_length(result) == 0, F.lit(False))), F.lit("empty"))
        .otherwise(F.lit(OK))
    )


def with_label(responses: DataFrame) -> DataFrame:
    return responses.withColumn("label", response_label(F.col("feed"), F.col("status"), F.col("body")))


def triage_responses(responses: DataFrame) -> DataFrame:
    """One labelled row per landed answer: seq, feed, key, label."""
    return with_label(responses).select("seq", "feed", "key", "label")


def usable(responses: DataFrame, feed: str) -> DataFrame:
    """Answers of one feed that triage labels ``ok``; feed and status filters reach the scan.

    For the list feeds, ``ok`` means status 200 and a body that is exactly one non-empty
    JSON array, so one parse both checks the body and yields its ``elements`` (raw element
    texts), which the readers use without parsing the body again. Tracker answers are
    objects: one parse yields their ``tracker`` struct (code and result). A tracker answer
    whose result is not a list is labelled ok by triage but holds no fixes, so it is left
    out here.
    """
    rows = responses.where((F.col("feed") == F.lit(feed)) & (F.col("status") == 200))
    if feed == TRACKER:
        # One parse yields code and result; only the error-member test needs its own pass,
        # because a member holding null must count too.
        parsed = with_parsed(rows, tracker=parsed_object(F.col("body"), "struct<code:string, result:array<string>>"))
        t = F.col("tracker")
        limited = F.coalesce(t["code"].try_cast("double") == 1006, F.lit(False))
        ok = t.isNotNull() & ~limited & (F.size(t["result"]) > 0) & ~has_member(F.col("body"), "error")
        return parsed.where(ok)
    parsed = with_parsed(rows, elements=array_elements(F.col("body")))
    return parsed.where(F.col("elements").isNotNull() & (F.size("elements") > 0))


def read_positions(responses: DataFrame) -> DataFrame:
    """One typed fix per usable authority position answer, from its first element only."""
    first = F.try_element_at(F.col("elements"), F.lit(1))
    rec = F.col("rec")
    vp = rec["vesselParticulars"]
    parsed = with_parsed(usable(responses, AUTHORITY_POSITION), rec=F.from_json(first, POSITION_ELEMENT))
    return parsed.select(
        "seq",
        "received_at",
        imo_from_text(vp["imoNumber"]).alias("imo"),
        vp["vesselName"].alias("name"),
        vp["callSign"].alias("call_sign"),
        vp["flag"].alias("flag"),
        vp["vesselLength"].alias("length"),
        vp["vesselBreadth"].alias("breadth"),
        vp["vesselDepth"].alias("depth"),
        vp["vesselType"].alias("vessel_type"),
        vp["grossTonnage"].alias("gross_tonnage"),
        vp["netTonnage"].alias("net_tonnage"),
        vp["deadweight"].alias("deadweight"),
        vp["mmsiNumber"].alias("mmsi"),
        vp["yearBuilt"].alias("year_built"),
        rec["latitude"].alias("lat_rad"),
        rec["longitude"].alias("lon_rad"),
        rec["latitudeDegrees"].alias("lat"),
        rec["longitudeDegrees"].alias("lon"),
        rec["speed"].alias("speed"),
        rec["course"].alias("course"),
        rec["heading"].alias("heading"),
        wall_clock(rec["timeStamp"]).alias("fix_time"),
    )


def latest_usable(responses: DataFrame, feed: str) -> DataFrame:
    """The usable answer of a feed with the highest ``seq`` (no row when there is none).

    The search goes back from the newest answer, over ranges of ``seq`` that grow fourfold, and
    stops at the first range with a usable answer. So older bodies are never parsed, and a long
    run of failures takes few steps.
    """
    landed = responses.where((F.col("feed") == F.lit(feed)) & (F.col("status") == 200))
    (first, high), latest, width = landed.agg(F.min("seq"), F.max("seq")).first(), None, 256
    while latest is None and high is not None and high >= first:
        span = landed.where(F.col("seq").between(high - width + 1, high))
        latest = usable(span, feed).agg(F.max("seq")).first()[0]
        high, width = high - width, 4 * width
    found = usable(landed.where(F.col("seq") == F.lit(latest)), feed)
    top = found.agg(F.max(F.struct("seq", "received_at", "elements")).alias("_top"))
    return top.where(F.col("_top").isNotNull()).select("_top.*")


def _exploded(responses: DataFrame, feed: str, element_schema: str, *keep: str, latest_only: bool = False) -> DataFrame:
    """Usable answers of a feed, one row per array element with its 0-based ``pos``."""
    answers = latest_usable(responses, feed) if latest_only else usable(responses, feed)
    # Elements are parsed inside the generator, so filters on their fields never re-parse.
    parsed = F.transform(F.col("elements"), lambda e: F.from_json(e, element_schema))
    return answers.select(*keep, F.posexplode(parsed).alias("pos", "rec"))


def read_declarations(responses: DataFrame) -> DataFrame:
    """One row per declaration record of a usable answer."""
    vp = F.col("rec.vesselParticulars")
    return _exploded(responses, DECLARATION, DECLARATION_ELEMENT, "seq", "received_at").select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "received_at",
        imo_from_text(vp["imoNumber"]).alias("imo"),
        vp["vesselName"].alias("name"),
        vp["callSign"].alias("call_sign"),
        vp["flag"].alias("flag"),
        F.col("rec.location").alias("location"),
        F.col("rec.grid").alias("grid"),
        F.col("rec.purpose").alias("purpose"),
        F.col("rec.agent").alias("agent"),
        wall_clock(F.col("rec.reportedArrivalTime")).alias("reported_arrival"),
    )


def read_arrivals(responses: DataFrame, latest_only: bool = False, with_landing: bool = False) -> DataFrame:
    """One row per listed arrival of a usable port-wide arrival list, repeats included.

    With ``latest_only``, only the list of the latest usable answer is read. With
    ``with_landing`` the answer's ``received_at`` comes last.
    """
    vp = F.col("rec.vesselParticulars")
    landing = ["received_at"] if with_landing else []
    return _exploded(responses, ARRIVALS, ARRIVAL_ELEMENT, "seq", *landing, latest_only=latest_only).select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        imo_from_text(vp["imoNumber"]).alias("imo"),
        vp["vesselName"].alias("name"),
        vp["callSign"].alias("call_sign"),
        vp["flag"].alias("flag"),
        wall_clock(F.col("rec.duetoArriveTime")).alias("eta_authority"),
        F.col("rec.locationFrom").alias("location_from"),
        F.col("rec.locationTo").alias("destination_authority"),
        *landing,
    )


def read_departures(responses: DataFrame, latest_only: bool = False) -> DataFrame:
    """One row per listed departure of a usable port-wide departure list, repeats included.

    With ``latest_only``, only the list of the latest usable answer is read.
    """
    vp = F.col("rec.vesselParticulars")
    return _exploded(responses, DEPARTURES, DEPARTURE_ELEMENT, "seq", latest_only=latest_only).select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        imo_from_text(vp["imoNumber"]).alias("imo"),
        vp["vesselName"].alias("name"),
        vp["callSign"].alias("call_sign"),
        vp["flag"].alias("flag"),
        wall_clock(F.col("rec.dueToDepart")).alias("etd_authority"),
    )


def read_ais(responses: DataFrame, with_landing: bool = False) -> DataFrame:
    """One typed transponder fix per array element that holds an ``AIS`` object.

    Names and call signs are kept exactly as sent; times are read without any shift.
    With ``with_landing`` the answer's ``received_at`` comes last.
    """
    a = F.col("rec.AIS")
    landing = [F.col("received_at")] if with_landing else []
    return (
        _exploded(responses, AIS, AIS_ELEMENT, "seq", "received_at")
        .where(a.isNotNull())
        .select(
            "seq",
            F.col("pos").cast("int").alias("pos"),
            a["MMSI"].alias("mmsi"),
            imo_from_number(a["IMO"]).alias("imo"),
            a["NAME"].alias("name"),
            a["CALLSIGN"].alias("call_sign"),
            a["LATITUDE"].alias("lat"),
            a["LONGITUDE"].alias("lon"),
            a["COURSE"].alias("course"),
            a["SPEED"].alias("speed"),
            a["HEADING"].alias("heading"),
            a["DESTINATION"].alias("destination_ais"),
            a["DISTANCE_REMAINING"].alias("distance_remaining"),
            utc_suffixed_time(a["TIMESTAMP"]).alias("fix_time_utc"),
            utc_suffixed_time(a["ETA"]).alias("eta_utc"),
            *landing,
        )
    )


def read_tracker_fixes(responses: DataFrame) -> DataFrame:
    """One fix per element of ``result`` of a usable tracker answer."""
    r = F.col("rec")
    parsed = F.transform(F.col("tracker.result"), lambda e: F.from_json(e, TRACKER_ELEMENT))
    return (
        usable(responses, TRACKER)
        .select("seq", F.posexplode(parsed).alias("pos", "rec"))
        .select(
            "seq",
            F.col("pos").cast("int").alias("pos"),
            F.trim(r["imei"]).alias("imei"),
            r["deviceName"].alias("device_name"),
            r["lat"].alias("lat"),
            r["lng"].alias("lon"),
            number_from_text(r["direction"]).alias("direction"),
            wall_clock(r["gpsTime"]).alias("fix_time"),
        )
    )


def validate_ids(responses: DataFrame) -> DataFrame:
    """Every distinct key of position and declaration pulls, checked by the IMO rule."""
    keys = responses.where(F.col("feed").isin(AUTHORITY_POSITION, DECLARATION)).select("key").distinct()
    imo = imo_from_text(F.col("key"))
    return keys.select("key", imo.alias("imo"), imo.isNotNull().alias("valid"))
