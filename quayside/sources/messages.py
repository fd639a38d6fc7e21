"""Pushed messages: tenant routing, quarantine, and the four ingest flatteners.

A message is ``{"payload": [ITEM, ...]}`` pushed for a tenant's address. Routing and the
reason check are row-local expressions plus one join to the (small) owner table, so they
run the same on a batch and on a stream. Redelivered copies repeat the whole row; they are
removed after parsing, on the narrow typed rows, so the bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.jsonshape import object_member_list, with_parsed, without_texts
from quayside.functions.rules import imo_from_text, normalized_email, wall_clock
from quayside.operators.spread import join_spread

CURRENT_POSITION = "vessel_current_position"
MOVEMENT = "vessel_movement"
PILOTAGE = "pilotage_service"
DUE_TO_ARRIVE = "vessel_due_to_arrive"
DATASETS = [CURRENT_POSITION, MOVEMENT, PILOTAGE, DUE_TO_ARRIVE]

PARTICULARS = "struct<vessel_nm:string, vessel_imo_no:string, vessel_call_sign:string, vessel_flag:string>"
POSITION_ITEM = (
    "struct<vessel_particulars:array<string>, vessel_type:string, vessel_mmsi_number:string,"
    " vessel_year_built:int, vessel_time_stamp:string, vessel_length:double, vessel_depth:double,"
    " vessel_grosstonnage:double, vessel_nettonnage:double, vessel_deadweight:double,"
    " vessel_latitude:double, vessel_longitude:double, vessel_latitude_degrees:double,"
    " vessel_longitude_degrees:double, vessel_speed:double, vessel_course:double, vessel_heading:double>"
)
MOVEMENT_ITEM = (
    "struct<vm_vessel_particulars:array<string>, vm_vessel_location_from:string, vm_vessel_location_to:string,"
    " vm_vessel_movement_height:string, vm_vessel_movement_type:string, vm_vessel_movement_start_dt:string,"
    " vm_vessel_movement_end_dt:string, vm_vessel_movement_status:string, vm_vessel_movement_draft:string>"
)
PILOTAGE_ITEM = (
    "struct<pilotage_cst_dt_time:string, pilotage_arrival_dt_time:string, pilotage_onboard_dt_time:string,"
    " pilotage_start_dt_time:string, pilotage_end_dt_time:string, pilotage_nm:string, pilotage_imo:string,"
    " pilotage_loc_to_code:string, pilotage_loc_from_code:string>"
)
DUE_ITEM = (
    "struct<vda_vessel_particulars:array<string>, vda_vessel_due_to_arrive_dt:string,"
    " vda_vessel_location_from:string, vda_vessel_location_to:string>"
)

POSITION_COLUMNS = [
    "tenant_id", "seq", "received_at", "name", "imo", "call_sign", "flag", "vessel_type", "mmsi",
    "year_built", "fix_time", "length", "depth", "gross_tonnage", "net_tonnage", "deadweight",
    "lat_rad", "lon_rad", "lat", "lon", "speed", "course", "heading",
]
MOVEMENT_COLUMNS = [
    "tenant_id", "seq", "received_at", "imo", "name", "call_sign", "flag", "location_from",
    "location_to", "height", "movement_type", "start_time", "end_time", "status", "draft",
]
PILOTAGE_COLUMNS = [
    "tenant_id", "seq", "received_at", "cst_time", "arrival_time", "onboard_time", "start_time",
    "end_time", "name", "imo", "loc_to_code", "loc_from_code",
]
DUE_COLUMNS = [
    "tenant_id", "seq", "pos", "received_at", "imo", "name", "call_sign", "flag", "due_time",
    "location_from", "location_to",
]


def tenant_owners(tenants: DataFrame) -> DataFrame:
    """Owner of each normalized address: the lowest tenant id (the first registration)."""
    return tenants.groupBy(normalized_email(F.col("email")).alias("_email_key")).agg(
        F.min("tenant_id").alias("tenant_id")
    )


def with_tenant(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """Messages with the ``tenant_id`` of their address, null when none matches.

    The owner table has one row per registered address. An address may send a large share of
    all messages; its rows are joined in several tasks.
    """
    owners = tenant_owners(tenants)
    keyed = messages.withColumn("_email_key", normalized_email(F.col("email")))
    return join_spread(keyed, owners, ["_email_key"], "left", by=["seq"]).drop("_email_key")


def payload_of(body: Column) -> Column:
    """Raw item texts of ``payload`` when the body is one JSON object whose payload is an
    array; null otherwise."""
    return object_member_list(body, "payload")


def rejection_reason(tenant_id: Column, dataset: Column, payload: Column) -> Column:
    """First reason a message cannot load, or null."""
    return (
        F.when(tenant_id.isNull(), F.lit("unknown_tenant"))
        .when(~dataset.isin(*DATASETS), F.lit("unknown_dataset"))
        .when(payload.isNull(), F.lit("malformed"))
        .when(F.size(payload) == 0, F.lit("empty_payload"))
    )


def classify_messages(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """Every message row with ``tenant_id``, its parsed ``payload`` and a ``reason`` (or null)."""
    routed = with_parsed(with_tenant(messages, tenants), payload=payload_of(F.col("body")))
    return routed.withColumn("reason", rejection_reason(F.col("tenant_id"), F.col("dataset"), F.col("payload")))


def route_tenants(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """One row per distinct seq with its owning tenant (null when the address is unknown)."""
    return with_tenant(messages.select("seq", "email", "dataset"), tenants).select(
        "seq", "email", "dataset", "tenant_id"
    ).dropDuplicates(["seq"])


def message_quarantine(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """Messages that cannot load, one row per distinct seq with its first reason."""
    c = classify_messages(messages, tenants)
    return c.where(F.col("reason").isNotNull()).select("seq", "email", "dataset", "reason").dropDuplicates(["seq"])


def loadable(classified: DataFrame, dataset: str) -> DataFrame:
    """Messages of one dataset with no rejection reason."""
    return classified.where((F.col("dataset") == F.lit(dataset)) & F.col("reason").isNull())


def _first_particulars(member: str) -> Column:
    """The first element of an item's particulars, null unless it is an object."""
    typed = F.from_json(F.col("item"), f"struct<{member}:array<variant>>")[member]
    objects = without_texts(F.col("item"), F.col("it")[member], typed)
    return F.from_json(F.try_element_at(objects, F.lit(1)), PARTICULARS)


def _last_items(classified: DataFrame, dataset: str, schema: str) -> DataFrame:
    """Loadable messages of one dataset with their last payload ``item``, parsed once as ``it``."""
    last = F.try_element_at(F.col("payload"), F.lit(-1)).alias("item")
    rows = loadable(classified, dataset).select("tenant_id", "seq", "received_at", last)
    return with_parsed(rows, it=F.from_json(F.col("item"), schema))


def flatten_positions(classified: DataFrame) -> DataFrame:
    """Last payload item of each current-position message, first particulars; one row per seq."""
    rows = _last_items(classified, CURRENT_POSITION, POSITION_ITEM)
    vp = _first_particulars("vessel_particulars")
    i = F.col("it")
    return rows.select(
        "tenant_id", "seq", "received_at",
        vp["vessel_nm"].alias("name"),
        imo_from_text(vp["vessel_imo_no"]).alias("imo"),
        vp["vessel_call_sign"].alias("call_sign"),
        vp["vessel_flag"].alias("flag"),
        i["vessel_type"].alias("vessel_type"),
        i["vessel_mmsi_number"].alias("mmsi"),
        i["vessel_year_built"].alias("year_built"),
        wall_clock(i["vessel_time_stamp"]).alias("fix_time"),
        i["vessel_length"].alias("length"),
        i["vessel_depth"].alias("depth"),
        i["vessel_grosstonnage"].alias("gross_tonnage"),
        i["vessel_nettonnage"].alias("net_tonnage"),
        i["vessel_deadweight"].alias("deadweight"),
        i["vessel_latitude"].alias("lat_rad"),
        i["vessel_longitude"].alias("lon_rad"),
        i["vessel_latitude_degrees"].alias("lat"),
        i["vessel_longitude_degrees"].alias("lon"),
        i["vessel_speed"].alias("speed"),
        i["vessel_course"].alias("course"),
        i["vessel_heading"].alias("heading"),
    )


def flatten_movements(classified: DataFrame) -> DataFrame:
    """Last payload item of each movement message; an absent, null or "" end gives null."""
    rows = _last_items(classified, MOVEMENT, MOVEMENT_ITEM)
    vp = _first_particulars("vm_vessel_particulars")
    i = F.col("it")
    return rows.select(
        "tenant_id", "seq", "received_at",
        imo_from_text(vp["vessel_imo_no"]).alias("imo"),
        vp["vessel_nm"].alias("name"),
        vp["vessel_call_sign"].alias("call_sign"),
        vp["vessel_flag"].alias("flag"),
        i["vm_vessel_location_from"].alias("location_from"),
        i["vm_vessel_location_to"].alias("location_to"),
        i["vm_vessel_movement_height"].alias("height"),
        i["vm_vessel_movement_type"].alias("movement_type"),
        wall_clock(i["vm_vessel_movement_start_dt"]).alias("start_time"),
        wall_clock(i["vm_vessel_movement_end_dt"]).alias("end_time"),
        i["vm_vessel_movement_status"].alias("status"),
        i["vm_vessel_movement_draft"].alias("draft"),
    )


def flatten_pilotage(classified: DataFrame) -> DataFrame:
    """Last payload item of each pilotage message."""
    rows = _last_items(classified, PILOTAGE, PILOTAGE_ITEM)
    i = F.col("it")
    return rows.select(
        "tenant_id", "seq", "received_at",
        wall_clock(i["pilotage_cst_dt_time"]).alias("cst_time"),
        wall_clock(i["pilotage_arrival_dt_time"]).alias("arrival_time"),
        wall_clock(i["pilotage_onboard_dt_time"]).alias("onboard_time"),
        wall_clock(i["pilotage_start_dt_time"]).alias("start_time"),
        wall_clock(i["pilotage_end_dt_time"]).alias("end_time"),
        i["pilotage_nm"].alias("name"),
        imo_from_text(i["pilotage_imo"]).alias("imo"),
        i["pilotage_loc_to_code"].alias("loc_to_code"),
        i["pilotage_loc_from_code"].alias("loc_from_code"),
    )


def due_items(classified: DataFrame) -> DataFrame:
    """Every payload item of each due-to-arrive message, with its 0-based ``pos``."""
    parsed = F.transform(F.col("payload"), lambda x: F.struct(x.alias("item"), F.from_json(x, DUE_ITEM).alias("it")))
    rows = loadable(classified, DUE_TO_ARRIVE).select(
        "tenant_id", "seq", "received_at", F.posexplode(parsed).alias("pos", "p")
    )
    return rows.select("tenant_id", "seq", "received_at", F.col("pos").cast("int").alias("pos"), "p.item", "p.it")


def flatten_due_arrivals(classified: DataFrame) -> DataFrame:
    """Every item of each due-to-arrive message; ISO due times read as wall clock."""
    rows = due_items(classified)
    vp = _first_particulars("vda_vessel_particulars")
    i = F.col("it")
    return rows.select(
        "tenant_id", "seq", "pos", "received_at",
        imo_from_text(vp["vessel_imo_no"]).alias("imo"),
        vp["vessel_nm"].alias("name"),
        vp["vessel_call_sign"].alias("call_sign"),
        vp["vessel_flag"].alias("flag"),
        wall_clock(i["vda_vessel_due_to_arrive_dt"]).alias("due_time"),
        i["vda_vessel_location_from"].alias("location_from"),
        i["vda_vessel_location_to"].alias("location_to"),
    )


def ingest_positions(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    return flatten_positions(classify_messages(messages, tenants)).dropDuplicates(["seq"])


def ingest_movements(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    return flatten_movements(classify_messages(messages, tenants)).dropDuplicates(["seq"])


def ingest_pilotage(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    return flatten_pilotage(classify_messages(messages, tenants)).dropDuplicates(["seq"])


def ingest_due_arrivals(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    return flatten_due_arrivals(classify_messages(messages, tenants)).dropDuplicates(["seq", "pos"])


def normalize_iso_times(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """Due times of loadable arrival items: the text as sent and its wall-clock reading."""
    rows = due_items(classify_messages(messages, tenants))
    due = F.col("it.vda_vessel_due_to_arrive_dt")
    return rows.select("seq", "pos", due.alias("due_text"), wall_clock(due).alias("due_time")).dropDuplicates(
        ["seq", "pos"]
    )
