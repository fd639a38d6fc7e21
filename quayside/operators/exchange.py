"""Exchange work: the participant directory, pull dates and the pull-request outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import port_date
from quayside.sources.messages import CURRENT_POSITION, DUE_TO_ARRIVE, MOVEMENT, PILOTAGE, tenant_owners
from quayside.functions.rules import normalized_email

CONFIG_SCHEMA = (
    "struct<data:struct<produces:array<struct<id:string,"
    " to:array<struct<id:string, name:string, systems:array<struct<id:string>>>>>>>>"
)
ENTRY_TYPE = "array<struct<id:string,name:string,data_element:string,system_id:string>>"


def participant_directory(configs: DataFrame) -> DataFrame:
    """Per config and exact participant name: its entries in walk order, repeats kept.

    The walk position ``(i, j)`` travels with each entry, so the grouped list can be put
    back in order with ``sort_array``. A group is bounded by one configuration body.
    """
    produces = F.from_json(F.col("body"), CONFIG_SCHEMA)["data"]["produces"]
    items = configs.select("config_id", F.posexplode(produces).alias("i", "p"))
    entries = items.select("config_id", "i", F.col("p.id").alias("data_element"),
                           F.posexplode(F.col("p.to")).alias("j", "t"))
    rows = entries.select(
        "config_id", "i", "j",
        F.col("t.name").alias("name"),
        F.struct(
            F.col("t.id").alias("id"),
            F.col("t.name").alias("name"),
            F.col("data_element"),
            F.try_element_at(F.col("t.systems"), F.lit(1))["id"].alias("system_id"),
        ).alias("entry"),
    )
    grouped = rows.groupBy("config_id", "name").agg(
        F.sort_array(F.collect_list(F.struct("i", "j", "entry"))).alias("_walk")
    )
    return grouped.select(
        "config_id", "name",
        F.transform(F.col("_walk"), lambda w: w["entry"]).cast(ENTRY_TYPE).alias("entries"),
        F.element_at(F.col("_walk"), -1)["entry"]["id"].alias("recipient_id"),
    )


def pull_dates(watch_requests: DataFrame, days: int = 3) -> DataFrame:
    """Per request, the port date of its request time plus 0, 1 and 2 days."""
    return watch_requests.select(
        "request_id",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
        port_date(F.col("requested_at")).alias("_day"),
    ).select("request_id", F.col("offset").cast("int"), F.date_add(F.col("_day"), F.col("offset")).alias("pull_date"))


def pull_request_outbox(watch_requests: DataFrame, watchlist: DataFrame, tenants: DataFrame,
                        default_provider: str) -> DataFrame:
    """Data requests of each routed watch request: three per watched vessel, one for arrivals.

    Vessel requests ask the exchange for current position and movement by
    ``vessel_imo_no`` and for pilotage by ``pilotage_imo``; the arrival request asks by the
    port date two days after the request. The provider is the tenant's own or the default.
    """
    owners = tenant_owners(tenants)
    info = tenants.select("tenant_id", "participant_id", "provider_id")
    reqs = (
        watch_requests.select("request_id", "requested_at", normalized_email(F.col("email")).alias("_email_key"))
        .join(owners, "_email_key", "inner")
        .join(info, "tenant_id", "inner")
        .select(
            "request_id", "requested_at",
            F.coalesce(F.col("provider_id"), F.lit(default_provider)).alias("provider_id"),
            F.col("participant_id").alias("on_behalf_of"),
        )
    )
    kinds = F.array(
        F.struct(F.lit(CURRENT_POSITION).alias("dataset"), F.lit("vessel_imo_no").alias("parameter")),
        F.struct(F.lit(MOVEMENT).alias("dataset"), F.lit("vessel_imo_no").alias("parameter")),
        F.struct(F.lit(PILOTAGE).alias("dataset"), F.lit("pilotage_imo").alias("parameter")),
    )
    vessel_rows = reqs.join(watchlist, "request_id", "inner").select(
        "request_id", F.explode(kinds).alias("k"), F.col("imo").cast("string").alias("value"),
        "provider_id", "on_behalf_of",
    ).select("request_id", "k.dataset", "k.parameter", "value", "provider_id", "on_behalf_of")
    day = F.date_add(port_date(F.col("requested_at")), 2)
    due_rows = reqs.select(
        "request_id", F.lit(DUE_TO_ARRIVE).alias("dataset"), F.lit("vda_vessel_due_to_arrive_dt").alias("parameter"),
        F.date_format(day, "yyyy-MM-dd").alias("value"), "provider_id", "on_behalf_of",
    )
    return vessel_rows.unionByName(due_rows)


def request_json(outbox: DataFrame) -> DataFrame:
    """The exchange request body of each outbox row."""
    body = F.to_json(
        F.struct(
            F.array(F.struct(F.col("provider_id").alias("id"), F.col("dataset").alias("name"),
                             F.struct(F.col("dataset").alias("data_ref_id")).alias("meta"))).alias("participants"),
            F.create_map(F.col("parameter"), F.col("value")).alias("parameters"),
            F.array(F.struct(F.col("on_behalf_of").alias("id"))).alias("on_behalf_of"),
        )
    )
    return outbox.withColumn("request_json", body)
