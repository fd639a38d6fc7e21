"""When a vessel that a tenant watches enters an anchorage, by its pushed positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.rules import normalized_email
from quayside.operators.geo import place_in_zones
from quayside.operators.spread import join_spread
from quayside.operators.watchlist import parse_watchlist, watchlists
from quayside.sources.messages import tenant_owners

VESSEL = ["tenant_id", "imo"]
ALERT_COLUMNS = ["tenant_id", "seq", "received_at", "imo", "name", "fix_time", "lat", "lon", "zone", "previous_zone"]


def watched_by_tenant(watch_requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each tenant's watched ids (tenant_id, imo), from all requests sent from its addresses."""
    requests = watch_requests.withColumn("_email_key", normalized_email(F.col("email")))
    owned = join_spread(requests, tenant_owners(tenants), ["_email_key"], "inner", by=["request_id"])
    return watchlists(parse_watchlist(watch_requests)).join(owned.select("request_id", "tenant_id"), "request_id").select(*VESSEL).distinct()


def watched_fixes(positions: DataFrame, watched: DataFrame, zones: DataFrame) -> DataFrame:
    """Pushed ``positions`` of ``watched`` vessels with the zone that each lies in, once per seq.

    Positions without an id or a coordinate are passed over.
    """
    located = positions.where("imo is not null and lat is not null and lon is not null").select(*ALERT_COLUMNS[:8])
    return place_in_zones(join_spread(located, watched, VESSEL, "left_semi", by=["seq"]), zones).dropDuplicates(["seq"])


def zone_entries(fixes: DataFrame, span: int = 100_000) -> DataFrame:
    """``fixes`` with the zone of the vessel's previous one by ``seq``, and whether it ``entered``.

    A fix enters a zone when the previous one lay in another zone, in none, or does not exist.
    Fixes are compared within spans of ``seq``, and each span takes over the vessel's last fix
    of the earlier ones, so no task holds more than ``span`` fixes of a busy vessel.
    """
    place = F.struct("seq", "zone_id", "zone")
    rows = fixes.withColumn("span", F.floor(F.col("seq") / span))
    earlier = Window.partitionBy(*VESSEL).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*VESSEL, "span").agg(F.max(place).alias("last")).select(*VESSEL, "span", F.max("last").over(earlier).alias("last_before"))
    in_span = Window.partitionBy(*VESSEL, "span").orderBy("seq")
    before = F.coalesce("before", "last_before")
    entered = F.col("zone_id").isNotNull() & ~before["zone_id"].eqNullSafe(F.col("zone_id"))
    return rows.withColumn("before", F.lag(place).over(in_span)).join(ends, [*VESSEL, "span"]).select(
        *fixes.columns, before["zone"].alias("previous_zone"), entered.alias("entered"))
