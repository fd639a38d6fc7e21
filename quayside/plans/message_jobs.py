"""Jobs over pushed messages, tenants, sign-ups and the exchange, plus the stored tables.

Streaming jobs run their stream over the folder's table with an ``availableNow`` trigger
into a new folder under the session's checkpoint root, then return the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.rules import PORT_OFFSET_HOURS, shift_hours
from quayside.operators import exchange, latest, port_calls, positions, tenants as tn, watchlist
from quayside.plans.storage import append_new_rows, overwrite_partition, read_stored
from quayside.session import new_work_dir
from quayside.sources import messages as ms
from quayside.sources import responses as rs
from quayside.streaming import jobs as sj
from quayside.tables import Tables

DEFAULT_PROVIDER = "default-provider"


def flatten_records_job(
    spark: SparkSession, base_dir: str, dataset: str = ms.CURRENT_POSITION, hoist: str | None = "vessel_particulars"
) -> DataFrame:
    """Every payload item of loadable messages of one dataset, flattened to columns.

    The first item of the ``hoist`` list (the vessel particulars) comes first, unprefixed.
    """
    from quayside.operators.flatten import flatten_records

    t = Tables(spark, base_dir)
    classified = ms.classify_messages(t.messages, t.tenants)
    items = ms.loadable(classified, dataset).select(
        "seq", F.posexplode(F.col("payload")).alias("pos", "item")
    ).dropDuplicates(["seq", "pos"])
    return flatten_records(items, "item", ["seq", "pos"], hoist)


def route_tenants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ms.route_tenants(t.messages, t.tenants)


def message_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ms.message_quarantine(t.messages, t.tenants)


def normalize_iso_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ms.normalize_iso_times(t.messages, t.tenants)


def _ingest_stream(spark: SparkSession, base_dir: str, table: str, columns: list[str]) -> DataFrame:
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, f"ingest-{table}")
    stream = sj.message_stream(spark, base_dir, glob="messages.parquet")
    q = sj.start_message_ingest(stream, t.tenants, f"{work}/tables", f"{work}/checkpoint", tables=[table])
    q.awaitTermination()
    return sj.read_ingest_table(spark, f"{work}/tables", table, columns)


def ingest_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest_stream(spark, base_dir, "positions", ms.POSITION_COLUMNS)


def ingest_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest_stream(spark, base_dir, "movements", ms.MOVEMENT_COLUMNS)


def ingest_pilotage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest_stream(spark, base_dir, "pilotage", ms.PILOTAGE_COLUMNS)


def ingest_due_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ingest_stream(spark, base_dir, "due_arrivals", ms.DUE_COLUMNS)


def stream_latest_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "latest-pushed-positions")
    rows = sj.latest_position_rows(sj.table_stream(spark, base_dir, "messages"), t.tenants)
    q = sj.start_latest_state(rows, ["tenant_id", "imo"], ["seq"], f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return sj.read_latest_state(spark, f"{work}/state", ["tenant_id", "imo"], ["seq"], positions.LATEST_POSITION_COLUMNS)


def positions_with_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    classified = ms.classify_messages(t.messages, t.tenants)
    latest_p = positions.latest_pushed_positions(ms.flatten_positions(classified))
    moves = ms.flatten_movements(classified).dropDuplicates(["seq"])
    return positions.positions_with_movements(latest_p, moves)


def refresh_tenant_snapshot_job(
    spark: SparkSession, base_dir: str, tenant_id: int | None = None, cutoff: dt.datetime | None = None
) -> DataFrame:
    """Store all pushed positions by tenant, then refresh one tenant from ``cutoff`` on.

    Defaults: the lowest tenant id that has positions, and a cutoff seven days before the
    latest landing. Both are single values taken from the data.
    """
    t = Tables(spark, base_dir)
    rows = ms.ingest_positions(t.messages, t.tenants)
    work = new_work_dir(spark, "tenant-positions")
    path = f"{work}/positions"
    rows.write.partitionBy("tenant_id").parquet(path)
    stored = read_stored(spark, path, rows.schema)
    first_tenant, last_landing = stored.agg(F.min("tenant_id"), F.max(F.unix_seconds("received_at"))).first()
    tenant_id = first_tenant if tenant_id is None else tenant_id
    if tenant_id is None:
        return stored.select(*ms.POSITION_COLUMNS)
    if cutoff is None:
        # Exactly seven times 24 hours before the latest landing, in epoch seconds.
        since = F.unix_seconds(F.col("received_at")) >= F.lit(last_landing - 7 * 86400)
    else:
        since = F.col("received_at") >= F.lit(cutoff)
    batch = rows.where((F.col("tenant_id") == F.lit(tenant_id)) & since)
    refresh_tenant_snapshot(spark, path, rows.schema, tenant_id, batch)
    return read_stored(spark, path, rows.schema).select(*ms.POSITION_COLUMNS)


def refresh_tenant_snapshot(spark: SparkSession, path: str, schema, tenant_id: int, batch: DataFrame) -> None:
    """Replace tenant ``tenant_id``'s stored rows by ``batch``; an empty batch empties it.

    The batch is materialized first, because it may be read from the very table being
    overwritten.
    """
    frozen = _materialize(spark, batch)
    overwrite_partition(spark, path, schema, "tenant_id", tenant_id, frozen)


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    work = new_work_dir(spark, "refresh-batch")
    df.write.parquet(work)
    return spark.read.schema(df.schema).parquet(work)


def register_tenants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-up outcomes; added sign-ups are appended to a stored tenant table.

    The stored table starts as the folder's tenants. A second run over the same sign-ups
    finds every address already registered and adds nothing.
    """
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "tenants")
    path = f"{work}/tenants"
    t.tenants.write.parquet(path)
    stored = spark.read.parquet(path)
    outcomes = tn.registration_outcomes(t.signups, stored)
    added = tn.new_tenants(outcomes, stored, signups=t.signups)
    append_new_rows(added.select(*stored.columns), path, ["tenant_id"])
    return outcomes


def pull_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return exchange.pull_dates(Tables(spark, base_dir).watch_requests)


def participant_directory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return exchange.participant_directory(Tables(spark, base_dir).exchange_configs)


def pull_request_outbox_job(spark: SparkSession, base_dir: str, default_provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Data requests of every routed watch request, also written to an outbox by dataset."""
    t = Tables(spark, base_dir)
    wl = watchlist.watchlists(watchlist.parse_watchlist(t.watch_requests))
    outbox = exchange.pull_request_outbox(t.watch_requests, wl, t.tenants, default_provider)
    work = new_work_dir(spark, "pull-outbox")
    requests = exchange.request_json(outbox)
    requests.write.partitionBy("dataset").parquet(f"{work}/outbox")
    return spark.read.schema(requests.schema).parquet(f"{work}/outbox").select(*outbox.columns)


def load_position_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land usable position answers in a stored table; failed answers go to a side table.

    Loading the same answers again adds nothing (see ``load_position_table``).
    """
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "position-table")
    load_position_table(t.responses, f"{work}/positions", f"{work}/failed")
    return spark.read.parquet(f"{work}/positions").select(*rs.POSITION_COLUMNS)


def load_position_table(responses: DataFrame, table_path: str, failed_path: str) -> None:
    labelled = rs.with_label(responses.where(F.col("feed") == F.lit(rs.AUTHORITY_POSITION)))
    failed = labelled.where(F.col("label") != F.lit(rs.OK)).select("seq", "feed", "key", "status", "label", "received_at")
    append_new_rows(failed, failed_path, ["seq"], (), "received_at")
    append_new_rows(rs.read_positions(responses), table_path, ["seq"], (), "received_at")


DECLARATION_TABLE_COLUMNS = [
    "seq", "pos", "received_at", "imo", "name", "call_sign", "flag", "location", "grid",
    "purpose_labels", "agent", "reported_arrival",
]


def load_declaration_table(responses: DataFrame, table_path: str) -> None:
    from quayside.functions.purpose import purpose_labels

    picks = latest.pick_per_response(rs.read_declarations(responses))
    rows = picks.withColumn("purpose_labels", purpose_labels(F.col("purpose"))).select(*DECLARATION_TABLE_COLUMNS)
    append_new_rows(rows, table_path, ["seq"], (), "received_at")


def load_vessel_tables(spark: SparkSession, base_dir: str, store: str) -> None:
    """Load answers that landed since the last call into the position and declaration tables of
    ``store``. The stream's checkpoint there marks the files that are loaded, so they are not
    read again, and a call that was cut off is made good by the next one."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_position_table(batch, f"{store}/positions", f"{store}/failed")
        load_declaration_table(batch, f"{store}/declarations")

    # A file stream takes a single file only through a pattern; a folder of files fits it as well.
    writer = sj.response_stream(spark, f"{base_dir}/responses.parquet*").writeStream.foreachBatch(write_batch)
    writer.option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start().awaitTermination()


def load_declaration_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "declaration-table")
    load_declaration_table(t.responses, f"{work}/declarations")
    return spark.read.parquet(f"{work}/declarations").select(*DECLARATION_TABLE_COLUMNS)


def _latest_from_responses(spark, base_dir, name, reader, keys, order, columns):
    work = new_work_dir(spark, name)
    stream = sj.table_stream(spark, base_dir, "responses")
    rows = reader(stream)
    if "imo" in keys:
        rows = rows.where(F.col("imo").isNotNull())
    else:
        rows = rows.where(F.col("imei").isNotNull() & (F.col("imei") != F.lit("")))
    q = sj.start_latest_state(rows, keys, order, f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return sj.read_latest_state(spark, f"{work}/state", keys, order, columns)


def stream_latest_authority_fixes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest_from_responses(
        spark, base_dir, "latest-authority-fixes", rs.read_positions, ["imo"], ["seq"], rs.POSITION_COLUMNS
    )


TRACKER_COLUMNS = ["seq", "pos", "imei", "device_name", "lat", "lon", "direction", "fix_time"]


def stream_latest_tracker_fixes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest_from_responses(
        spark, base_dir, "latest-tracker-fixes", rs.read_tracker_fixes, ["imei"], ["seq", "pos"], TRACKER_COLUMNS
    )


def stream_position_landing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "position-landing")
    stream = sj.table_stream(spark, base_dir, "responses")
    q = sj.start_position_landing(stream, f"{work}/tables", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/tables/positions").select(*rs.POSITION_COLUMNS)


def quarantine_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected pushed messages per sender address, UTC day and reason."""
    from quayside.operators.quality import quarantine_daily

    t = Tables(spark, base_dir)
    c = ms.classify_messages(t.messages, t.tenants)
    rejected = c.where(F.col("reason").isNotNull()).select("seq", "email", "reason", "received_at").dropDuplicates(["seq"])
    return quarantine_daily(rejected)


def position_lag_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late authority and transponder fixes land, per feed and UTC day."""
    from quayside.operators.quality import position_lag_daily

    t = Tables(spark, base_dir)
    return position_lag_daily(rs.read_positions(t.responses), rs.read_ais(t.responses, with_landing=True))


def _ship_forecasts(responses: DataFrame) -> DataFrame:
    return rs.read_ais(responses, with_landing=True).withColumn("eta_ais", shift_hours(F.col("eta_utc"), PORT_OFFSET_HOURS))


def eta_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The authority's and the ship's last arrival forecasts, scored against real arrivals."""
    t = Tables(spark, base_dir)
    return port_calls.eta_accuracy(
        ms.ingest_movements(t.messages, t.tenants), rs.read_arrivals(t.responses, with_landing=True), _ship_forecasts(t.responses))


def eta_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a vessel's announced arrival time, by the authority and by the ship."""
    resp = Tables(spark, base_dir).responses
    return port_calls.eta_changes(rs.read_arrivals(resp, with_landing=True), _ship_forecasts(resp))


def port_stays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each vessel stayed in port: its arrivals with the departures that followed."""
    t = Tables(spark, base_dir)
    return port_calls.port_stays(ms.ingest_movements(t.messages, t.tenants))


def port_call_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything pushed about each tenant's vessels as one timeline of port-call events."""
    t = Tables(spark, base_dir)
    return port_calls.port_call_timeline(
        ms.ingest_due_arrivals(t.messages, t.tenants), ms.ingest_movements(t.messages, t.tenants), ms.ingest_pilotage(t.messages, t.tenants))
