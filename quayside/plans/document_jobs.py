"""Jobs over landed trade CSV files and exchange configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import documents as docs
from quayside.operators.deliveries import delivery_evidence
from quayside.operators.exchange import participant_directory
from quayside.operators.tracks import boat_vessel_meetings
from quayside.session import new_work_dir
from quayside.sources import responses as rs
from quayside.sources.documents import read_trade_documents
from quayside.tables import Tables

DEFAULT_PACKAGE_ID = "package-1"


def read_trade_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_trade_documents(Tables(spark, base_dir).trade_files)


def classify_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.classify_documents(Tables(spark, base_dir).trade_files)


def coerce_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.coerce_values(Tables(spark, base_dir).trade_files)


def bunker_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.bunker_ledger(Tables(spark, base_dir).trade_files)


def delivery_evidence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bunker delivery note with the tracked boats that were alongside its vessel then."""
    t = Tables(spark, base_dir)
    positions = rs.read_positions(t.responses)
    meetings = boat_vessel_meetings(rs.read_tracker_fixes(t.responses), positions)
    return delivery_evidence(docs.delivery_notes(t.trade_files), meetings, positions)


def nest_dotted_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.nest_dotted_columns(Tables(spark, base_dir).trade_files)


def prune_empty_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.prune_empty(Tables(spark, base_dir).trade_files)


def recipient_of(directory: DataFrame, config_id: int | None, participant: str | None) -> DataFrame:
    """One-row DataFrame with the recipient of ``participant`` in ``config_id``.

    Defaults: the lowest config id, and its participant with the lowest name.
    An unknown participant gives no row.
    """
    d = directory
    if config_id is None:
        d = d.join(d.agg(F.min("config_id").alias("config_id")), "config_id", "left_semi")
    else:
        d = d.where(F.col("config_id") == F.lit(config_id))
    if participant is None:
        return d.orderBy(F.col("name")).limit(1).select("recipient_id")
    return d.where(F.col("name") == F.lit(participant)).select("recipient_id")


def build_push_envelopes_job(
    spark: SparkSession,
    base_dir: str,
    config_id: int | None = None,
    participant: str | None = None,
    package_id: str = DEFAULT_PACKAGE_ID,
) -> DataFrame:
    """Push messages for every data row of accepted files, written to an outbox by type.

    Rejected files are written next to the outbox with their reason.
    """
    t = Tables(spark, base_dir)
    recipient = recipient_of(participant_directory(t.exchange_configs), config_id, participant)
    envelopes = docs.push_envelopes(t.trade_files, recipient, package_id)
    work = new_work_dir(spark, "push-outbox")
    envelopes.write.partitionBy("doc_type").parquet(f"{work}/outbox")
    docs.rejected_files(t.trade_files).write.parquet(f"{work}/rejected")
    return spark.read.schema(envelopes.schema).parquet(f"{work}/outbox").select("path", "row_no", "doc_type", "envelope_json")
