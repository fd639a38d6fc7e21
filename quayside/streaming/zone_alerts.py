"""Zone alerts as a stream: each batch of pushed positions is judged against what came before.

Three tables are kept under ``out_dir``: ``fixes`` (every watched fix once), ``last`` (each
vessel's latest fix) and ``alerts`` (the verdict on every fix in a zone). A batch in order needs
only ``last``. Where a fix lands late, the later fixes of its vessel are judged anew from
``fixes``, so the alerts do not depend on how the stream is cut or on the order of landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.latest import keep_last
from quayside.operators.zone_alerts import ALERT_COLUMNS, VESSEL, watched_fixes, zone_entries
from quayside.plans.storage import append_new_rows, read_stored
from quayside.sources import messages as ms
from quayside.streaming.jobs import publish_latest, read_latest_state

VERDICT_COLUMNS = [*ALERT_COLUMNS, "entered", "revision"]


def start_zone_alerts(stream: DataFrame, tenants: DataFrame, watched: DataFrame, zones: DataFrame, out_dir: str,
                      checkpoint: str, available_now: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Judge pushed positions of ``watched`` vessels (tenant_id, imo) as they arrive.

    A replayed batch finds its fixes stored and writes the same verdicts again. Vessels that
    are watched only later are judged from then on.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        positions = ms.flatten_positions(ms.classify_messages(batch, tenants))
        fixes = watched_fixes(positions, watched, zones).persist()
        try:
            append_new_rows(fixes, f"{out_dir}/fixes", ["seq"], (), "received_at")
            verdicts = _judge(fixes, out_dir).where(F.col("zone_id").isNotNull()).withColumn("revision", F.lit(batch_id))
            publish_latest(verdicts.select(*VERDICT_COLUMNS), f"{out_dir}/alerts", ["seq"], ["revision"], batch_id, compact_every)
            publish_latest(keep_last(fixes, VESSEL, [F.col("seq")]), f"{out_dir}/last", VESSEL, ["seq"], batch_id, compact_every)
        finally:
            fixes.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _judge(fixes: DataFrame, out_dir: str) -> DataFrame:
    """Verdicts on ``fixes`` and on all stored fixes of their vessels that follow them."""
    spark = fixes.sparkSession
    first = fixes.groupBy(*VESSEL).agg(F.min("seq").alias("first"))
    known = fixes
    if read_stored(spark, f"{out_dir}/last/updates") is not None:
        last = read_latest_state(spark, f"{out_dir}/last", VESSEL, ["seq"], fixes.columns).join(first, VESSEL)
        known = known.unionByName(last.drop("first"))
        late = last.where("seq >= first").select(*VESSEL)
        if not late.isEmpty():
            stored = read_stored(spark, f"{out_dir}/fixes", fixes.schema)
            known = known.unionByName(stored.join(late, VESSEL, "left_semi").select(*fixes.columns))
    return zone_entries(known.dropDuplicates(["seq"])).join(first, VESSEL).where("seq >= first")


def read_zone_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert once, by the newest verdict on its fix."""
    verdicts = read_latest_state(spark, f"{out_dir}/alerts", ["seq"], ["revision"], VERDICT_COLUMNS)
    return verdicts.where("entered").select(*ALERT_COLUMNS)
