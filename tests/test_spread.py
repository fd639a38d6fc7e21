"""Keys that hold a large share of all rows are joined in several tasks."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import geo, watchlist
from quayside.sources import messages as ms


@pytest.fixture
def no_broadcast(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def tasks(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_a_busy_sender_cell_or_vessel_is_no_single_task(spark, no_broadcast):
    busy = spark.range(300).withColumnRenamed("id", "seq")
    sent = busy.select("seq", F.lit(" A@b.example").alias("email"), F.lit("x").alias("dataset"))
    tenants = spark.createDataFrame([(2, "a@b.example"), (1, "a@B.example ")], "tenant_id bigint, email string")
    routed = ms.with_tenant(sent, tenants)
    assert {(r.tenant_id, r.n) for r in routed.groupBy("tenant_id").agg(F.count("*").alias("n")).collect()} == {(1, 300)}
    assert tasks(routed) > 2

    ring = [[0.0, 0.0], [0.01, 0.0], [0.01, 0.01], [0.0, 0.01], [0.0, 0.0]]
    zones = spark.createDataFrame([(5, "Z", ring)], "feature_id bigint, zone string, ring array<array<double>>")
    placed = geo.place_in_zones(busy.select("seq", F.lit(0.005).alias("lon"), F.lit(0.005).alias("lat")), zones)
    assert placed.where("zone = 'Z'").count() == 300
    assert tasks(placed) > 2

    watched = busy.select(F.col("seq").alias("request_id"), F.lit(9000001).cast("long").alias("imo"), F.lit(True).alias("valid"))
    missing = watchlist.not_seen(watched, spark.createDataFrame([(9000002,), (None,)], "imo bigint"))
    assert missing.count() == 300
    assert tasks(missing) > 2
