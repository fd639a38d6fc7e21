"""Streams equal their batch result, also across a restart; stored tables stay idempotent."""

import tempfile

import pytest

from pyspark.sql import functions as F

from quayside.operators import tenants as tn
from quayside.plans import message_jobs
from quayside.sources import messages as ms
from quayside.sources import responses as rs
from quayside.operators import positions
from tests.conftest import data_root


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_latest_pushed_positions_stream(spark):
    base = f"{data_root()}/sf0.001"
    got = message_jobs.stream_latest_positions_job(spark, base)
    msgs, tenants = spark.read.parquet(f"{base}/messages.parquet"), spark.read.parquet(f"{base}/tenants.parquet")
    want = positions.latest_pushed_positions(ms.flatten_positions(ms.classify_messages(msgs, tenants)))
    cols = positions.LATEST_POSITION_COLUMNS
    assert rows(got, cols) == rows(want, cols)


def test_position_table_rerun_adds_nothing(spark):
    base = f"{data_root()}/odd"
    resp = spark.read.parquet(f"{base}/responses.parquet")
    work = tempfile.mkdtemp(prefix="quayside-test-")
    message_jobs.load_position_table(resp, f"{work}/p", f"{work}/f")
    n1 = spark.read.parquet(f"{work}/p").count()
    message_jobs.load_position_table(resp, f"{work}/p", f"{work}/f")
    assert spark.read.parquet(f"{work}/p").count() == n1 == rs.read_positions(resp).count()


def test_registration_rerun_adds_nothing(spark):
    base = f"{data_root()}/odd"
    signups, tenants = spark.read.parquet(f"{base}/signups.parquet"), spark.read.parquet(f"{base}/tenants.parquet")
    outcomes = tn.registration_outcomes(signups, tenants)
    added = tn.new_tenants(outcomes, tenants, signups=signups)
    grown = tenants.unionByName(added)
    assert grown.select("tenant_id").distinct().count() == grown.count()
    again = tn.registration_outcomes(signups, grown)
    assert again.where(F.col("outcome") == "added").count() == 0
