"""Results do not depend on the session time zone."""

import datetime as dt

import pytest

from quayside.plans import message_jobs, vessel_jobs
from tests.conftest import data_root

JOBS = {
    "feed_health_hourly": lambda s, b: vessel_jobs.feed_health_hourly_job(s, b),
    "read_positions": lambda s, b: vessel_jobs.read_positions_job(s, b),
    "pull_dates": lambda s, b: message_jobs.pull_dates_job(s, b),
    "normalize_iso_times": lambda s, b: message_jobs.normalize_iso_times_job(s, b),
    "position_lag_daily": lambda s, b: message_jobs.position_lag_daily_job(s, b),
    "quarantine_daily": lambda s, b: message_jobs.quarantine_daily_job(s, b),
    "filter_horizon": lambda s, b: vessel_jobs.filter_horizon_job(s, b, as_of=dt.datetime(2025, 6, 10)),
    "fleet_pictures_by_request": lambda s, b: vessel_jobs.fleet_pictures_by_request_job(s, b),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_another_time_zone(spark, name):
    base = f"{data_root()}/sf0.001"
    before = sorted(map(str, JOBS[name](spark, base).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(str, JOBS[name](spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
