"""Quality reports against exact brute-force answers."""

import datetime as dt
import math


from quayside.plans import message_jobs, message_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root


def test_quarantine_daily_matches_sql(spark):
    base = f"{data_root()}/odd"
    assert_same(message_jobs.quarantine_daily_job(spark, base), duck(base), message_sql.QUARANTINE_DAILY_SQL)


def _rank_value(values, p):
    """Smallest value v with at least p of all values <= v (exact for small groups)."""
    xs = sorted(values)
    k = max(1, math.ceil(p * len(xs)))
    return xs[k - 1]


def test_position_lag_daily_matches_exact_quantiles(spark):
    base = f"{data_root()}/sf0.001"
    got = {(r.feed, r.day): r for r in message_jobs.position_lag_daily_job(spark, base).collect()}
    from quayside.sources import responses as rs

    resp = spark.read.parquet(f"{base}/responses.parquet")
    lags = {}
    for r in rs.read_positions(resp).where("fix_time is not null").collect():
        fix = r.fix_time - dt.timedelta(hours=8)
        landed = r.received_at
        lags.setdefault(("authority_position", landed.date()), []).append((landed - fix).total_seconds() / 60)
    for r in rs.read_ais(resp, with_landing=True).where("fix_time_utc is not null").collect():
        landed = r.received_at
        lags.setdefault(("ais", landed.date()), []).append((landed - r.fix_time_utc).total_seconds() / 60)
    assert set(got) == set(lags)
    for key, values in lags.items():
        row = got[key]
        assert row.fixes == len(values)
        assert abs(row.max_lag_minutes - max(values)) < 1 / 60 + 1e-9
        assert abs(row.p50_lag_minutes - _rank_value(values, 0.5)) < 1 / 60 + 1e-9
        assert abs(row.p95_lag_minutes - _rank_value(values, 0.95)) < 1 / 60 + 1e-9
