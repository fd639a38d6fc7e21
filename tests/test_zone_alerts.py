"""Zone alerts: the same table however the stream of positions is cut, ordered or repeated."""

import random
import tempfile

import pytest

from quayside.operators.zone_alerts import watched_by_tenant, zone_entries
from quayside.plans.geo_sql import ZONE_ENTRY_ALERTS_SQL
from tests.compare import duck


@pytest.mark.parametrize("span", [1, 7, 100_000])
def test_entries_equal_a_walk_through_each_vessels_fixes(spark, span):
    rng = random.Random(5)
    fixes = [(rng.randrange(2), seq, rng.randrange(3), rng.choice([None, 1, 1, 2])) for seq in rng.sample(range(200), 90)]
    last, expected = {}, {}
    for tenant, seq, imo, zone in sorted(fixes, key=lambda f: f[1]):
        before = last.get((tenant, imo))
        expected[seq] = (before and f"zone {before}", zone is not None and zone != before)
        last[tenant, imo] = zone
    rows = [(*f, f[3] and f"zone {f[3]}") for f in fixes]
    found = zone_entries(spark.createDataFrame(rows, "tenant_id long, seq long, imo long, zone_id long, zone string"), span)
    assert {r["seq"]: (r["previous_zone"], r["entered"]) for r in found.collect()} == expected
