"""Elements of JSON arrays keep their kind: text that looks like an object is none."""

import json

import pytest
from pyspark.sql import functions as F

from quayside.functions.jsonshape import array_elements
from quayside.plans import vessel_jobs
from quayside.sources import messages as ms


@pytest.mark.parametrize(("body", "elements"), [
    (r'[{"a":1.0},"{\"a\":2}","{\"a\":3}",3,null,"x"]', ['{"a":1.0}', None, None, "3", None, "x"]),
    (r'[{"a":"{\"b\":1}"}, {"c":["{}"]}]', [r'{"a":"{\"b\":1}"}', '{"c":["{}"]}']),
    (r'[{"a":1,"a":2,"b":["{}"]}]', ['{"a":1,"a":2,"b":["{}"]}']),
    ('["{}"', None),
    ('{"a":["{}"]}', None),
    ("[]", []),
])
def test_array_elements(spark, body, elements):
    row = spark.createDataFrame([(body,)], "body string").select(array_elements(F.col("body"))).first()
    assert row[0] == elements


def test_a_text_item_of_a_pushed_message_is_no_object(spark):
    # Made-up messages: the payload's last item is an object, then the same object as a text,
    # then an object whose particulars are a text.
    item = {"vessel_particulars": [{"vessel_nm": "A", "vessel_imo_no": "9000001"}], "vessel_speed": 4.5}
    inner = item | {"vessel_particulars": [json.dumps(item["vessel_particulars"][0])]}
    bodies = [json.dumps({"payload": [x]}) for x in (item, json.dumps(item), inner)]
    columns = "seq bigint, email string, dataset string, body string, received_at timestamp"
    messages = spark.createDataFrame([(i, "a@b.example", ms.CURRENT_POSITION, b, None) for i, b in enumerate(bodies)], columns)
    tenants = spark.createDataFrame([(1, "a@b.example")], "tenant_id bigint, email string")
    rows = {r.seq: (r.name, r.imo, r.speed) for r in ms.ingest_positions(messages, tenants).collect()}
    assert rows == {0: ("A", 9000001, 4.5), 1: (None, None, None), 2: (None, None, 4.5)}


def test_the_map_snapshot_reports_only_vessels_without_a_position(spark, small_dir):
    report = vessel_jobs.vessel_map_snapshot_report(spark, small_dir)
    never = {(r.request_id, r.imo) for r in vessel_jobs.missing_vessels_job(spark, small_dir).collect()}
    first = min(r.request_id for r in spark.read.parquet(f"{small_dir}/watch_requests.parquet").select("request_id").collect())
    found = {(r.request_id, r.imo) for r in report.missing.collect()}
    assert found == {x for x in never if x[0] == first}
    assert not found & {(first, r.imo) for r in report.rows.collect()}
