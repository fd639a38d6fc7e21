"""Jobs whose input has nothing for them, and trade files of unusual shape."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.documents import classify_documents
from quayside.operators.latest import declaration_history
from quayside.plans import document_jobs
from quayside.sources.documents import read_trade_documents
from quayside.sources.responses import triage_responses

FILES = "path string, modified_at timestamp, content string"


def files(spark, *contents):
    return spark.createDataFrame([(f"{i}.csv", None, c) for i, c in enumerate(contents)], FILES)


def test_long_cells_and_headers_are_read_whole(spark):
    cell = "x" * 200_000
    found = read_trade_documents(files(spark, f"a,b\r\n{cell},1\r\n")).collect()
    assert {(r.field, r.value) for r in found} == {("a", cell), ("b", "1")}
    header = '"a",' + ",".join(f"name{i}" for i in range(150_000)) + ",x,x.y"
    assert len(header) > 1 << 20
    assert classify_documents(files(spark, header + "\n")).count() == 1


def test_carriage_return_is_no_part_of_the_last_header_name(spark, odd_dir):
    first_two = F.substring_index(F.substring_index(F.translate("content", "\r", ""), "\n", 1), ",", 2)
    known = spark.read.parquet(f"{odd_dir}/trade_files.parquet").where("path like '%.csv'").select("path", "modified_at", first_two.alias("head"))
    kinds = [
        {str(r) for r in classify_documents(known.select("path", "modified_at", F.concat("head", F.lit(end)).alias("content"))).collect()}
        for end in ("\n", "\r\n")
    ]
    assert kinds[0] == kinds[1] and any("accepted=True" in k for k in kinds[0])


def test_absent_participant_gives_no_messages(spark, small_dir):
    found = document_jobs.build_push_envelopes_job(spark, small_dir, participant="nobody of this name")
    assert found.columns == ["path", "row_no", "doc_type", "envelope_json"] and found.count() == 0


def test_nan_is_no_json(spark):
    rows = [(i, "ais", "1", 200, body, dt.datetime(2025, 6, 1)) for i, body in enumerate(["[NaN]", "[Infinity]"])]
    schema = "seq bigint, feed string, key string, status int, body string, received_at timestamp"
    assert {r.label for r in triage_responses(spark.createDataFrame(rows, schema)).collect()} == {"malformed"}


def test_declaration_history_marks_changes_between_stored_records(spark):
    day = [dt.datetime(2025, 6, d) for d in range(1, 5)]
    rows = [(1, 0, 9, day[0], "Y", "a"), (2, 0, 9, day[0], "Y", "a"), (2, 1, 9, day[1], "Y", None), (3, 0, 9, day[2], "N", None), (3, 1, 9, None, "N", "b")]
    table = spark.createDataFrame(rows, "seq bigint, pos int, imo bigint, reported_arrival timestamp_ntz, purpose string, agent string")
    table = table.select("*", *[F.lit(None).cast("string").alias(c) for c in ("received_at", "location", "grid")])
    found = [(r.nth, r.seq, r.pos, r.stored, r.purpose_changed, r.agent_changed) for r in declaration_history(table).orderBy("nth").collect()]
    assert found == [(1, 1, 0, True, False, False), (2, 2, 0, False, None, None), (3, 2, 1, True, False, True), (4, 3, 0, True, True, False)]
