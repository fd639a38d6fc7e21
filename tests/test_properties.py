"""Properties: repartitioning changes nothing, picks are idempotent, found + missing =
watchlist, and column rules agree with plain Python on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.purpose import NO_PURPOSE, PURPOSE_LABELS, purpose_labels
from quayside.functions.rules import imo_from_text, wall_clock
from quayside.operators import latest, watchlist
from quayside.operators.documents import value_json
from quayside.sources import responses as rs
from tests.conftest import data_root

ODD = f"{data_root()}/odd"


def rows(df):
    return sorted(map(str, df.collect()))


def test_latest_picks_survive_repartition_and_are_idempotent(spark):
    resp = spark.read.parquet(f"{ODD}/responses.parquet")
    once = latest.keep_last_positions(rs.read_positions(resp))
    shuffled = latest.keep_last_positions(rs.read_positions(resp.repartition(7, "key")))
    assert rows(once) == rows(shuffled)
    assert rows(latest.keep_last_positions(once)) == rows(once)
    decl = latest.latest_declaration(rs.read_declarations(resp))
    decl_shuffled = latest.latest_declaration(rs.read_declarations(resp.repartition(5)))
    assert rows(decl) == rows(decl_shuffled)


def test_found_and_missing_make_up_each_watchlist(spark):
    resp = spark.read.parquet(f"{ODD}/responses.parquet")
    parsed = watchlist.parse_watchlist(spark.read.parquet(f"{ODD}/watch_requests.parquet"))
    watched = watchlist.watchlists(parsed)
    missing = watchlist.missing_vessels(parsed, resp)
    found = watched.join(watchlist.found_vessels(resp), "imo", "left_semi").select("request_id", "imo")
    assert found.join(missing, ["request_id", "imo"]).count() == 0
    assert rows(found.unionByName(missing)) == rows(watched.select("request_id", "imo"))


# Text built from the characters the rules care about, so the generated cases hit edges.
_TIME_TEXT = st.one_of(
    st.text(alphabet="0123456789-: TZ+.", max_size=30),
    st.builds(
        lambda d, sep, frac, zone: d.strftime("%Y-%m-%d") + sep + d.strftime("%H:%M:%S") + frac + zone,
        st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)),
        st.sampled_from(["T", " ", "t", "  "]),
        st.sampled_from(["", ".9", ".123456", "."]),
        st.sampled_from(["", "Z", "+08:00", "-05:30", "+0800", " "]),
    ),
)


def _py_wall_clock(text):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1) + " " + m.group(2), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=15, deadline=None)
@given(st.lists(_TIME_TEXT, min_size=1, max_size=40))
def test_time_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(wall_clock(F.col("t")).alias("w")).collect()]
    assert got == [_py_wall_clock(t) for t in texts]


def _py_imo(text):
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]{7}", t, flags=re.ASCII) else None


def _py_labels(purpose):
    flags = (purpose or "").split(",")[: len(PURPOSE_LABELS)]
    chosen = [lab for f, lab in zip(flags, PURPOSE_LABELS) if f == "Y"]
    return ", ".join(chosen) if chosen else NO_PURPOSE


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.text(alphabet="0123456789 x٣", max_size=10), min_size=1, max_size=40),
    st.lists(st.one_of(st.none(), st.text(alphabet="YNy, ", max_size=25)), min_size=1, max_size=40),
)
def test_imo_and_purpose_rules_match_python(spark, ids, purposes):
    df = spark.createDataFrame([(t,) for t in ids], "t string")
    assert [r.i for r in df.select(imo_from_text(F.col("t")).alias("i")).collect()] == [_py_imo(t) for t in ids]
    pf = spark.createDataFrame([(p,) for p in purposes], "p string")
    got = [r.l for r in pf.select(purpose_labels(F.col("p")).alias("l")).collect()]
    assert got == [_py_labels(p) for p in purposes]


def _py_value(cell, numeric):
    t = cell.strip(" \t\n\r\f\v")
    if numeric:
        if "." in cell and re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t, flags=re.ASCII):
            return float(t)
        if "." not in cell and re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII) and -(2**63) <= int(t) < 2**63:
            return int(t)
    if cell == "TRUE":
        return True
    if cell == "FALSE":
        return False
    return cell


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="0123456789.eE+- _TRUEFALStrue\"\\", max_size=12), st.booleans()),
                min_size=1, max_size=40))
def test_value_coercion_matches_python(spark, cells):
    import json

    df = spark.createDataFrame(cells, "c string, n boolean")
    got = [json.loads(r.v) for r in df.select(value_json(F.col("c"), F.col("n")).alias("v")).collect()]
    want = [_py_value(c, n) for c, n in cells]
    assert got == want
