"""Trade-document jobs against a plain-Python brute-force reading of the same files."""

import csv
import io
import json
import re

import duckdb
import pytest

from quayside.operators import documents as docs
from quayside.sources.documents import read_trade_documents
from tests.conftest import data_root

SIGNATURES = {v: k for k, v in docs.DOCUMENT_TYPES.items()}


def files(folder):
    return duckdb.sql(f"SELECT path, content FROM read_parquet('{data_root()}/{folder}/trade_files.parquet')").fetchall()


def brute_classify(path, content):
    header = next(csv.reader(io.StringIO(content, newline="")), [])
    kind = SIGNATURES.get(tuple(header[:2]))
    prefixes = {".".join(n.split(".")[:k]) for n in header for k in range(1, len(n.split(".")))}
    if not path.endswith(".csv"):
        reason = "not_csv"
    elif kind is None:
        reason = "unknown_type"
    elif any(n in prefixes for n in header):
        reason = "leaf_and_parent"
    else:
        reason = None
    return header, kind, reason


def brute_value(cell, numeric):
    t = cell.strip(" \t\n\r\f\v")
    if numeric:
        if "." in cell and re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return float(t)
        if "." not in cell and re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
            return int(t)
    if cell == "TRUE":
        return True
    if cell == "FALSE":
        return False
    return cell


def brute_docs(folder):
    out = {}
    for path, content in files(folder):
        header, kind, reason = brute_classify(path, content)
        if reason is not None:
            continue
        numeric = set(docs.NUMERIC_FIELDS[kind])
        for row_no, rec in enumerate(list(csv.reader(io.StringIO(content, newline="")))[1:], start=1):
            fields = {}
            for i, name in enumerate(header):
                if i < len(rec):
                    fields[name] = brute_value(rec[i], name in numeric)
            out[(path, row_no)] = fields
    return out


def nest(fields, prune):
    root = {}
    for name, value in fields.items():
        parts = name.split(".")
        node = root
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        if not (prune and value == ""):
            node[parts[-1]] = value

    def wrap(node):
        return [{k: wrap(v) if isinstance(v, dict) else v for k, v in node.items()}]

    return wrap(root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classification(spark, folder):
    t = spark.read.parquet(f"{data_root()}/{folder}/trade_files.parquet")
    got = {r.path: (r.doc_type, r.reason, r.accepted) for r in docs.classify_documents(t).collect()}
    want = {}
    for path, content in files(folder):
        _, kind, reason = brute_classify(path, content)
        want[path] = (kind, reason, reason is None)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cells_values_nesting_and_pruning(spark, folder):
    t = spark.read.parquet(f"{data_root()}/{folder}/trade_files.parquet")
    want = brute_docs(folder)
    coerced = {}
    for r in docs.coerce_values(t).collect():
        coerced.setdefault((r.path, r.row_no), {})[r.field] = json.loads(r.value_json)
    assert coerced == {k: v for k, v in want.items() if v}
    nested = {(r.path, r.row_no): json.loads(r.doc_json) for r in docs.nest_dotted_columns(t).collect()}
    assert nested == {k: nest(v, False) for k, v in want.items()}
    pruned = {(r.path, r.row_no): json.loads(r.pruned_json) for r in docs.prune_empty(t).collect()}
    assert pruned == {k: nest(v, True) for k, v in want.items()}


def test_cells_keep_every_column_and_short_records(spark):
    t = spark.read.parquet(f"{data_root()}/odd/trade_files.parquet")
    got = sorted((r.path, r.row_no, r.column_no, r.field, r.value) for r in read_trade_documents(t).collect())
    want = []
    for path, content in files("odd"):
        if not path.endswith(".csv"):
            continue
        recs = list(csv.reader(io.StringIO(content, newline="")))
        if not recs:
            continue
        for row_no, rec in enumerate(recs[1:], start=1):
            for i, name in enumerate(recs[0]):
                want.append((path, row_no, i + 1, name, rec[i] if i < len(rec) else None))
    assert got == sorted(want)


def test_envelopes_wrap_each_row_and_drop_empty_members(spark):
    t = spark.read.parquet(f"{data_root()}/sf0.001/trade_files.parquet")
    none = spark.createDataFrame([(None,)], "recipient_id string")
    rows = docs.push_envelopes(t, none, "").collect()
    assert rows
    env = json.loads(rows[0].envelope_json)
    assert env["participants"] == [{}] and "parent_node_id" not in env and env["parent_node_type"] == "PACKAGE"
    absent = spark.createDataFrame([], "recipient_id string")
    assert docs.push_envelopes(t, absent, "k").count() == 0


def test_a_lone_carriage_return_stays_inside_its_cell(spark):
    # Made-up file: a lone CR inside an unquoted cell, CRLF and LF record ends.
    content = "bsc_vessel_nm,bsc_confirmation_no\r\nA\rB,C1\nD,C2\r\n"
    t = spark.createDataFrame([("/x/a.csv", None, content)], "path string, modified_at timestamp, content string")
    got = sorted((r.row_no, r.field, r.value) for r in read_trade_documents(t).collect())
    assert got == [(1, "bsc_confirmation_no", "C1"), (1, "bsc_vessel_nm", "A\rB"),
                   (2, "bsc_confirmation_no", "C2"), (2, "bsc_vessel_nm", "D")]


def one_file(spark, content):
    return spark.createDataFrame([("/x/a.csv", None, content)], "path string, modified_at timestamp, content string")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("last", [True, False])
def test_quotes_and_line_ends_are_read_as_the_csv_module_reads_them(spark, end, last):
    # Made-up cells: quotes, separators and line breaks inside quotes, quotes inside plain cells.
    records = [["bsc_vessel_nm", "bsc_confirmation_no", "c"], ['"a, ""b""\r\nc\n"', '""', ""], ["", 'x"y"', '"z"t'], ['" "', "ü,", '"' + '""' * 20_000 + '"'], [",,"]]
    content = end.join(",".join(r) for r in records) + (end if last else "")
    want = list(csv.reader(io.StringIO(content, newline="")))
    df = read_trade_documents(one_file(spark, content))
    got = {(r.row_no, r.column_no): r.value for r in df.collect()}
    assert got == {(n, i + 1): rec[i] if i < len(rec) else None for n, rec in enumerate(want) if n for i in range(3)}
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_a_blank_line_is_a_record_with_one_empty_cell(spark):
    content = "bsc_vessel_nm,bsc_confirmation_no\r\n\r\nA,C1\n\n"
    files_ = one_file(spark, content)
    assert [(r.row_no, r.field, r.value_json) for r in docs.coerce_values(files_).where("row_no <> 2").orderBy("row_no").collect()] == [
        (1, "bsc_vessel_nm", '""'), (3, "bsc_vessel_nm", '""')]
    assert json.loads(docs.nest_dotted_columns(files_).where("row_no = 1").first().doc_json) == [{"bsc_vessel_nm": ""}]
    assert json.loads(docs.prune_empty(files_).where("row_no = 3").first().pruned_json) == [{}]


def brute_ledger(folder):
    out = {}
    for path, content in files(folder):
        header, kind, reason = brute_classify(path, content)
        if reason is not None or kind not in docs.BUNKER_CELLS:
            continue
        imo_field, qty_field = docs.BUNKER_CELLS[kind]
        for rec in list(csv.reader(io.StringIO(content, newline="")))[1:]:
            cell = dict(zip(header, rec + [None] * len(header)))
            imo = (cell.get(imo_field) or "").strip(" ")
            qty = brute_value(cell[qty_field], True) if cell.get(qty_field) is not None else None
            row = out.setdefault(int(imo) if re.fullmatch("[0-9]{7}", imo) else None, [0, [], 0, [], 0])
            at = 0 if kind == "bunkering_sales_confirmation" else 2
            row[at] += 1
            if isinstance(qty, (int, float)) and not isinstance(qty, bool):
                row[at + 1].append(qty)
            else:
                row[4] += 1
    return {imo: [c, sum(cq) if cq else None, d, sum(dq) if dq else None, u] for imo, (c, cq, d, dq, u) in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bunker_ledger_covers_every_document(spark, folder):
    t = spark.read.parquet(f"{data_root()}/{folder}/trade_files.parquet")
    want = brute_ledger(folder)
    got = {r.imo: list(r)[1:] for r in docs.bunker_ledger(t).collect()}
    assert set(got) == set(want) and len(want) > 1
    for imo, row in want.items():
        assert got[imo] == pytest.approx(row), imo


def test_bunker_quantities_that_are_no_numbers(spark):
    # Made-up confirmations: one exponent, one blank, one short row, and a padded vessel id.
    content = "bsc_vessel_nm,bsc_confirmation_no,bsc_imo_no,bsc_grade_quantities.bsc_goods_qty\na,1, 9000001 ,1e3\na,2,9000001,\na,3\na,4,900000,2.5\na,5,9000001,007\n"
    assert {tuple(r) for r in docs.bunker_ledger(one_file(spark, content)).collect()} == {(9000001, 3, 7.0, 0, None, 2), (None, 2, 2.5, 0, None, 1)}
