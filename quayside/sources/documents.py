"""Landed trade CSV files: header and record tokenizing.

Each file is one row of ``trade_files`` with its whole text in ``content``. Cells are parted
by commas and records by LF or CRLF. A cell in double quotes may hold commas, line breaks and
``""`` for a quote. The text is cut into records and the records into cells by two patterns.
Their repeats are possessive, so Java's matcher runs them as loops and neither a long cell
nor one with many quotes can exhaust its stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.jsonshape import with_parsed

# A quoted cell may go on after its closing quote; one that is never closed ends with the text.
_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_CELL_IN_FILE = rf"(?:{_QUOTED}[^,\n]*+|[^,\n]*+)"
_RECORD = rf"{_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+(?:\n|\z)"
_CELL = rf",(?:{_QUOTED}[^,]*+|[^,]*+)"
_INSIDE = r'\A"((?:[^"]++|"")*+)'


def _cell_value(raw: Column) -> Column:
    inside = F.regexp_extract(raw, _INSIDE, 1)
    after = F.substring(raw, F.length(inside) + 3, F.length(raw))
    return F.when(raw.startswith('"'), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)).otherwise(raw)


def record_cells(record: Column) -> Column:
    """The cells of one CSV record. A blank line is a record with one empty cell."""
    text = F.concat(F.lit(","), F.regexp_replace(record, r"\r?\n\z", ""))
    return F.transform(F.regexp_extract_all(text, F.lit(_CELL), F.lit(0)), lambda c: _cell_value(F.substring(c, F.lit(2), F.length(c))))


def csv_header(content: Column) -> Column:
    """The first CSV record of a file: its header names."""
    return record_cells(F.regexp_extract(content, _RECORD, 0))


def csv_files(trade_files: DataFrame) -> DataFrame:
    """Files whose path ends with ``.csv`` exactly (lower case); others are never read."""
    return trade_files.where(F.col("path").endswith(".csv"))


def document_records(files: DataFrame) -> DataFrame:
    """One row per data record: header names, cells (null where a short record ends) and
    a flag marking the last column of each name. Extra cells are dropped. A ``doc_type``
    column of ``files``, when present, is carried onto each record."""
    kind = F.col("doc_type") if "doc_type" in files.columns else F.lit(None).cast("string").alias("doc_type")
    # The end of the text matches as an empty record, which a final line break does not add.
    records = F.filter(F.regexp_extract_all("content", F.lit(_RECORD), F.lit(0)), lambda r: r != F.lit(""))
    cut = with_parsed(files.select("path", "content", kind), records=records, fields=csv_header(F.col("content")))
    last = F.transform("fields", lambda name, i: ~F.array_contains(F.slice("fields", i + 2, F.size("fields")), name))
    rows = cut.select("path", "doc_type", "fields", last.alias("last_of_name"), F.posexplode("records").alias("row_no", "record"))
    rows = with_parsed(rows.where(F.col("row_no") > 0), found=record_cells(F.col("record")))
    return rows.select("path", "row_no", "fields", F.transform("fields", lambda _, i: F.get("found", i)).alias("cells"), "last_of_name", "doc_type")


def read_trade_documents(trade_files: DataFrame) -> DataFrame:
    """One row per data record and header column of each ``.csv`` file."""
    recs = document_records(csv_files(trade_files))
    cells = recs.select(
        "path", "row_no",
        F.posexplode(F.arrays_zip(F.col("fields").alias("field"), F.col("cells").alias("value"))).alias("i", "c"),
    )
    return cells.select(
        "path", "row_no", (F.col("i") + 1).cast("int").alias("column_no"),
        F.col("c.field").alias("field"), F.col("c.value").alias("value"),
    )
