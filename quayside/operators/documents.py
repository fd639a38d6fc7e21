"""Trade documents: classification, typed JSON values, nesting, pruning and envelopes.

Everything after tokenizing works on the arrays of one record, inside the record's own
row, with Spark's higher-order functions; documents are never regrouped by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.jsonshape import string_literal, with_parsed
from quayside.functions.rules import imo_from_text
from quayside.sources.documents import csv_header, document_records

# Document types by their first two header cells, and each type's numeric fields.
DOCUMENT_TYPES = {
    "bunker_delivery_note": ("bdn_bunker_tanker_seal_no", "bdn_surveyor_seal_no"),
    "bunkering_sales_confirmation": ("bsc_vessel_nm", "bsc_confirmation_no"),
    "sales_invoice_lbs_bunkerbuyer": ("invoice_lbsbb_invoice_dt", "invoice_lbsbb_sales_contract_no"),
}
NUMERIC_FIELDS = {
    "bunker_delivery_note": [
        "bdn_bunker_metering_ticket_no",
        "bdn_gross_tonnage",
        "bdn_customer_feedback",
        "bdn_specified_limit_value",
        "bdn_supplied_product_viscosity",
        "bdn_supplied_product_coq_density",
        "bdn_supplied_product_water_content",
        "bdn_supplied_product_flash_point",
        "bdn_supplied_product_sulphur_content",
        "bdn_supplied_product_metric_tons_delivered",
    ],
    "bunkering_sales_confirmation": [
        "bsc_imo_no",
        "bsc_grade_quantities.bsc_goods_qty",
        "bsc_grade_quantities.bsc_goods_unit_price",
        "bsc_barging_fee",
        "bsc_commission",
    ],
    "sales_invoice_lbs_bunkerbuyer": [
        "invoice_lbsbb_goods_particulars.invoice_goods_qty",
        "invoice_lbsbb_goods_particulars.invoice_goods_unit_price",
    ],
}

_ASCII_BLANKS = r"\A[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
# Marks "a member ended here"; JSON text from to_json never holds a raw U+0001.
_MARK = "\u0001"


def _doc_type(header: Column) -> Column:
    first, second = F.try_element_at(header, F.lit(1)), F.try_element_at(header, F.lit(2))
    expr = F.lit(None).cast("string")
    for name, (a, b) in reversed(list(DOCUMENT_TYPES.items())):
        expr = F.when((first == F.lit(a)) & (second == F.lit(b)), F.lit(name)).otherwise(expr)
    return expr


def _numeric_fields(doc_type: Column) -> Column:
    m = F.create_map(*[x for t, fs in NUMERIC_FIELDS.items() for x in (F.lit(t), F.array(*[F.lit(f) for f in fs]))])
    return F.when(doc_type.isNotNull(), m[doc_type])


def _leaf_and_parent(header: Column) -> Column:
    """True when a header name equals the part before some dot of another name."""

    def prefixes(name: Column) -> Column:
        parts = F.split(name, r"\.", -1)
        n = F.size(parts)
        return F.when(
            n > 1, F.transform(F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "."))
        ).otherwise(F.array().cast("array<string>"))

    all_prefixes = F.flatten(F.transform(header, prefixes))
    return F.coalesce(F.arrays_overlap(header, all_prefixes), F.lit(False))


def with_classification(trade_files: DataFrame) -> DataFrame:
    """Files with their header, ``doc_type``, ``reason``, ``accepted`` and ``numeric_fields``."""
    files = with_parsed(trade_files, header=csv_header(F.col("content")))
    doc_type = _doc_type(F.col("header"))
    reason = (
        F.when(~F.col("path").endswith(".csv"), F.lit("not_csv"))
        .when(doc_type.isNull(), F.lit("unknown_type"))
        .when(_leaf_and_parent(F.col("header")), F.lit("leaf_and_parent"))
    )
    return (
        files.withColumn("doc_type", doc_type)
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("numeric_fields", _numeric_fields(F.col("doc_type")))
    )


def classify_documents(trade_files: DataFrame) -> DataFrame:
    return with_classification(trade_files).select("path", "doc_type", "accepted", "reason", "numeric_fields")


def value_json(cell: Column, numeric: Column) -> Column:
    """JSON literal of one cell: a number in a numeric field, true/false, or text."""
    t = F.regexp_replace(cell, _ASCII_BLANKS, "")
    as_double = t.try_cast("double")
    as_long = t.try_cast("bigint")
    decimal_ok = cell.contains(".") & t.rlike(_DECIMAL) & as_double.isNotNull() & ~F.isnan(as_double) & (
        F.abs(as_double) != F.lit(float("inf"))
    )
    integer_ok = ~cell.contains(".") & t.rlike(_INTEGER) & as_long.isNotNull()
    return (
        F.when(numeric & decimal_ok, as_double.cast("string"))
        .when(numeric & integer_ok, as_long.cast("string"))
        .when(cell == F.lit("TRUE"), F.lit("true"))
        .when(cell == F.lit("FALSE"), F.lit("false"))
        .otherwise(string_literal(cell))
    )


def accepted_records(trade_files: DataFrame) -> DataFrame:
    """Records of accepted files with their typed cells as ``(field, value_json)`` pairs.

    A repeated header name keeps its last column; a cell missing from a short record is
    left out.
    """
    files = with_classification(trade_files).where(F.col("accepted"))
    recs = document_records(files)
    numeric_fields = _numeric_fields(F.col("doc_type"))
    cells = F.filter(
        F.arrays_zip(F.col("fields").alias("field"), F.col("cells").alias("value"), F.col("last_of_name").alias("last")),
        lambda c: c["last"] & c["value"].isNotNull(),
    )
    typed = F.transform(
        cells,
        lambda c: F.struct(
            c["field"].alias("field"),
            value_json(c["value"], F.coalesce(F.array_contains(numeric_fields, c["field"]), F.lit(False))).alias(
                "value_json"
            ),
        ),
    )
    return recs.select("path", "row_no", "doc_type", typed.alias("typed"))


def coerce_values(trade_files: DataFrame) -> DataFrame:
    recs = accepted_records(trade_files)
    return recs.select("path", "row_no", F.explode("typed").alias("c")).select(
        "path", "row_no", F.col("c.field").alias("field"), F.col("c.value_json").alias("value_json")
    )


# Where each type of bunkering document states the vessel and the quantity.
BUNKER_CELLS = {
    "bunkering_sales_confirmation": ("bsc_imo_no", "bsc_grade_quantities.bsc_goods_qty"),
    "bunker_delivery_note": ("bdn_imo_no", "bdn_supplied_product_metric_tons_delivered"),
}


def _cell(name: str) -> Column:
    """The text of a record's cell; a repeated header name keeps its last column."""
    cells = F.arrays_zip(F.col("fields").alias("field"), F.col("cells").alias("value"), F.col("last_of_name").alias("last"))
    return F.try_element_at(F.filter(cells, lambda c: c["last"] & (c["field"] == F.lit(name))), F.lit(1))["value"]


def bunker_records(trade_files: DataFrame) -> DataFrame:
    """Data rows of sales confirmations and delivery notes with their vessel and quantity.

    ``qty`` is null unless the cell's typed value is a number.
    """
    files = with_classification(trade_files).where(F.col("accepted") & F.col("doc_type").isin(*BUNKER_CELLS))
    kind, imo, qty = F.col("doc_type"), F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (imo_field, qty_field) in BUNKER_CELLS.items():
        imo = F.when(kind == F.lit(name), _cell(imo_field)).otherwise(imo)
        qty = F.when(kind == F.lit(name), _cell(qty_field)).otherwise(qty)
    return document_records(files).select("path", "row_no", "doc_type", imo_from_text(imo).alias("imo"), _quantity(qty).alias("qty"))


def _quantity(cell: Column) -> Column:
    """The number that a cell's typed value is, else null."""
    typed = value_json(cell, F.lit(True))
    return F.when(typed.rlike(r"\A-?[0-9]"), typed.cast("double"))


def delivery_notes(trade_files: DataFrame) -> DataFrame:
    """Data rows of bunker delivery notes: vessel, start and end of the delivery, and quantity.

    Times are written ``yyyy-MM-dd HH:mm``; anything else gives null. Under a repeated header
    name the last cell that the row has counts.
    """
    files = with_classification(trade_files).where(F.col("accepted") & (F.col("doc_type") == F.lit("bunker_delivery_note")))

    def present(name: str) -> Column:
        cells = F.arrays_zip(F.col("fields").alias("field"), F.col("cells").alias("value"))
        return F.try_element_at(F.filter(cells, lambda c: (c["field"] == F.lit(name)) & c["value"].isNotNull()), F.lit(-1))["value"]

    def minute(name: str) -> Column:
        written = present(f"bdn_delivery.bdn_{name}_dt")
        return F.when(written.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"), F.concat(written, F.lit(":00")).try_cast("timestamp_ntz"))

    imo_field, qty_field = BUNKER_CELLS["bunker_delivery_note"]
    return document_records(files).select(
        "path", F.col("row_no").cast("int").alias("row_no"), imo_from_text(present(imo_field)).alias("imo"), minute("commenced").alias("commenced"),
        minute("completed").alias("completed"), _quantity(present(qty_field)).alias("delivered_qty"))


def bunker_ledger(trade_files: DataFrame) -> DataFrame:
    """Fuel confirmed in sales beside fuel delivered, one row per vessel.

    Rows without a valid vessel id share one row, so the totals cover every document. Rows
    whose quantity is missing or no number count as unreadable.
    """
    confirmed, delivered = (F.col("doc_type") == F.lit(name) for name in BUNKER_CELLS)
    return bunker_records(trade_files).groupBy("imo").agg(
        F.count_if(confirmed).alias("confirmations"), F.sum(F.when(confirmed, F.col("qty"))).alias("confirmed_qty"),
        F.count_if(delivered).alias("deliveries"), F.sum(F.when(delivered, F.col("qty"))).alias("delivered_qty"),
        F.count_if(F.col("qty").isNull()).alias("unreadable"))


def _quoted(name: Column) -> Column:
    return string_literal(name)


def nested_json(typed: Column, prune: bool) -> Column:
    """JSON text of one record's ``(field, value_json)`` pairs nested by dotted names.

    Every object, the outermost included, is wrapped in a one-item array. With ``prune``,
    leaves holding ``""`` or null are dropped while the objects above them stay, so a group
    of blank fields survives as ``[{}]`` (emptiness is judged before contents are pruned).
    Pairs are sorted by their name path so members of one object are adjacent; one fold
    then opens and closes objects as the path changes.
    """
    items = F.array_sort(
        F.transform(typed, lambda c: F.struct(F.split(c["field"], r"\.", -1).alias("parts"), c["value_json"].alias("v")))
    )
    close = F.lit("}]" + _MARK)

    def step(acc: Column, e: Column) -> Column:
        p, q = e["parts"], acc["prev"]
        n, m = F.size(p), F.size(q)
        pp = F.slice(p, 1, n - 1)
        qq = F.when(m > 0, F.slice(q, 1, m - 1)).otherwise(F.array().cast("array<string>"))
        mm = F.least(F.size(pp), F.size(qq))
        same = F.zip_with(F.slice(pp, 1, mm), F.slice(qq, 1, mm), lambda x, y: x == y)
        first_diff = F.array_position(same, False)
        k = F.when(first_diff == 0, mm).otherwise(first_diff - 1).cast("int")
        closes = F.when(m > 0, F.repeat(close, m - 1 - k)).otherwise(F.lit(""))
        opens = F.array_join(
            F.transform(F.slice(pp, k + 1, F.size(pp) - k), lambda x: F.concat(_quoted(x), F.lit(":[{"))), ""
        )
        keep_leaf = F.lit(True) if not prune else ~e["v"].isin('""', "null")
        leaf = F.when(
            keep_leaf, F.concat(_quoted(F.element_at(p, -1)), F.lit(":"), e["v"], F.lit(_MARK))
        ).otherwise(F.lit(""))
        return F.struct(p.alias("prev"), F.concat(acc["out"], closes, opens, leaf).alias("out"))

    init = F.struct(F.array().cast("array<string>").alias("prev"), F.lit("").alias("out"))

    def finish(acc: Column) -> Column:
        m = F.size(acc["prev"])
        body = F.concat(acc["out"], F.when(m > 0, F.repeat(close, m - 1)).otherwise(F.lit("")))
        wrapped = F.concat(F.lit("[{"), body, F.lit("}]"))
        return F.regexp_replace(F.regexp_replace(wrapped, _MARK + "}", "}"), _MARK, ",")

    return F.aggregate(items, init, step, finish)


def nest_dotted_columns(trade_files: DataFrame) -> DataFrame:
    recs = accepted_records(trade_files)
    return recs.select("path", "row_no", nested_json(F.col("typed"), prune=False).alias("doc_json"))


def prune_empty(trade_files: DataFrame) -> DataFrame:
    recs = accepted_records(trade_files)
    return recs.select("path", "row_no", nested_json(F.col("typed"), prune=True).alias("pruned_json"))


def push_envelopes(trade_files: DataFrame, recipient: DataFrame, package_id: str) -> DataFrame:
    """One push message per data row of each accepted file.

    ``recipient`` is a one-row DataFrame with ``recipient_id`` (none: no rows). The envelope
    is ``{participants: [{id}], parent_node_id, parent_node_type: "PACKAGE", payload}``,
    pruned by the same rule as documents: a null or empty id leaves ``[{}]``, an empty
    package id drops its member.
    """
    recs = accepted_records(trade_files)
    payload = nested_json(F.col("typed"), prune=True)
    rid = F.col("_to.recipient_id")
    participants = F.concat(
        F.lit('"participants":[{'),
        F.when(rid.isNotNull() & (rid != F.lit("")), F.concat(F.lit('"id":'), string_literal(rid))).otherwise(F.lit("")),
        F.lit("}]"),
    )
    parent = F.lit("") if not package_id else F.concat(F.lit(',"parent_node_id":'), string_literal(F.lit(package_id)))
    envelope = F.concat(
        F.lit("{"), participants, parent, F.lit(',"parent_node_type":"PACKAGE","payload":'), payload, F.lit("}")
    )
    rows = recs.withColumn("_to", recipient.select(F.struct("recipient_id")).scalar()).where(F.col("_to").isNotNull())
    return rows.select("path", F.col("row_no").cast("int"), "doc_type", envelope.alias("envelope_json"))


def rejected_files(trade_files: DataFrame) -> DataFrame:
    return classify_documents(trade_files).where(~F.col("accepted")).select("path", "doc_type", "reason")
