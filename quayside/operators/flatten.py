"""Flattening of records of unknown nested shape into prefixed columns.

The schema is inferred inside Spark with ``schema_of_variant_agg``, a distributed
aggregate; only that one schema string reaches the driver, which walks it to emit a
single ``select``. Numbers are read as doubles, and lists stay JSON text, except the
``hoist`` list whose first item is lifted ahead of the other fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def inferred_schema(items: DataFrame, col: str) -> str:
    """DDL of the merged shape of the JSON objects in ``col``."""
    found = items.select(F.expr(f"schema_of_variant_agg(try_parse_json(`{col}`))")).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return "STRUCT<>"
    ddl = found.replace("OBJECT<", "STRUCT<")
    ddl = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)
    return re.sub(r"\bVOID\b", "STRING", ddl)


def _leaves(c: Column, t: DataType, prefix: str, sep: str) -> list[Column]:
    if isinstance(t, StructType):
        out: list[Column] = []
        for f in t.fields:
            out.extend(_leaves(c[f.name], f.dataType, f"{prefix}{sep}{f.name}" if prefix else f.name, sep))
        return out
    if isinstance(t, (ArrayType, MapType)):
        return [F.to_json(c).alias(prefix)]
    return [c.alias(prefix)]


def flatten_records(items: DataFrame, json_col: str, keep: list[str], hoist: str | None = None,
                    sep: str = "_") -> DataFrame:
    """One row per record: ``keep`` columns, then the hoisted item's fields, then the rest.

    Struct members become ``parent<sep>child`` columns at any depth.
    """
    ddl = inferred_schema(items, json_col)
    parsed = items.select(*keep, F.from_json(F.col(json_col), ddl).alias("_r"))
    schema = parsed.schema["_r"].dataType
    cols: list[Column] = []
    rest = list(schema.fields)
    if hoist is not None:
        field = next((f for f in schema.fields if f.name == hoist), None)
        if field is not None and isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            first = F.try_element_at(F.col("_r")[hoist], F.lit(1))
            cols.extend(_leaves(first, field.dataType.elementType, "", sep))
            rest = [f for f in rest if f.name != hoist]
    for f in rest:
        cols.extend(_leaves(F.col("_r")[f.name], f.dataType, f.name, sep))
    return parsed.select(*keep, *cols)
