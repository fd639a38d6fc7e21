"""Report views of a result table: one numbered page, and a word search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType


def report_page(df: DataFrame, order: Sequence[str], page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size < row_no <= page*size`` of ``df`` sorted ascending, nulls last.

    ``orderBy().offset().limit()`` plans as a top-k, so each task keeps at most one page
    plus the offset. The page (at most ``size`` rows) is then numbered inside one array
    sorted on (is-null, value) pairs, which puts nulls last, with no window over the data.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    sort = [F.col(c).asc_nulls_last() for c in order]
    skip = (page - 1) * size
    rows = df.orderBy(*sort).offset(skip).limit(size)
    key = F.struct(*[x for i, c in enumerate(order) for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])
    entry = F.struct(key.alias("k"), F.struct(*df.columns).alias("r"))
    numbered = rows.agg(F.sort_array(F.collect_list(entry)).alias("_page")).select(
        F.posexplode("_page").alias("_i", "_e")
    )
    return numbered.select(
        (F.col("_i") + F.lit(skip + 1)).cast("bigint").alias("row_no"),
        *[F.col("_e.r")[c].alias(c) for c in df.columns],
    )


def _as_text(df: DataFrame, name: str) -> Column:
    """Search text of one cell: timestamps as ``yyyy-MM-dd HH:mm:ss``, plain decimals."""
    c = F.col(name)
    t = df.schema[name].dataType
    if isinstance(t, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(t, (DoubleType, FloatType)):
        # Spark prints 1.0E7 for large and small doubles; write those through a decimal.
        plain = F.regexp_replace(F.regexp_replace(F.format_number(c, 12).cast("string"), ",", ""), r"\.?0+\z", "")
        return F.when((F.abs(c) >= 1e7) | ((F.abs(c) < 1e-3) & (c != 0)), plain).otherwise(c.cast("string"))
    return c.cast("string")


def report_search(df: DataFrame, text: str) -> DataFrame:
    """Rows where every white-space separated word of ``text`` occurs in some column.

    Matching ignores case; null cells match nothing; an empty text keeps every row.
    """
    words = [w.lower() for w in text.split()]
    if not words:
        return df
    cells = [F.lower(_as_text(df, c)) for c in df.columns]
    cond = F.lit(True)
    for w in words:
        any_cell = F.lit(False)
        for cell in cells:
            any_cell = any_cell | F.coalesce(cell.contains(F.lit(w)), F.lit(False))
        cond = cond & any_cell
    return df.where(cond)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches by column name; duplicates stay and missing columns become null."""
    if not batches:
        raise ValueError("no batches to stack")
    stacked = batches[0]
    for b in batches[1:]:
        stacked = stacked.unionByName(b, allowMissingColumns=True)
    return stacked
