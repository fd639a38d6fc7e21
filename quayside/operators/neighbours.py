"""Comparing each row with the one before it, without sorting a busy key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], span: Column, record: Column) -> DataFrame:
    """``rows`` plus ``previous``: the ``record`` of the row before in ``order`` with equal ``keys``.

    ``span`` never goes back within the order. Rows are first compared inside their span. Only
    a span's first and last rows are then sorted across spans, which tells each first row what
    came before. So a key's history is spread over as many tasks as it has spans. The first
    row of a key has a null ``previous``; ``record`` itself must not be null.
    """
    inside = Window.partitionBy(*keys, "_span").orderBy(*order)
    rows = rows.withColumn("_span", span).withColumns({"_record": record})
    rows = rows.withColumns({"_before": F.lag("_record").over(inside), "_last": F.lead("_record").over(inside).isNull()})
    rows = rows.withColumn("_inner", F.when(F.col("_before").isNotNull() & ~F.col("_last"), F.col("_span")))
    across = Window.partitionBy(*keys, "_inner").orderBy(*order)
    rows = rows.withColumn("previous", F.coalesce("_before", F.lag("_record").over(across)))
    return rows.drop("_span", "_record", "_before", "_last", "_inner")
