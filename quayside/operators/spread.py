"""Joins whose keys may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, by: Sequence[str], ways: int = 16) -> DataFrame:
    """``rows`` joined with a much smaller ``lookup``, each key's rows dealt to ``ways`` groups.

    A hash of the columns ``by`` deals the rows, and every group gets its copy of ``lookup``. So
    the rows of one busy key are joined in several tasks, in batches and in streams. Where the
    lookup proves small, Spark broadcasts it and shuffles nothing. ``how`` is any join that keeps
    no unmatched row of ``lookup``.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(*by), F.lit(ways)))
    copies = lookup.withColumn("_way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return dealt.join(copies, [*on, "_way"], how).drop("_way")
