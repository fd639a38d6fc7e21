"""A distributed sort by digits, lowest digit first.

Every pass is a stable counting sort: rows are counted per block and digit, the counts are
summed up in the order of digits and blocks, and each row moves to the place that its digit's
sum gives it. Rows with equal digits keep their order, so after the last digit the places are
the ranks. No task ever sorts more than one block's rows of one digit.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.staging import Staging

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 20
_LOW = (1 << 32) - 1


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits in which the composite key of ``keys`` differs between rows, lowest first."""
    halves = [half for key in reversed(keys) for half in (F.col(key).bitwiseAND(F.lit(_LOW)), F.shiftright(key, 32))]
    bounds = rows.agg(*[bound(half) for half in halves for bound in (F.min, F.max)]).first()
    digits = []
    for half, low, high in zip(halves, bounds[::2], bounds[1::2], strict=True):
        bits = (high - low).bit_length() if low is not None else 0
        passes = -(-bits // DIGIT_BITS)
        width = -(-bits // passes) if passes else 0
        digits += [F.shiftright(half - F.lit(low), n * width).bitwiseAND(F.lit((1 << width) - 1)) for n in range(passes)]
    return digits


def radix_ranks(rows: DataFrame, keys: list[str], staging: Staging) -> DataFrame:
    """Add ``place``: each row's rank from 0 on in ascending order of ``keys`` (long columns
    without nulls, compared left to right). Rows with equal keys take neighbouring places in
    any order. An empty table stays empty."""
    numbered = rows.withColumn("place", F.monotonically_increasing_id()).withColumn("_block", F.shiftright("place", 33))
    placed = staging.store(numbered, "places-0")
    digits = _digits(placed, keys)
    if not digits:  # at most one different key: any order will do, but places have to be dense
        digits = [F.lit(0).cast("long")]
    every = F.explode(F.array(*[F.struct(F.lit(i).alias("pass"), d.alias("digit")) for i, d in enumerate(digits)]))
    totals: dict[int, list[tuple[int, int]]] = defaultdict(list)  # at most 2 ** DIGIT_BITS entries for a pass
    for r in placed.select(every.alias("d")).groupBy("d.pass", "d.digit").count().orderBy("pass", "digit").collect():
        totals[r["pass"]].append((r["digit"], r["count"]))
    for number, digit in enumerate(digits):
        starts, start = [], 0
        for value, n in totals[number]:
            starts.append((value, start))
            start += n
        placed = staging.store(_counting_pass(placed, digit, starts), f"places-{number + 1}")
        staging.drop(f"places-{number}")
    return placed.drop("_block")


def _counting_pass(placed: DataFrame, digit: Column, starts: list[tuple[int, int]]) -> DataFrame:
    """Move every row to the start of its digit, behind that digit's rows of earlier blocks
    and those that come before it in its own block."""
    rows = placed.withColumn("_digit", digit)
    first = placed.sparkSession.createDataFrame(starts, "_digit long, _start long")
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_digit", "_block").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    offsets = offsets.join(F.broadcast(first), "_digit").select("_digit", "_block", (F.col("_start") + F.col("_before")).alias("_offset"))
    in_block = Window.partitionBy("_digit", "_block").orderBy("place")
    moved = rows.withColumn("_nth", F.row_number().over(in_block) - 1).join(offsets, ["_digit", "_block"])
    place = F.col("_offset") + F.col("_nth")
    kept = [c for c in placed.columns if c not in ("place", "_block")]
    return moved.select(*kept, place.alias("place"), F.floor(place / BLOCK_ROWS).alias("_block"))
