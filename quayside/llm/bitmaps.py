"""Bloom filters of a fixed size as a small table: one bitmap per block of 32,768 bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26
PROBES = 2


def probe(column: str, number: int, bits: int) -> Column:
    """The bit, from 1 on, that a value sets in one probe."""
    return F.pmod(F.xxhash64(column, F.lit(number)), F.lit(bits)) + 1


def probes(column: str, bits: int) -> Column:
    return F.array(*[probe(column, p, bits) for p in range(PROBES)])


def bitmaps(positions: DataFrame) -> DataFrame:
    """The filter in which the bits of column ``bit`` are set."""
    return positions.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))


def flag_members(df: DataFrame, column: str, filter_: DataFrame, bits: int, name: str) -> DataFrame:
    """Add ``name``: false only where a value surely isn't in the filter.

    The filter is broadcast; it never exceeds ``bits`` / 8 bytes.
    """
    blocks, out, flag = F.broadcast(filter_), df, F.lit(True)
    for p in range(PROBES):
        block, bitmap, at = f"_block{p}", f"_bitmap{p}", F.bitmap_bit_position(probe(column, p, bits))
        out = out.withColumn(block, F.bitmap_bucket_number(probe(column, p, bits))).join(
            blocks.select(F.col("block").alias(block), F.col("bitmap").alias(bitmap)), block, "left")
        byte = F.conv(F.hex(F.substring(bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        flag = flag & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return out.select(*df.columns, flag.alias(name))
