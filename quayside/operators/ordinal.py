"""Dense 0-based numbering of a whole DataFrame in a total order, without a global window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned on the order, the result is checkpointed to the shared
checkpoint folder (so a recomputation after a lost executor cannot move rows between
partitions), each partition counts its rows, and a row's number is its partition's offset
plus its rank inside the partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """``df`` with ``name``: 0 for the first row in ``order``, then 1, 2, ... (bigint).

    ``order`` must be a total order (ties make the numbering of tied rows arbitrary).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_map = F.create_map(*[x for part, off in offsets for x in (F.lit(part), F.lit(off))]) if offsets else None
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    if offset_map is None:
        return ranged.drop("_part").withColumn(name, F.lit(None).cast("bigint"))
    numbered = ranged.withColumn(name, (offset_map[F.col("_part")] + rank).cast("bigint"))
    return numbered.drop("_part")
