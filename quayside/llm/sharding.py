"""Shards of nearly equal size by best-fit-decreasing bin packing.

Equal texts form a group that stays in one shard if it fits. Groups sorted by size, largest
first, each enter the shard with the least room that still holds them. Only a bounded number
of items takes part: every large group is one item, and the many small ones are hashed into
bundles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.staging import Staging

#: A group is large from total / (shards * LARGE) bytes on, so at most shards * LARGE are.
LARGE = 256
BUNDLES = 256  # bundles of small groups, for each shard
BLOCKS = 512  # numbered apart, for each shard


class RoomTree:
    """Bins by free room in a binary tree over the bits of the room, so its depth is fixed."""

    def __init__(self, most: int):
        self.depth = most.bit_length()
        self.below: dict[tuple[int, int], int] = {}
        self.bins: dict[int, list[int]] = {}

    def add(self, room: int, bin_: int) -> None:
        self.bins.setdefault(room, []).append(bin_)
        for level in range(self.depth + 1):
            self.below[level, room >> level] = self.below.get((level, room >> level), 0) + 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least room of at least ``size``, if there is one."""
        level, node = 0, size
        while not self.below.get((level, node)):
            while node & 1:  # nothing larger under this parent: go up
                level, node = level + 1, node >> 1
            if level >= self.depth:
                return None
            node += 1
        while level:
            level, node = level - 1, node * 2
            node += not self.below.get((level, node))
        bin_ = self.bins[node].pop()
        for at in range(self.depth + 1):
            self.below[at, node >> at] -= 1
        return node, bin_


def best_fit(sizes: list[int], bins: int, capacity: int) -> list[int] | None:
    """The bin of every size, given largest first; None if they need more bins."""
    tree = RoomTree(capacity)
    for b in range(bins):
        tree.add(capacity, b)
    chosen = []
    for size in sizes:
        found = tree.take_tightest(size) if size <= capacity else None
        if found is None:
            return None
        chosen.append(found[1])
        tree.add(found[0] - size, found[1])
    return chosen


def pack_evenly(sizes: list[int], bins: int) -> list[int]:
    """Best fit at the smallest capacity that needs no more than ``bins``, within 0.005 %."""
    low = max(-(-sum(sizes) // bins), max(sizes, default=0))
    high, best = low * 2 + 1, None
    while best is None:
        best = best_fit(sizes, bins, high)
        high *= 1 if best else 2
    while high - low > max(1, low // 20_000):
        middle = (low + high) // 2
        found = best_fit(sizes, bins, middle)
        low, high, best = (low, middle, found) if found else (middle, high, best)
    return best


def assign_shards(docs: DataFrame, staging: Staging, shards: int = 16) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards.

    A row's size is its text's UTF-8 bytes plus one; a null text has none and counts as equal
    to an empty one. Returns doc_id, size, text_crc32, shard and slot, which numbers a shard's
    rows from 0 without gaps. Equal texts share a shard, unless they alone take more than an
    equal shard's bytes: no such shard can hold them, so they are dealt out in parts. Shards get
    nearly equal bytes, as far as whole groups allow: of several groups that each take over half
    a shard, two may have to share one. Repeated doc_ids keep a row each. Other columns are not
    read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staging.store(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group")), "rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    least, whole = max(1, total // (shards * LARGE)), max(1, total // shards)
    bundle = F.pmod(F.xxhash64("group", F.lit(1)), F.lit(shards * BUNDLES))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(LARGE))
    sums = staging.store(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "sums")
    large = staging.store(sums.where(F.col("bytes") >= least).select("group", F.col("bytes").alias("group_bytes")), "large")
    # At most shards * LARGE groups are large, so this side's size is bounded.
    items = (
        rows.join(F.broadcast(large), "group", "left")
        .withColumn("item", F.when(F.col("group_bytes").isNull(), F.struct(bundle.alias("a"), F.lit(-1).cast("long").alias("b")))
                    .when(F.col("group_bytes") <= whole, F.struct(F.col("group").alias("a"), F.lit(-2).cast("long").alias("b")))
                    .otherwise(F.struct(F.col("group").alias("a"), part.alias("b"))))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(BLOCKS)))
        .drop("group", "group_bytes")
    )
    # Bounded as well: bundles, whole large groups, and the parts of at most shards groups.
    sizes = sorted(((r["bytes"], r["a"], r["b"]) for r in items.groupBy("item").agg(F.sum("size").alias("bytes"))
                    .select("bytes", "item.a", "item.b").toLocalIterator()), key=lambda r: (-r[0], r[1], r[2]))
    chosen = pack_evenly([s for s, _, _ in sizes], shards)
    plan = docs.sparkSession.createDataFrame(
        [((a, b), shard) for (_, a, b), shard in zip(sizes, chosen, strict=True)],
        "item struct<a: long, b: long>, shard int")
    placed = staging.store(items.join(F.broadcast(plan), "item").drop("item"), "placed")
    # Slots: blocks of a shard are counted first, so no task has to number a whole shard.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    out = placed.withColumn("_at", F.row_number().over(inside) - 1).join(F.broadcast(counts), ["shard", "block"])
    return out.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("_at")).alias("slot"))
