"""Near duplicates by min-max hashing.

Every permutation of the shingle hashes yields two signature values, its minimum and its
maximum, so half as many permutations are evaluated. Bands of four values bring similar
documents into common buckets; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.bitmaps import FILTER_BITS, bitmaps, flag_members, probes
from quayside.llm.columns import text_slices
from quayside.llm.graph import components
from quayside.llm.staging import Staging
from quayside.llm.words import mix, shingle_set

WIDTH = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 64
BAND_ROWS = 4  # signature values of 16 bits, so a band is one 64-bit integer
TILE = 256  # documents
TILE_SHINGLES = 1 << 21  # 16 MiB of shingle hashes
# Pairs of one bucket are confirmed if at least this share of their signature's 128 values agree.
# By the binomial, a pair at exactly 75 % falls short of it 3 times in 10 billion. That is far
# rarer than sharing no bucket at all, which befalls 5 such pairs in a million.
LEAST_ESTIMATE = 0.5
_RNG = np.random.default_rng(11)
_MULTIPLY = _RNG.integers(0, 1 << 31, (PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _RNG.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The bands of a non-empty shingle set: first all minima, then all maxima."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 1 << 15):
        permuted = (values[start:start + (1 << 15)] * _MULTIPLY) ^ _FLIP
        np.minimum(low, permuted.min(1), out=low)
        np.maximum(high, permuted.max(1), out=high)
    return np.concatenate([low, high]).astype(np.uint16).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        sets = [shingle_set(t, WIDTH) for t in texts]
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_a": np.array([mix(s, 1).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "set_b": np.array([mix(s, 2).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "bands": pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, max_bytes=1 << 20):
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "shingles": pa.array(
            [shingle_set(t, WIDTH).view(np.int64) for t in texts], pa.list_(pa.int64()))})


def shingles_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle sets of the documents with these ``ids`` (id), and maybe of a few more.
    A filter of fixed size picks the documents, so no text is shuffled."""
    wanted = bitmaps(ids.distinct().select(F.explode(probes("id", FILTER_BITS)).alias("bit")))
    found = flag_members(docs.select(F.col("doc_id").alias("id"), "text"), "id", wanted, FILTER_BITS, "wanted").where("wanted")
    return found.select(F.col("id").alias("doc_id"), "text").mapInArrow(_sets, "doc_id long, shingles array<long>")


def confirm(pairs: DataFrame, docs: DataFrame, staging: Staging, name: str) -> DataFrame:
    """Those ``pairs`` (a, b) whose full shingle sets are similar enough."""
    pairs = staging.store(pairs.distinct(), f"{name}-pairs")
    sets = staging.store(shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs), f"{name}-sets")
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", shared.alias("s"), (F.size("left") + F.size("right")).alias("n"))
    links = staging.store(both.where(f"100 * s >= {SIMILARITY_PERCENT} * (n - s)").select("a", "b").distinct(), name)
    staging.drop(f"{name}-pairs", f"{name}-sets")
    return links


def _similar_sizes(a: str, b: str) -> str:
    return f"100 * least({a}, {b}) >= {SIMILARITY_PERCENT} * greatest({a}, {b})"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two tiles of one bucket that join components, confirmed on full sets.

    A pair is compared in one bucket only, that of the first band in which the two agree.
    Pairs that links found so far have joined are skipped, so a tile never lists more links
    than it has members.
    """
    for batch in batches:
        found = []
        for band, centre, same, left, right in zip(*(batch.column(c) for c in ("band", "centre", "same", "left", "right")), strict=True):
            found += _join_tiles(band.as_py(), centre.as_py(), same.as_py(), *map(_members, (left.values, right.values)))
        yield pa.record_batch({"a": pa.array([max(p) for p in found], pa.int64()), "b": pa.array([min(p) for p in found], pa.int64())})


def _join_tiles(band: int, centre: int, same: bool, one: tuple, two: tuple) -> list[tuple[int, int]]:
    (ia, na, ca, sa, ha, _), (ib, nb, cb, sb, hb, starts) = one, two
    links = []
    for x in range(len(ia)):
        near = (cb != ca[x]) & (np.minimum(nb, na[x]) * 100 >= np.maximum(nb, na[x]) * SIMILARITY_PERCENT) & (ib != centre)
        if ia[x] == centre:
            continue
        y = np.flatnonzero(near & (ib > ia[x]) if same else near)
        y = y[np.argmax(sb[y] == sa[x], axis=1) == band] if len(y) else y
        y = y[(sb[y].view(np.uint16) == sa[x].view(np.uint16)).mean(1) >= LEAST_ESTIMATE] if len(y) else y
        if not len(y):
            continue
        own = ha[one[5][x]:one[5][x] + na[x]]
        others = np.concatenate([hb[starts[k]:starts[k] + nb[k]] for k in y])
        at = np.minimum(np.searchsorted(own, others), len(own) - 1)
        shared = np.add.reduceat(own[at] == others, np.cumsum(nb[y]) - nb[y], dtype=np.int64)
        for k in y[100 * shared >= SIMILARITY_PERCENT * (na[x] + nb[y] - shared)]:
            if cb[k] != ca[x]:
                links.append((int(ia[x]), int(ib[k])))
                gone, stays = cb[k], ca[x]
                ca[ca == gone] = stays
                cb[cb == gone] = stays
    return links


def _members(values: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Ids, set sizes, components, bands, all shingles in a row, and where each set starts."""
    bands, shingles = (values.field(f).flatten().to_numpy(zero_copy_only=False) for f in ("bands", "shingles"))
    ids, n, component = (values.field(f).to_numpy(zero_copy_only=False) for f in ("id", "n", "component"))
    return ids, n, component.copy(), np.ascontiguousarray(bands.reshape(len(values), -1)), shingles.view(np.uint64), np.cumsum(n) - n


def mark_near_duplicates(docs: DataFrame, staging: Staging) -> DataFrame:
    """The group of near duplicates that every row of ``docs`` (doc_id, text) belongs to.

    Returns doc_id, n_shingles (distinct runs of five words, or the whole text as one run if
    it has fewer), component_id (smallest doc_id reachable over links) and kept (that doc_id
    is its own). Documents are linked when their shingle sets share at least 75 % of their
    union. A null text, or one without words, has no shingles and no links. Rows with equal
    sets are linked through one of them, and only that one is compared with others. doc_id
    identifies a document. Other columns are not read.

    Every bucket first compares its members with its smallest id. Members still in different
    components are then compared with each other, in tiles, so no link is lost to the order of
    comparison and no bucket has to fit one task. A tile is bounded in documents and in shingles,
    so long texts come fewer to a tile.

    Of the pairs at exactly 75 %, 5 in a million share no bucket and so are not compared; more
    similar ones are missed less often. Such a link is lost unless others join the two documents.
    """
    docs = docs.select("doc_id", "text")
    signed = staging.store(docs.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signed")
    key = ["n_shingles", "set_a", "set_b"]
    classes = staging.store(signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first")), "classes")
    members = staging.store(signed.join(classes, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"),
        F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands")), "members")
    staging.drop("signed", "classes")
    signatures = members.where("bands is not null").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands")

    placed = signatures.select("id", "n", F.posexplode("bands").alias("band", "bucket"))
    tiles = F.ceil(F.greatest(F.col("size") / TILE, F.col("shingles") / TILE_SHINGLES))
    crowded = staging.store(
        placed.groupBy("band", "bucket").agg(F.min(F.struct("id", "n")).alias("c"), F.max("id").alias("last"), F.count("*").alias("size"), F.sum("n").alias("shingles"))
        .where("c.id < last").select("band", "bucket", "size", tiles.alias("tiles"), F.col("c.id").alias("centre"), F.col("c.n").alias("centre_n")), "crowded")
    inside = staging.store(placed.join(crowded, ["band", "bucket"]), "inside")
    stars = inside.where("id <> centre").where(_similar_sizes("n", "centre_n")).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    links = confirm(stars, docs, staging, "star-links")

    found = components(links, staging, "stars")
    labelled = staging.store(inside.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")), "labelled")
    mixed = staging.store(labelled.groupBy("band", "bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                          .where("lo < hi").select("band", "bucket"), "mixed")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile")
    crowd = staging.store(labelled.where("size > 2").join(mixed, ["band", "bucket"]).select(
        "id", "n", "component", "band", "bucket", "centre", "tiles", tile), "crowd")
    sets = staging.store(shingles_of(crowd.select("id"), docs).dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "sets")
    members_of = (
        crowd.join(signatures.select("id", "bands").join(sets, "id"), "id").groupBy("band", "bucket", "tile", "tiles", "centre")
        .agg(F.collect_list(F.struct("id", "n", "component", "bands", "shingles")).alias("left"))
    )
    members_of = staging.store(members_of, "tiles")
    others = members_of.select("band", "bucket", F.col("tile").alias("other"), F.col("left").alias("right"))
    facing = members_of.withColumn("other", F.explode(F.sequence("tile", F.col("tiles") - 1))).join(others, ["band", "bucket", "other"])
    rest = facing.select("band", "centre", (F.col("tile") == F.col("other")).alias("same"), "left", "right").mapInArrow(
        _compare, "a long, b long")
    links = staging.store(links.unionByName(rest), "links")
    found = staging.store(components(links, staging, "groups"), "found")
    staging.drop("crowded", "inside", "labelled", "mixed", "crowd", "sets", "tiles", "links")
    out = members.join(found.withColumnRenamed("id", "first"), "first", "left").withColumn(
        "component_id", F.coalesce("component", "first"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
