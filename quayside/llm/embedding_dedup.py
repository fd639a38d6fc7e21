"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c. After a rotation the coordinates are
split into blocks; were every block farther apart than its share of that distance, so would be
the vectors. Each block is range-joined under its share, and the union is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.graph import components
from quayside.llm.staging import Staging

COSINE = 0.9
BLOCK = 16  # coordinates
TILE = 2048  # vectors
STRIP = 256  # rows of a tile compared at a time
_SLACK = 1e-5  # for the single precision of the range joins


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation: it spreads a difference over all blocks."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def linked(a: np.ndarray, b: np.ndarray, cosine: float = COSINE) -> np.ndarray:
    """Which rows of ``a`` and ``b``, unit vectors in double precision, have that cosine."""
    turn = rotation(a.shape[1])
    ra, rb = (a @ turn).astype(np.float32), (b @ turn).astype(np.float32)
    found = np.zeros((len(a), len(b)), bool)
    for top in range(0, len(a), STRIP):
        strip, near = ra[top:top + STRIP], found[top:top + STRIP]
        for start in range(0, a.shape[1], BLOCK):
            x, y = strip[:, start:start + BLOCK], rb[:, start:start + BLOCK]
            share = (2 - 2 * cosine) * x.shape[1] / a.shape[1] + _SLACK
            # |x - y|^2 <= share, written so that one product and one comparison remain.
            near |= x @ y.T - (y * y).sum(1) / 2 >= ((x * x).sum(1) - share)[:, None] / 2
        rows = np.flatnonzero(near.any(1))
        near[rows] &= a[top + rows] @ b.T >= cosine
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every linked vector of a pair of tiles: its links there and the smallest id of its
    component there. That keeps what connects a tile's vectors without listing all pairs."""
    for batch in batches:
        for dims, same, left, right in zip(*(batch.column(c) for c in ("dims", "same", "left", "right")), strict=True):
            (ia, a), (ib, b) = (_tile(x.values, dims.as_py()) for x in (left, right))
            links = linked(a, b)
            if same.as_py():
                np.fill_diagonal(links, False)
            rows, cols = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
            if not len(rows):
                continue
            links, ia, ib = links[np.ix_(rows, cols)], ia[rows], ib[cols]
            label, low = ia, None
            while low is None or not np.array_equal(low, label):
                low = label
                across = np.minimum(ib, np.where(links, low[:, None], np.iinfo(np.int64).max).min(0))
                label = np.minimum(low, np.where(links, across, np.iinfo(np.int64).max).min(1))
            sides = [(ia, links.sum(1), label)] + ([] if same.as_py() else [(ib, links.sum(0), across)])
            ids, counts, labels = (np.concatenate(x) for x in zip(*sides, strict=True))
            yield pa.record_batch({"vec_id": ids, "n_links": counts.astype(np.int64), "component": labels})


def _tile(values: pa.StructArray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = values.field("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow in the squares
    return values.field("id").to_numpy(zero_copy_only=False), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def mark_near_vectors(vectors: DataFrame, staging: Staging) -> DataFrame:
    """The near duplicates of every row of ``vectors`` (vec_id, embedding).

    Returns vec_id, n_links (other vectors with cosine of at least 0.9), component_id
    (smallest vec_id reachable over links) and kept. Vectors that are null, empty or zero, or
    hold a null or non-finite component, have no links; nor have vectors of different length.
    vec_id identifies a vector. Other columns are not read.

    All vectors are compared, in tiles of about 2,048. Work grows with the square of their
    number, but no task holds more than two tiles and none lists the pairs of a group.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = "size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = staging.store(vectors.where(finite).where("exists(v, x -> x <> 0)").withColumn("dims", F.size("v")), "usable")
    sizes = usable.groupBy("dims").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = staging.store(
        usable.join(F.broadcast(sizes), "dims").withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
        .groupBy("dims", "tiles", "tile").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "v")).alias("left")), "tiles")
    others = tiles.select("dims", F.col("tile").alias("other"), F.col("left").alias("right"))
    facing = tiles.withColumn("other", F.explode(F.sequence("tile", F.col("tiles") - 1))).join(others, ["dims", "other"])
    partial = staging.store(
        facing.select("dims", (F.col("tile") == F.col("other")).alias("same"), "left", "right")
        .mapInArrow(_compare, "vec_id long, n_links long, component long"), "partial")
    staging.drop("usable", "tiles")
    links = partial.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = components(partial.select(F.col("vec_id").alias("a"), F.col("component").alias("b")), staging, "groups")
    out = vectors.select("vec_id").join(links, "vec_id", "left").join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                      component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
