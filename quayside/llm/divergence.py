"""An audit of how far the sources of each language differ in their use of terms.

The counts of one source over a language's term ids form a segment tree. Equal subtrees, of
whatever source, are one shared node. To compare two sources, their trees are walked side by
side, and every pair of nodes is priced once for each pair of sources' totals, however often
it occurs. The trees are cut into subtrees over ``BLOCK_TERMS`` ids, so that tasks share the
work, and all steps on nodes are made for a whole level at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import text_slices
from quayside.llm.staging import Staging
from quayside.llm.words import letter_table, word_slices

LEAST_DOCS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10
BLOCK_TERMS = 2048
TILE_SOURCES = 256
HELD_TERMS = 300_000  # that one task counts before it passes its counts on
PAIR_LEAVES = 1 << 20  # priced at a time

_LETTERS = letter_table(b"abcdefghijklmnopqrstuvwxyz")
_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in a language's source, and in how many texts."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            texts = ([lang] * len(n), [source] * len(n), [t.decode() for t in n])
            numbers = (list(n.values()), [docs[t] for t in n])
            yield pa.record_batch([*(pa.array(x, pa.string()) for x in texts), *(pa.array(x, pa.int64()) for x in numbers)],
                                  ["lang", "source", "term", "n", "docs"])
        held.clear()

    for rows, texts in text_slices(batches):
        for lang, source, text in zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist(), texts, strict=True):
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for words in word_slices(text, _LETTERS):
                n.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def scaled_share(n: Column, total: Column) -> Column:
    """One more than a billion times ``n`` + 2 over ``total``, rounded down, without rounding
    errors however large the counts are."""
    return F.expr("1L") + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)"), total.cast("decimal(19,0)"))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``scaled_share`` of arrays, by long division in three steps of three digits each."""
    rest, share = n + 2, np.zeros_like(n)
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + whole
    return share + 1


def shared_nodes(leaves: np.ndarray) -> list[np.ndarray]:
    """Node numbers of all trees (rows of ``leaves``), level by level from the leaves up. Equal
    subtrees have equal numbers; each level's children are the neighbours of the one below."""
    levels = [np.unique(leaves, return_inverse=True)[1].reshape(leaves.shape)]
    while levels[-1].shape[1] > 1:
        below = levels[-1]
        pairs = below[:, ::2] * (int(below.max()) + 1) + below[:, 1::2]
        levels.append(np.unique(pairs, return_inverse=True)[1].reshape(pairs.shape))
    return levels


def price_pairs(counts: np.ndarray, totals: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The summed gap of each pair of trees ``first[i]``, ``second[i]`` (rows of ``counts``)."""
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    leaves = np.full((len(counts), width), -1, np.int64)  # -1: no term
    leaves[:, : counts.shape[1]] = counts
    levels = shared_nodes(leaves)
    # Where each node can be found: any tree and place that holds it.
    examples = [np.unique(level, return_index=True)[1] for level in levels]
    _, group = np.unique(np.stack([totals[first], totals[second]], axis=1), axis=0, return_inverse=True)
    group, at = group.ravel(), np.unique(group.ravel(), return_index=True)[1]
    left, right, steps = levels[-1][first, 0], levels[-1][second, 0], []
    for depth in range(len(levels) - 1, -1, -1):
        nodes = len(examples[depth])
        keys, where = np.unique((group * nodes + left) * nodes + right, return_inverse=True)
        steps.append(where)
        group, left, right = keys // nodes // nodes, keys // nodes % nodes, keys % nodes
        if depth:
            below = levels[depth - 1].ravel()
            left, right = (np.concatenate([below[2 * examples[depth][x]], below[2 * examples[depth][x] + 1]]) for x in (left, right))
            group = np.concatenate([group, group])
    values = leaves.ravel()[examples[0]]
    p = _shares(np.maximum(values[left], 0), totals[first][at][group])
    q = _shares(np.maximum(values[right], 0), totals[second][at][group])
    price = np.where(values[left] < 0, 0, (p - q) ** 2 // (p + q))
    for where in reversed(steps[1:]):
        price = price[where]
        half = len(price) // 2
        price = price[:half] + price[half:]
    return price[steps[0]]


def _price_tile(table: pa.Table) -> pa.Table:
    """The gaps between the sources of two tiles over one block of terms."""
    one, two, width = (table[c][0].as_py() for c in ("tile_a", "tile_b", "width"))
    order = np.argsort(np.array(table["source"].to_pylist(), object), kind="stable")
    table = table.take(pa.array(order))
    names, tile, totals = table["source"].to_pylist(), table["tile"].to_numpy(), table["total"].to_numpy()
    counts = np.zeros((len(names), width), np.int64)
    for row, cells in enumerate(table["cells"].to_pylist()):
        for cell in cells or []:
            counts[row, cell["id"]] = cell["n"]
    out = []
    a, b = np.triu_indices(len(names), 1)
    across = np.minimum(tile[a], tile[b]), np.maximum(tile[a], tile[b])
    a, b = (x[(across[0] == one) & (across[1] == two)] for x in (a, b))
    step = max(1, PAIR_LEAVES // max(1, width))
    for start in range(0, len(a) if width else 0, step):
        out.append(price_pairs(counts, totals, a[start:start + step], b[start:start + step]))
    value = np.concatenate(out) if out else np.zeros(len(a), np.int64)
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(a), pa.string()), "a": pa.array([names[i] for i in a], pa.string()),
                     "b": pa.array([names[i] for i in b], pa.string()), "value": pa.array(value, pa.int64())})


def _source_gaps(groups: DataFrame, counts: DataFrame, blocks: DataFrame) -> DataFrame:
    """The gap of every two sources of a language, in either direction."""
    cells = counts.groupBy("lang", "source", "block").agg(F.collect_list(F.struct("id", "n")).alias("cells"))  # a block's terms at most
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).alias("tiles"))
    tiled = groups.join(tiles, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    trees = tiled.join(blocks, "lang").join(cells, ["lang", "source", "block"], "left").select(
        "lang", "source", "total", "block", "width", "tile", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"), "cells")
    priced = trees.groupBy("lang", "block", "tile_a", "tile_b").applyInArrow(_price_tile, "lang string, a string, b string, value long")
    sums = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return sums.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")


def audit_sources(docs: DataFrame, staging: Staging, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Compare the term counts of the sources of each language, with exact arithmetic.

    ``docs`` has text, lang and source; null counts as ''. A term is a run of letters, with A-Z
    lower-cased; those in at least ``least_docs`` texts of a language count. Returns lang,
    source, part, item, value and rank. Part ``pair`` ranks all other sources of the language
    by their summed gap to the source; part ``term`` has the ten terms that the source uses
    more than its language does, by their gap. Ranks start from 1 with the largest value; ties
    go by item. A source without terms takes part too; if no term counts, all pairs have value
    0. Repeated rows all count. An empty table gives no rows. Other columns are not read.
    """
    docs = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    terms = staging.store(docs.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    common = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    common = staging.store(common.drop("docs"), "common")
    languages = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_sum"))
    languages = staging.store(docs.select("lang").distinct().join(languages, "lang", "left").na.fill(0), "languages")
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK_TERMS))
    lang_total = F.col("lang_sum") + 2 * F.col("terms")
    numbered = common.join(languages, "lang").withColumn("block", block).select(
        "lang", "term", "block", scaled_share(F.col("lang_n"), lang_total).alias("q"),
        (F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1).alias("id"))
    counts = staging.store(terms.drop("docs").join(numbered, ["lang", "term"]), "counts")

    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(languages, "lang")
    groups = staging.store(groups.select("lang", "source", (F.coalesce("n", F.lit(0)) + 2 * F.col("terms")).alias("total")), "groups")
    widths = counts.groupBy("lang", "block").agg((F.max("id") + 1).alias("width"))
    empty = languages.where("terms = 0").select("lang", F.lit(0).cast("long").alias("block"), F.lit(0).alias("width"))
    pairs = _source_gaps(groups, counts, widths.unionByName(empty))

    p = scaled_share(F.col("n"), F.col("total"))
    used = counts.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), "q")
    used = used.where("p > q").select("lang", "source", "part", "item", gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, used)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))
