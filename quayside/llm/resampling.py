"""Importance resampling of a corpus towards the word use of target texts.

Every run of one or two words is a feature and falls into one of ``BUCKETS`` buckets. Arrays
with one count for each bucket, summed over all partitions, say how much more often the
target texts use a bucket than the corpus does. A document's weight is the mean of its
features' gains. Weights with Gumbel noise, sorted from the top, draw documents without
replacement with a chance that grows with their weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import text_slices
from quayside.llm.partial_sums import sum_arrays
from quayside.llm.radix import radix_ranks
from quayside.llm.staging import Staging
from quayside.llm.words import letter_table, word_slices

BUCKETS = 10_000
_WORDS = letter_table(b"abcdefghijklmnopqrstuvwxyz0123456789")


def feature_buckets(text: bytes) -> np.ndarray:
    """The bucket of every single word and of every two neighbouring words, by the CRC-32 of
    their text. A pair's checksum goes on from that of its first word."""
    parts, last = [], []
    for words in word_slices(text, _WORDS):
        ones = list(map(crc32, words))
        second = words if last else words[1:]
        pairs = map(crc32, map(b" ".__add__, second), chain(last, ones))
        parts.append(np.fromiter(chain(ones, pairs), np.uint32, len(ones) + len(second)) % BUCKETS)
        last = ones[-1:]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS)
        for _, part in text_slices(batches):
            total += np.bincount(np.concatenate([feature_buckets(t) for t in part]), minlength=BUCKETS)
        return total

    return np.zeros(BUCKETS) + sum_arrays(texts.select("text"), count)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to use each bucket, rounded
    down. One count and ``BUCKETS`` counts are added to a bucket and to a total."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on ``seed`` and ``key`` alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, staging: Staging, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    ``docs`` (doc_id, text) and ``target`` (text) are read as a whole; their other columns
    are not read. Returns for every document doc_id, n_features, weight, score and rank: 1, 2,
    3 and so on for the drawn ones from the highest score down, null for all others. Equal
    scores go by the smaller doc_id; a null doc_id comes last. A null text has no words and
    weight 0. Repeated rows are drawn on their own. An empty target makes rare buckets gain
    most; an empty corpus gives no rows.
    """
    gains = bucket_gains(_bucket_counts(docs), _bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [feature_buckets(t) for t in texts]
            size = np.array([len(f) for f in found], np.int64)
            sums = np.append(0, np.cumsum(gains[np.concatenate(found)]))
            ends = np.cumsum(size)
            weight = (sums[ends] - sums[ends - size]) // np.maximum(size, 1)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_features": size, "weight": weight})

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_features long, weight long")
    scored = staging.store(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    # n words make n + (n - 1) features.
    enough = F.col("n_features") >= 2 * least_words - 1
    eligible, top = scored.where(enough).agg(F.count("*"), F.max("score")).first()
    by_score = scored.where(enough).select(
        "*", (F.lit(top).cast("long") - F.col("score")).alias("_below"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("_id"))
    ranked = radix_ranks(by_score, ["_below", "_id"], staging)
    drawn = F.when(F.col("place") < percent * eligible // 100, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, drawn.alias("rank")).unionByName(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))
