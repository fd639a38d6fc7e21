"""A quality classifier over document statistics.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model. Each
partition sums its part of the normal equations, the sum is solved with a ridge penalty, and
isotonic calibration turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import text_slices
from quayside.llm.partial_sums import sum_arrays
from quayside.llm.staging import Staging
from quayside.llm.words import distinct, hash_spans

FEATURES = 384  # random Fourier features
WIDTH = 3.0  # of the kernel, in standard deviations of a statistic
RIDGE = 1e-3
BINS = 2000  # of fitted values, for the calibration
KEEP = 0.3
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".!?", b",;:", b"|", b"#$%&*@~^",
            b"<>{}[]()/\\=_", bytes(range(128, 256))]


def statistics(text: bytes) -> list[float]:
    """Shares of character classes, lengths of words and lines, and how much repeats. The
    whole text counts; an empty text has zeros."""
    buf = np.frombuffer(text, np.uint8)
    size = max(1, len(buf))
    counts = np.bincount(buf, minlength=256)
    shares = counts / size
    inside = np.concatenate([[False], buf > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words, lengths = max(1, len(starts)), ends - starts
    hashes = hash_spans(buf, starts, ends)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ended = buf[ends - 1]
    return [
        np.log1p(len(buf)), np.log1p(len(starts)), lengths.mean() if len(starts) else 0, lengths.std() if len(starts) else 0,
        *(shares[list(c)].sum() for c in _CLASSES), -(shares[shares > 0] * np.log(shares[shares > 0])).sum(),
        len(distinct(hashes)) / words, (hashes[1:] == hashes[:-1]).sum() / words, len(set(lines)) / max(1, len(lines)),
        np.log1p(len(starts) / max(1, len(lines))), np.isin(ended, list(b".!?")).sum() / words,
        np.isin(ended, list(b"#$%&*|")).sum() / words,
    ]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "x": pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))})


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Kernel:
    """Standardised statistics and their random Fourier features."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        random = np.random.default_rng(5)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1)
        self.turn = random.normal(size=(len(mean), FEATURES)) / (WIDTH * np.sqrt(len(mean)) / 2)
        self.shift = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.deviation, -6, 6)
        return np.hstack([np.ones((len(x), 1)), np.cos(z @ self.turn + self.shift)])


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to those of the bins, by pooling neighbours that
    break the order. An empty bin has the rate of the last one before it with rows, or else of
    the first. Half a positive in one row, added to the whole, keeps all rates from 0 and 1."""
    filled = np.flatnonzero(counts)
    if not len(filled):
        return np.full(len(counts), 0.5)
    pools: list[list[float]] = []  # rows, positives, bins
    for n, p in zip(counts[filled], positives[filled], strict=True):
        pools.append([n, p, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    total = counts.sum()
    rates = np.repeat([(p / n * total + 0.5) / (total + 1) for n, p, _ in pools], [int(b) for *_, b in pools])
    return rates[np.maximum(np.searchsorted(filled, np.arange(len(counts)), side="right") - 1, 0)]


def score_quality(docs: DataFrame, labels: DataFrame, staging: Staging) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, label).

    Returns doc_id and score, from 0 to 1, higher where label 1 is likelier. A null text
    counts as empty and is scored too. Labels that are null, or without a document, are not
    used; if none is left, every score is 0.5. Only the text is used, and all of it. Other
    columns are not read. All labelled rows take part in the fit.
    """
    known = staging.store(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, x array<double>"), "statistics")
    train = staging.store(known.join(labels.where("label is not null").select("doc_id", F.col("label").cast("double")), "doc_id"), "train")

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(3)
        for batch in batches:
            x = _matrix(batch.column("x"))
            rows = np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]) if len(x) else np.zeros(1)
            total = rows if len(total) != len(rows) else total + rows
        return total if len(total) > 3 else np.zeros(1 + 2 * len(statistics(b"")))

    sums = sum_arrays(train, moments)
    if np.ndim(sums) == 0 or not sums[0]:
        return known.select("doc_id", F.lit(0.5).alias("score"))
    mean, square = np.split(sums[1:] / sums[0], 2)
    kernel = Kernel(mean, np.sqrt(np.maximum(0, square - mean * mean)))
    side = FEATURES + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((side + 1, side))
        for batch in batches:
            if batch.num_rows:
                z = kernel(_matrix(batch.column("x")))
                total[:side] += z.T @ z
                total[side] += batch.column("label").to_numpy(zero_copy_only=False) @ z
        return total.ravel()

    total = sum_arrays(train, equations).reshape(side + 1, side)
    weights = np.linalg.solve(total[:side] + RIDGE * sums[0] * np.eye(side), total[side])

    def bin_of(x: np.ndarray) -> np.ndarray:
        return np.clip((kernel(x) @ weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)

    def rates(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        count = np.zeros((2, BINS))
        for batch in batches:
            if batch.num_rows:
                bins, label = bin_of(_matrix(batch.column("x"))), batch.column("label").to_numpy(zero_copy_only=False)
                count += [np.bincount(bins, minlength=BINS), np.bincount(bins, label, minlength=BINS)]
        return count.ravel()

    curve = isotonic(*sum_arrays(train, rates).reshape(2, BINS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = curve[bin_of(_matrix(batch.column("x")))] if batch.num_rows else np.zeros(0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": values})

    return known.mapInArrow(score, "doc_id long, score double")
