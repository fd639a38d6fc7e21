"""Toxicity by multiple-instance learning.

Only documents are labelled, but toxicity sits in single sentences. Each sentence gets a
probability from its words; the document's is that of at least one toxic sentence (noisy-or).
Fitting the documents' labels so teaches which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import text_slices
from quayside.llm.partial_sums import sum_arrays
from quayside.llm.staging import Staging
from quayside.llm.words import hash_spans

TRAINING_DOCS = 50_000
VOCABULARY = 2048
LEAST_DOCS = 4  # toxic documents that a word must occur in
PASSES = 60  # over the labelled documents, at most
RIDGE = 2e-5
STEMS = (4, 5, 6)  # bytes
TOXIC = 0.3
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 10 if b in b".!?\n" else 32 for b in range(256))


def sentence_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of letters, A-Z lower-cased, and of its first bytes, which forms of
    one word have in common; and the number of its sentence. Sentences end at a full stop,
    exclamation mark, question mark or line feed."""
    buf = np.frombuffer(text.translate(_LETTERS), np.uint8)
    inside = np.concatenate([[False], buf > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    parts = [ends, *(np.minimum(ends, starts + n) for n in STEMS)]
    hashes = hash_spans(buf, np.tile(starts, len(parts)), np.concatenate(parts))
    return hashes, np.tile(np.searchsorted(np.flatnonzero(buf == 10), starts), len(parts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a slice, how many documents of either label it occurs in."""
    for rows, texts in text_slices(batches):
        label = rows.column("label").to_numpy(zero_copy_only=False)
        words = [np.unique(sentence_words(t)[0]) for t in texts]
        found, place = np.unique(np.concatenate(words), return_inverse=True)
        toxic = np.bincount(place, np.repeat(label, [len(w) for w in words]), minlength=len(found))
        yield pa.record_batch({"word": found.view(np.int64), "docs": np.bincount(place, minlength=len(found)), "toxic": toxic.astype(np.int64)})


def _vocabulary_places(text: bytes, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sentences and vocabulary places of a text's known words and stems. A word counts once in
    a sentence, and as many times as a longer one if it is its own stem."""
    words, sentences = sentence_words(text)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[at] == words
    kind = np.repeat(np.arange(len(STEMS) + 1), len(words) // (len(STEMS) + 1))[known]
    pairs = np.unique((kind * (sentences.max(initial=0) + 1) + sentences[known]) * len(vocabulary) + at[known])
    return pairs // len(vocabulary) % (sentences.max(initial=0) + 1), pairs % len(vocabulary)


def _packed(texts: list[bytes], labels: np.ndarray, vocabulary: np.ndarray) -> dict[str, list[bytes]]:
    """A slice of labelled documents as arrays: the label of each document, the document of
    each sentence, and the sentence and vocabulary place of each known word. Each document's
    sentences without a known word count as one sentence."""
    docs, rows, places, n = [], [], [], 0
    for doc, text in enumerate(texts):
        sentences, words = _vocabulary_places(text, vocabulary)
        own, at = np.unique(sentences, return_inverse=True)
        docs.append(np.full(len(own) + 1, doc))
        rows.append(at + n)
        places.append(words)
        n += len(own) + 1
    arrays = {"labels": labels, "docs": np.concatenate(docs), "rows": np.concatenate(rows), "places": np.concatenate(places)}
    return {name: [a.astype(np.float64 if name == "labels" else np.int32).tobytes()] for name, a in arrays.items()}


def loss(weights: np.ndarray, labels: np.ndarray, docs: np.ndarray, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How unlikely the labels of a slice are under ``weights`` (the last is the bias), as a
    negative log-likelihood, followed by its gradient."""
    p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[places], len(docs)) + weights[-1], -30, 30)))
    silent = np.bincount(docs, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels))  # log chance of no toxic sentence
    clean = np.exp(silent)
    blame = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[docs] * p
    total = -np.where(labels == 1, np.log(np.maximum(1 - clean, 1e-9)), silent).sum()
    return np.concatenate([[total], -np.bincount(places, blame[rows], len(weights) - 1), [-blame.sum()]])


def minimise(objective: Callable[[np.ndarray], np.ndarray], x: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Quasi-Newton steps with limited memory. ``objective`` gives the value and the gradient;
    it is called ``passes`` times at most, and no longer when steps stop paying."""
    value, gradient = _split(objective(x))
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    size = 1 / max(1e-9, np.abs(gradient).max())
    for _ in range(passes - 1):
        way = _descent(gradient, steps)
        new = x + size * way
        new_value, new_gradient = _split(objective(new))
        if not new_value <= value + 1e-4 * size * (gradient @ way):
            size /= 4
            continue
        if (new - x) @ (new_gradient - gradient) > 1e-12:
            steps = [*steps[-9:], (new - x, new_gradient - gradient)]
        gain, x, value, gradient, size = value - new_value, new, new_value, new_gradient, 1.0
        if gain < 1e-3 * value:
            break
    return x


def _split(sums: np.ndarray) -> tuple[float, np.ndarray]:
    return float(sums[0]), sums[1:]


def _descent(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The direction downhill, bent by the curvature that the last steps met."""
    way, shares = -gradient, []
    for moved, bent in reversed(steps):
        share = (moved @ way) / (moved @ bent)
        way = way - share * bent
        shares.append(share)
    if steps:
        moved, bent = steps[-1]
        way = way * ((moved @ bent) / (bent @ bent))
    for (moved, bent), share in zip(steps, reversed(shares), strict=True):
        way = way + moved * (share - (bent @ way) / (moved @ bent))
    return way


def score_toxicity(docs: DataFrame, labels: DataFrame, staging: Staging, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, label).

    Returns doc_id, score (0 to 1, higher where label 1 is likelier) and ``offending``: the
    sentences whose own probability is at least 0.3, each with its text and score. A null text
    counts as empty and is scored too. The fit uses at most ``training_docs`` labelled
    documents, chosen by a hash of doc_id, and their ``VOCABULARY`` most telling words; each pass
    adds up what the partitions find, and no text comes to the driver. The scores use every
    whole text. Null labels are
    not used; if none is left, every score is 0. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    sample = staging.store(
        labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs), "sample")
    train = docs.join(F.broadcast(sample), "doc_id")  # bounded by training_docs
    counts = staging.store(train.mapInArrow(_count, "word long, docs long, toxic long").groupBy("word").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")), "counts")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    # How far a word's toxic documents exceed what chance would give, in standard deviations.
    excess = (F.col("toxic") - F.col("docs") * (toxic / max(n, 1))) / F.sqrt(F.col("docs") * (toxic / max(n, 1)) + 1)
    found = counts.where(F.col("toxic") >= LEAST_DOCS).where(excess > 2).orderBy(excess.desc(), "word").limit(VOCABULARY).select("word")
    vocabulary = np.sort(np.array([r["word"] for r in found.collect()], np.int64).view(np.uint64))
    if not len(vocabulary):
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.expr("cast(array() as array<struct<sentence: string, score: double>>)").alias("offending"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.record_batch(_packed(texts, rows.column("label").to_numpy(zero_copy_only=False), vocabulary))

    packed = staging.store(train.mapInArrow(pack, "labels binary, docs binary, rows binary, places binary"), "packed")

    def objective(weights: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(len(weights) + 1)
            for batch in batches:
                for row in batch.to_pylist():
                    total += loss(weights, np.frombuffer(row["labels"]), *(np.frombuffer(row[c], np.int32) for c in ("docs", "rows", "places")))
            return total

        words = np.append(weights[:-1], 0.0)
        return sum_arrays(packed, partial) / n + np.concatenate([[RIDGE / 2 * (words @ words)], RIDGE * words])

    weights = minimise(objective, np.append(np.full(len(vocabulary), 0.5), -5.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            scores, blamed = [], []
            for text in texts:
                sentences, words = _vocabulary_places(text, vocabulary)
                own, at = np.unique(sentences, return_inverse=True)
                p = 1 / (1 + np.exp(-np.bincount(at, weights[words], len(own)) - weights[-1]))
                scores.append(1 - np.prod(1 - p) * (1 - 1 / (1 + np.exp(-weights[-1]))))
                bad = np.flatnonzero(p >= TOXIC)
                cut = text.translate(_LETTERS) if len(bad) else b""
                ends = np.concatenate([[-1], np.flatnonzero(np.frombuffer(cut, np.uint8) == 10), [len(cut)]])
                blamed.append([{"sentence": text[ends[own[i]] + 1:ends[own[i] + 1] + 1].decode().strip(), "score": float(p[i])} for i in bad])
            kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()), "offending": pa.array(blamed, kind)})

    return docs.mapInArrow(score, "doc_id long, score double, offending array<struct<sentence: string, score: double>>")
