"""A hidden Markov language model.

Latent states are trained by Baum-Welch, whose expected counts are summed over partitions.
The scaled forward recursion then gives each text's exact likelihood. A state emits a class of
words, and the class a word of it in proportion to the word's smoothed corpus frequency, so
the model's tables have a fixed size while word counts grow with the corpus.

A text's probability is thus its unigram probability times a ratio that the states explain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import text_slices
from quayside.llm.partial_sums import sum_arrays
from quayside.llm.staging import Staging
from quayside.llm.words import hash_spans

STATES = 8
CLASSES = 4096  # words by their last bytes; class 0 is the end, class CLASSES any unknown word
SUFFIX = 4  # bytes
ROUNDS = 4
SEGMENT = 128  # tokens; Baum-Welch treats these parts of a text as separate sequences
BLOCK_BYTES = 16 << 20
END = np.uint64(1)  # stands for the end token among word hashes


def tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the class of every word, A-Z lower-cased, and of the end."""
    buf = np.frombuffer(text.lower(), np.uint8)
    inside = np.concatenate([[False], (buf != 32) & ((buf < 9) | (buf > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = hash_spans(buf, np.append(starts, np.maximum(starts, ends - SUFFIX)), np.append(ends, ends))
    words, suffixes = np.split(hashes, 2)
    return np.append(words, END), np.append(suffixes % np.uint64(CLASSES - 1) + np.uint64(1), np.uint64(0)).astype(np.int32)


_BLOCK = ("block long, doc_ids array<long>, sizes array<int>, train array<boolean>, codes binary, "
          "words array<long>, counts array<long>, classes array<int>")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about 16 MiB of text: each lists its distinct words once, and its documents
    as places in that list."""
    number = TaskContext.get().partitionId() << 24

    def block(ids: list, train: list, found: list) -> pa.RecordBatch:
        sizes = [len(w) for w, _ in found]
        words, first, codes = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_inverse=True)
        classes = np.concatenate([c for _, c in found])[first]
        counts = np.bincount(codes[np.repeat(np.array(train), sizes)], minlength=len(words))
        one = lambda x, kind: pa.array([x], pa.list_(kind))
        return pa.record_batch({
            "block": pa.array([number], pa.int64()), "doc_ids": one(ids, pa.int64()), "sizes": one(sizes, pa.int32()),
            "train": one(train, pa.bool_()), "codes": [codes.astype("<u4").tobytes()], "words": one(words.view(np.int64), pa.int64()),
            "counts": one(counts, pa.int64()), "classes": one(classes, pa.int32())})

    ids, train, found, size = [], [], [], 0
    for rows, texts in text_slices(batches):
        ids += rows.column("doc_id").to_pylist()
        train += rows.column("train").to_pylist()
        found += map(tokens, texts)
        size += sum(map(len, texts))
        if size >= BLOCK_BYTES:
            yield block(ids, train, found)
            ids, train, found, size, number = [], [], [], 0, number + 1
    if ids:
        yield block(ids, train, found)


class States:
    """Start, transition and emission tables; emissions as a ratio to the unigram share of a
    class, so a state that emits like the whole corpus has ratio 1."""

    def __init__(self, start: np.ndarray, move: np.ndarray, ratio: np.ndarray):
        self.start, self.move, self.ratio = start, move, ratio

    @classmethod
    def first(cls) -> States:
        random = np.random.default_rng(3)
        ratio = np.exp(random.normal(0, 0.5, (CLASSES + 1, STATES)))
        ratio[CLASSES] = 1
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), ratio)

    def expect(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions of sequences that lie one after another."""
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # sequences longer than t
        alphas, state = [], None
        for t, n in enumerate(active):
            seen = self.ratio[classes[begin[:n] + t]]
            state = seen * (self.start if state is None else state[:n] @ self.move)
            state /= state.sum(1, keepdims=True)
            alphas.append(state)
        move, emit = np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES))
        later = np.ones((0, STATES))
        for t in range(len(active) - 1, -1, -1):
            n, alpha = active[t], alphas[t]
            back = np.ones((n, STATES))
            if len(later):
                back[: len(later)] = later @ self.move.T
                scale = (alpha[: len(later)] * back[: len(later)]).sum(1, keepdims=True)
                move += (alpha[: len(later)] / scale).T @ later
                back[: len(later)] /= scale
            at, gamma = classes[begin[:n] + t], alpha * back
            for s in range(STATES):
                emit[:, s] += np.bincount(at, gamma[:, s], CLASSES + 1)
            later = back * self.ratio[at]
        return np.concatenate([gamma.sum(0), (move * self.move).ravel(), emit.ravel()])

    def update(self, expected: np.ndarray, share: np.ndarray) -> States:
        """The tables that the expected counts make likeliest, with a little of the unigram
        shares mixed in so that no state rules a class out."""
        start, move, emit = np.split(expected, [STATES, STATES * (STATES + 1)])
        move, emit = move.reshape(STATES, STATES) + 0.1, emit.reshape(CLASSES + 1, STATES) + 50 * share[:, None]
        emit = emit / emit.sum(0)
        return States((start + 1) / (start + 1).sum(), move / move.sum(1, keepdims=True), np.where(share[:, None] > 0, emit / np.maximum(share, 1e-300)[:, None], 1))

    def likelihood(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 of each whole sequence's probability over its unigram probability."""
        order = np.argsort(-sizes, kind="stable")
        begin, total = (np.cumsum(sizes) - sizes)[order], np.zeros(len(sizes))
        active, state = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left"), None
        for t, n in enumerate(active):
            state = self.ratio[classes[begin[:n] + t]] * (self.start if state is None else state[:n] @ self.move)
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out


def score_texts(docs: DataFrame, staging: Staging) -> DataFrame:
    """log10 probabilities of every row's whole text; ``docs`` has doc_id, text and train.

    Learns from the rows whose ``train`` is true. Tokens are the words, A-Z lower-cased, and an
    end. Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (unigrams with half a count added to each known word and to one unknown word) and score
    (the hidden Markov model). A null text counts as empty: its end alone is scored. Other
    columns are not read. An empty table gives an empty result.

    Words are told apart by a 64-bit hash.
    """
    blocks = staging.store(docs.select("doc_id", "text", "train").mapInArrow(_encode, _BLOCK), "blocks")
    places = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts", "classes")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("count"), F.col("w.classes").alias("class"))
    counts = staging.store(
        places.where("count > 0").groupBy("word").agg(F.sum("count").alias("c"), F.min("class").alias("class")), "counts")
    # One row for each class, so their number is fixed.
    rows = counts.groupBy("class").agg(
        F.sum("c").alias("tokens"), F.count("*").alias("words"), F.sum((F.col("c") == 1).cast("long")).alias("single")).collect()
    tokens_, known, single = (sum(r[x] for r in rows) for x in ("tokens", "words", "single"))
    base = tokens_ + 0.5 * (known + 1)
    share = np.zeros(CLASSES + 1)
    for r in rows:
        share[r["class"]] = (r["tokens"] + 0.5 * r["words"]) / base
    per_block = staging.store(
        places.select("block", "place", "word").join(counts, "word").groupBy("block").agg(F.collect_list(F.struct("place", "c")).alias("known")), "known")

    def segments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for codes, classes, sizes, train in zip(*(batch.column(c) for c in ("codes", "classes", "sizes", "train")), strict=True):
            sizes, train = np.array(sizes.as_py()), np.array(train.as_py())
            found = classes.values.to_numpy()[np.frombuffer(codes.as_py(), "<u4")][np.repeat(train, sizes)]
            sizes = sizes[train]
            parts = -(-sizes // SEGMENT)
            cut = np.full(parts.sum(), SEGMENT)
            cut[np.cumsum(parts) - 1] = sizes - (parts - 1) * SEGMENT
            if len(cut):
                yield found, cut

    texts = blocks.select("codes", "classes", "sizes", "train")
    model = States.first()
    for _ in range(ROUNDS if tokens_ else 0):
        def expected(batches: Iterator[pa.RecordBatch], model: States = model) -> np.ndarray:
            total = np.zeros(STATES * (STATES + 1) + (CLASSES + 1) * STATES)
            for batch in batches:
                for classes, sizes in segments(batch):
                    total += model.expect(classes, sizes)
            return total

        model = model.update(sum_arrays(texts, expected), share)

    return _score(blocks, per_block, model, tokens_, base, (single + 0.5) / (tokens_ + 1) if tokens_ else 1.0)


def _score(blocks: DataFrame, per_block: DataFrame, model: States, tokens_: int, base: float, unknown: float) -> DataFrame:
    """``unknown``: the probability of an unseen word. Words seen once show how often one comes
    up (Good-Turing); known words share the rest."""
    log_known, log_unknown = np.log10(max(1 - unknown, 1e-300)), np.log10(unknown / (0.5 / base))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, classes, sizes, ids, found in zip(
                    *(batch.column(c) for c in ("codes", "classes", "sizes", "doc_ids", "known")), strict=True):
                classes, codes, sizes = classes.values.to_numpy(), np.frombuffer(codes.as_py(), "<u4"), np.array(sizes.as_py())
                count = np.zeros(len(classes), np.int64)
                if found.is_valid:
                    count[found.values.field("place").to_numpy()] = found.values.field("c").to_numpy()
                first = np.cumsum(sizes) - sizes
                log = np.log10((count + 0.5) / base)
                unigram = np.add.reduceat(log[codes], first)
                ratio = np.add.reduceat(np.where(count > 0, log_known, log_unknown)[codes], first)
                yield pa.record_batch({
                    "doc_id": ids.values, "n_tokens": sizes.astype(np.int64), "n_known": np.add.reduceat((count > 0)[codes].astype(np.int64), first),
                    "train_tokens": np.full(len(sizes), tokens_, np.int64), "base_score": unigram,
                    "score": unigram + ratio + model.likelihood(np.where(count > 0, classes, CLASSES)[codes], sizes)})

    return blocks.select("block", "codes", "classes", "sizes", "doc_ids").join(per_block, "block", "left").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
