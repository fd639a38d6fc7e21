"""Language identification by cross-parsing.

A text is cut into phrases, each the longest run of symbols that also occurs somewhere in a
sample of a language. The language whose sample needs the fewest phrases, each priced by the
size of the sample that it points into, is the text's language. A suffix automaton of the
sample answers whether a phrase can still grow, one table look-up for each symbol.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import text_slices
from quayside.llm.staging import Staging

SAMPLE_BYTES = 1 << 17  # of labelled text, for all languages together
SAMPLE_TEXTS = 64  # for each language at most
UNKNOWN = "und"
SYMBOLS = 64
PIECE = 1024  # symbols that one row of a batch parses; a phrase ends where a piece does

# 0 for everything but letters, 1 to 26 for a-z in either case. Bytes beyond ASCII share the other symbols.
_SYMBOL = bytes((b | 32) - 96 if 97 <= b | 32 <= 122 and b < 128 else 27 + b % 37 if b >= 128 else 0 for b in range(256))
_PLAIN_LETTER = re.compile(rb"[A-Za-z]")


def symbols(text: bytes) -> np.ndarray:
    """The symbols of a text; a run of characters that are no letters is one symbol."""
    all_ = np.frombuffer(text.translate(_SYMBOL), np.uint8)
    return all_[np.append(True, (all_[1:] > 0) | (all_[:-1] > 0))] if len(all_) else all_


def has_letter(text: bytes) -> bool:
    return bool(_PLAIN_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """The moves of each state by symbol. The paths from state 0 spell exactly the runs of
    symbols that occur in ``sample``."""
    moves: list[dict[int, int]] = [{}]
    shorter, length, last = [-1], [0], 0
    for symbol in sample:
        new, state = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        shorter.append(0)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = shorter[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] > length[state] + 1:  # it also ends longer runs, so it has to be split
                split = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                shorter.append(shorter[target])
                shorter[target] = split
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = split
                    state = shorter[state]
                target = split
            shorter[new] = target
        last = new
    return moves


class CrossParser:
    """The automata of all languages as one table. State 0 has no moves at all."""

    def __init__(self, samples: tuple[bytes, ...]):
        automata = [suffix_automaton(s) for s in samples]
        sizes = [len(a) for a in automata]
        roots = np.cumsum([1, *sizes[:-1]])
        self.moves = np.zeros((1 + sum(sizes), SYMBOLS), np.int32)
        for root, automaton in zip(roots, automata, strict=True):
            for state, moves in enumerate(automaton, root):
                self.moves[state, list(moves)] = np.fromiter(moves.values(), np.int32, len(moves)) + root
        self.starts = self.moves[roots]
        self.moves = self.moves.ravel()
        self.price = np.log2([len(s) + 2 for s in samples])

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text (row) needs for its phrases in each language (column). All
        pieces of the texts are parsed side by side, longest first."""
        coded = [symbols(t) for t in texts]
        counts = [-(-len(c) // PIECE) for c in coded]
        owner = np.repeat(np.arange(len(texts)), counts)
        size = np.concatenate([np.minimum(PIECE, len(c) - np.arange(0, len(c), PIECE)) for c in coded]).astype(np.int64)
        grid = np.zeros((len(size), PIECE), np.uint8)
        grid[np.arange(PIECE) < size[:, None]] = np.concatenate(coded)
        order = np.argsort(-size, kind="stable")
        grid, owner, size = np.ascontiguousarray(grid[order].T), owner[order], size[order]
        active = np.searchsorted(-size, -np.arange(PIECE))  # pieces longer than each place
        state, phrases = np.zeros((len(self.starts), len(size)), np.int32), np.zeros((len(self.starts), len(size)), np.int32)
        for symbol, n in zip(grid, active, strict=True):
            if not n:
                break
            following = self.moves.take(state[:, :n] * SYMBOLS + symbol[:n])
            ended = following == 0
            phrases[:, :n] += ended
            state[:, :n] = np.where(ended, self.starts[:, symbol[:n]], following)
        return np.stack([np.bincount(owner, row, len(texts)) for row in phrases], axis=1) * self.price


@functools.lru_cache(maxsize=2)
def _parser(samples: tuple[bytes, ...]) -> CrossParser:
    return CrossParser(samples)


def draw_samples(labelled: DataFrame, staging: Staging) -> list[tuple[str, bytes]]:
    """At most ``SAMPLE_TEXTS`` texts of each language, picked by a hash of their id, and as many
    bytes for each language as for the others. Texts that fill over an eighth of a language's
    share come last, so that a sample has many texts; the one that overflows the share is cut.
    Languages with more labelled texts come first."""
    rows = labelled.where("lang is not null and length(text) > 0")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = max(1, SAMPLE_BYTES // max(1, len(sizes)))
    first = Window.partitionBy("lang").orderBy(F.octet_length("text") > share // 8, F.xxhash64("doc_id"), "doc_id", "text")
    picked = staging.store(rows.select("lang", F.left("text", F.lit(share)).alias("text"), F.row_number().over(first).alias("nth"))
                           .where(F.col("nth") <= SAMPLE_TEXTS), "sample")
    before = Window.partitionBy("lang").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    within = picked.withColumn("before", F.coalesce(F.sum(F.octet_length("text")).over(before), F.lit(0))).where(F.col("before") < share)
    texts: dict[str, list[str]] = {}
    for r in within.orderBy("lang", "nth").collect():  # SAMPLE_BYTES and one text more for each language
        texts.setdefault(r["lang"], []).append(r["text"])
    by_size = sorted(texts, key=lambda lang: (-sizes[lang], lang))
    return [(lang, symbols("\n".join(texts[lang]).encode()[:share]).tobytes()) for lang in by_size]


def predict_languages(docs: DataFrame, labelled: DataFrame, staging: Staging) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text), learned from the texts of
    ``labelled`` (doc_id, text, lang).

    Returns doc_id, lang_pred and score. The score compares the two cheapest languages: from
    0.5, when they are equal, to 1. Equal costs go to the language with more labelled texts. A
    text that is null or has no letter is ``UNKNOWN`` with score 0, and so are all texts if
    nothing is labelled. Rows without a language or text teach nothing. Repeated rows each give
    a row. Other columns are not read.
    """
    samples = draw_samples(labelled.select("doc_id", "text", "lang"), staging)
    names, texts_of = [name for name, _ in samples], tuple(sample for _, sample in samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            known = np.array([bool(names) and has_letter(t) for t in texts])
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if known.any():
                costs = _parser(texts_of).costs([t if k else b"" for t, k in zip(texts, known, strict=True)])
                best = costs.argmin(axis=1)
                two = np.sort(np.column_stack([costs, np.full(len(costs), np.inf)]), axis=1)[:, :2]
                score = np.where(known, 1 - two[:, 0] / np.maximum(two.sum(axis=1), 1e-9), 0.0)
            found = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": score})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
