"""Packing token sequences into fixed windows by the sum-of-squares rule.

``counts[level]`` says how many open windows hold ``level`` tokens. Each document goes to the
level that keeps the sum of squared counts smallest, so no level piles up windows that
nothing fits. A document longer than a window is cut into full ones and a rest. Others are cut
only to fill a window when too many are open and no two fit together, and at a task's end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quayside.llm.columns import text_slices
from quayside.llm.tokens import encoder

WINDOW = 4096
END_ID = 2
MAX_OPEN = 4096  # windows, which hold 64 MiB of ids at most
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, bytes, int]  # doc_id, start, ids, tokens in the document


def _move(source: list[Piece], target: list[Piece], room: int) -> int:
    """Move pieces from the end of ``source``, the last one cut if need be, until ``room``
    tokens are filled or none are left. Returns the room that remains."""
    while source and room:
        doc_id, start, ids, total = source.pop()
        n = min(room, len(ids) // 4)
        target.append((doc_id, start, ids[:n * 4], total))
        if n * 4 < len(ids):
            source.append((doc_id, start + n, ids[n * 4:], total))
        room -= n
    return room


class Packer:
    """One task's open windows. At most ``MAX_OPEN`` stay open, so memory is bounded."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.counts = np.zeros(WINDOW + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.rows: list[tuple] = []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        total, whole = len(ids) // 4, len(ids) // 4 // WINDOW * WINDOW
        for start in range(0, whole, WINDOW):
            self._close([(doc_id, start, ids[start * 4:(start + WINDOW) * 4], total)])
        size = total - whole
        if not size:
            return
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h] + 1); a new window or a full one drops a term.
        change = 2 * (self.counts[size:] - self.counts[:WINDOW + 1 - size] + 1)
        change[0] = 2 * self.counts[size] + 1
        change[-1] = 1 - 2 * self.counts[WINDOW - size] if size < WINDOW else 0
        change[1:][self.counts[1:WINDOW + 1 - size] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        pieces = self.open[level].pop() if level else []
        pieces.append((doc_id, whole, ids[whole * 4:], total))
        self.counts[level] -= level > 0
        if level + size == WINDOW:
            self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1
            if self.counts.sum() > MAX_OPEN:
                self.join()

    def join(self) -> None:
        """Leave one open window less, and all others as they are. The two that together come
        closest to a full window are joined. If no two fit, the fullest is filled from the
        emptiest, which cuts one document at most."""
        levels = np.repeat(np.arange(WINDOW + 1), self.counts)
        partner = np.minimum(np.searchsorted(levels, WINDOW - levels, side="right"), np.arange(len(levels))) - 1
        together = np.where(partner >= 0, levels + levels[partner], 0)
        one = int(np.argmax(together)) if together.any() else -1
        full, other = int(levels[one]), int(levels[partner[one]] if together.any() else levels[0])
        pieces, rest = self._take_out(full), self._take_out(other)
        room = _move(rest, pieces, WINDOW - full)
        if room:
            self._put_back(pieces, WINDOW - room)
        else:
            self._close(pieces)
        if rest:
            self._put_back(rest, full + other - WINDOW)

    def _take_out(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.open[level].pop()

    def _put_back(self, pieces: list[Piece], level: int) -> None:
        self.counts[level] += 1
        self.open[level].append(pieces)

    def finish(self) -> None:
        """Join the open windows until one is left, and cut that one at powers of two."""
        while self.counts.sum() > 1:
            self.join()
        if not self.counts.any():
            return
        left = int(np.argmax(self.counts))
        pieces = self._take_out(left)[::-1]
        while left:
            current, size = [], 1 << (left.bit_length() - 1)
            _move(pieces, current, size)
            self._close(current)
            left -= size

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of at most 4,096 tokens.

    A document's tokens are the ids of its whole text and then the end id; a null text counts
    as empty and so gives the end id alone. Returns one row per piece: doc_id, start (tokens
    of the document before it), length, ``ids`` (little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset in that sequence. All sequences are full but for the
    last ones of a task, whose lengths are powers of two, so none needs padding. Repeated rows
    are packed once each. Other columns are not read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    end = np.array([END_ID], "<u4").tobytes()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 7, schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence ids follow from the task's place and the order of its rows.
        packer = Packer(TaskContext.get().partitionId() << 32)
        for rows, texts in text_slices(batches):
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(tokenizer_path).encode(texts), strict=True):
                packer.add(doc_id, ids + end)
            yield batch(packer.take())
        packer.finish()
        yield batch(packer.take())

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
