"""Encoding and decoding of a corpus by content-defined chunk reuse.

A rolling hash over the last bytes decides where a text is cut, so a passage that many
documents share is cut alike in all of them, wherever it stands. Each chunk is encoded once
and found again by its bytes. A cut may fall inside a word; the join is repaired by encoding
the text from the last white space before the cut to the first one after it. There the
encoding agrees exactly with that of the chunks, because no token crosses white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.columns import text_slices
from quayside.llm.tokens import WordEncoder, encoder

WINDOW_STEPS = 4  # each doubles the rolling window: 16 bytes
CUT_MASK = np.uint32(0x3FF << 20)  # a cut every 1,024 bytes on average
CACHED_BYTES = 24 << 20
_WHITE = b" \t\n\v\f\r"
_ROLL = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text where the hash of the last 16 bytes has ten zero bits."""
    if len(text) < 16:
        return [text] if text else []
    rolled = _ROLL.take(np.frombuffer(text, np.uint8), mode="clip")
    for step in range(WINDOW_STEPS):
        width = 1 << step
        rolled[width:] += rolled[:-width] << np.uint32(width)
    cuts = np.flatnonzero((rolled[15:] & CUT_MASK) == 0) + 16
    edges = [0, *cuts[cuts < len(text)].tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps recent chunks up to ``CACHED_BYTES``."""

    def __init__(self, words: WordEncoder):
        self.words = words
        self.known: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.size = 0

    def _learn(self, new: list[bytes]) -> None:
        """Keep, for each chunk, the word part before its first white space, the ids of the
        whole words, and the word part after its last white space; None without white space."""
        inner, parts = [], []
        for chunk in new:
            body = chunk.translate(_BLANKED)
            first, last = body.find(b" "), body.rfind(b" ")
            parts.append((chunk[:first], chunk[last + 1:]) if first >= 0 else None)
            inner.append(chunk[first:last + 1] if first >= 0 else b"")
        for chunk, part, ids in zip(new, parts, self.words.encode(inner), strict=True):
            self.known[chunk] = part and (part[0], ids, part[1])
            self.size += len(chunk) + len(ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if self.size > CACHED_BYTES:
            self.known, self.size = {}, 0
        cut = [chunks(text) for text in texts]
        self._learn(list(set().union(*cut).difference(self.known)))
        rows, joins = [], set()
        for pieces in cut:
            row, word = [], []
            for piece in pieces:
                part = self.known[piece]
                if part is None:
                    word.append(piece)
                    continue
                row += (b"".join([*word, part[0]]), part[1])
                word = [part[2]]
            row.append(b"".join(word))
            joins.update(row[::2])
            rows.append(row)
        joins = list(joins)
        repaired = dict(zip(joins, self.words.encode(joins), strict=True))
        # Even places hold words that a cut went through, odd places the ids between them.
        return [b"".join(repaired[x] if i % 2 == 0 else x for i, x in enumerate(row)) for row in rows]


_BLANKED = bytes(32 if b in _WHITE else b for b in range(256))
_ENCODERS: dict[str | None, ChunkEncoder] = {}


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every whole text (doc_id, text), and the text they decode to.

    Returns doc_id, n_tokens, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. A null text counts as empty: no ids, and an empty decoded text. Repeated rows
    each give a row. Other columns are not read. Without ``tokenizer_path`` each worker takes
    the default vocabulary of the folder that TOKENIZER_DIR names.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        reuse = _ENCODERS.setdefault(tokenizer_path, ChunkEncoder(words))
        for rows, texts in text_slices(batches):
            ids = reuse.encode(texts)
            decoded = [words.decode(x) for x in ids]
            yield pa.record_batch([rows.column("doc_id"), [len(x) // 4 for x in ids], ids, decoded], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")
