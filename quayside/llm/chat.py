"""Chat formatting of conversations whose turns hold typed content parts.

A visitor flattens text, image, audio and document parts into one text with ordered
placeholders, and records what each placeholder refers to and how many tokens it expands to.

Template marks look like ``<|im_start|>``. A text that holds such a string gets a backslash
into it (``<\\|im_start|>``), which reading back removes, so texts never act as marks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LEARNED_ROLE = "assistant"
PATCH = 28  # pixels that one image token covers in each direction
AUDIO_TOKENS = 25  # for each second
PAGE_TOKENS = 256
PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("conv_id long, position long, formatted string, loss array<struct<start: long, length: long>>, "
             "attachments array<struct<kind: string, uri: string, tokens: long>>")
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + "([^\n]*)\n(.*)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn, in order. Numbers missing from a part count as zero;
    a part of unknown kind gives its text. ``numbered`` attachments precede this turn."""

    def __init__(self, numbered: int = 0) -> None:
        self.numbered = numbered
        self.pieces: list[str] = []
        self.length = 0
        self.texts: list[dict] = []  # where the pieces that are text lie
        self.attachments: list[dict] = []
        self._open: list[str] = []

    def visit(self, part: dict | None) -> None:
        if part is not None:
            getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self._open.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * PAGE_TOKENS)

    def content(self) -> str:
        self._close_text()
        return "".join(self.pieces)

    def _attach(self, part: dict, tokens: int) -> None:
        self._close_text()
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "tokens": tokens})
        self._add(f"<|{part['kind']} {self.numbered + len(self.attachments)}|>")

    def _close_text(self) -> None:
        # Neighbouring texts are escaped as one: a mark may begin in one and end in the next.
        text, self._open = escape("".join(self._open)), []
        if text:
            self.texts.append({"start": self.length, "length": len(text)})
            self._add(text)

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their text as the only content part."""
    part = F.struct(F.lit("text").alias("kind"), "text", *[F.lit(None).alias(c) for c in ("uri", "width", "height", "seconds", "pages")])
    return turns.select("conv_id", "turn", "role", F.array(part).cast(f"array<{PART}>").alias("parts"))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])))])
    last, position, numbered = None, 0, 0
    for batch in _slices(batches):
        out = []
        for row in batch.to_pylist():
            position, numbered = (position + 1, numbered) if last == (row["conv_id"],) else (0, 0)
            last = (row["conv_id"],)
            visitor = PartVisitor(numbered)
            for part in row["parts"] or ():
                visitor.visit(part)
            content = visitor.content()
            numbered += len(visitor.attachments)
            head = f"{START}{escape(row['role'] or '').replace(chr(10), LINE)}\n"
            learned = visitor.texts if row["role"] == LEARNED_ROLE else []
            out.append({"conv_id": row["conv_id"], "position": position, "formatted": f"{head}{content}{END}\n",
                        "loss": [{"start": len(head) + t["start"], "length": t["length"]} for t in learned], "attachments": visitor.attachments})
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format turns (conv_id, turn, role, parts), each conversation's in order of ``turn``.

    Returns one row per turn: conv_id, position from 0, the formatted text, the spans of it that
    count for the loss (the assistant's texts, without placeholders) and the attachments of its
    placeholders, which are numbered from 1 through the whole conversation. A conversation's text
    is its rows' texts one after another. Null roles,
    texts and part lists count as empty. Turns of equal number are ordered by role and parts,
    and repeated rows stay. Other columns are not read.

    Turns are sorted within a task and pass through one by one, so a conversation of any
    length needs no more memory than its longest turn.
    """
    turns = turns.select("conv_id", "turn", "role", "parts").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "role", "parts").select("conv_id", "role", "parts").mapInArrow(_format, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and content of a formatted turn, with all escapes removed."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role.replace(LINE, "\n")), unescape(content)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    rows = (row for batch in _slices(batches) for row in batch.to_pylist())
    out = []
    for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
        turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for row in own:
            role, content = read_turn(row["formatted"])
            turns.update(f"{role}\n{content}\n".encode())
            learned = "".join(unescape(row["formatted"][x["start"]:x["start"] + x["length"]]) for x in row["loss"])
            loss.update(learned.encode())
            n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(row["formatted"])
        out.append({"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": chars})
        if len(out) == 1000:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema=schema)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back, straight from :func:`format_conversations`, whose order this
    relies on, and return one row per conversation: the number of turns, digests of all turns
    and of the text under the loss mask, and lengths in characters."""
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
