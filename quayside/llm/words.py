"""Words and word shingles of a text, read from its UTF-8 bytes.

``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at space, tab, line feed, vertical
tab, form feed and carriage return only, so neither depends on locale or Unicode version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

PIECE = 1 << 22  # bytes of a text that are worked on at a time
_SPACE = re.compile(rb"[ \t-\r]")
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C17  # odd, so every power has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, k, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE, k, 1 << 64))])
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def _running_sums(text: np.ndarray, up: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES.take(text, mode="clip") * up[: len(text)], out=sums[1:])
    return sums


def hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``text`` (bytes) that depends on the span's bytes alone.

    Prefix sums of a polynomial hash are subtracted and shifted back, in whole-array steps. A
    long text is summed piece by piece, and only the sums at the spans' edges are kept.
    """
    up, down = _POWERS.upto(min(len(text), PIECE) + 1)
    if len(text) <= PIECE:
        sums = _running_sums(text, up)
        return mix((sums[ends] - sums[starts]) * down[starts])
    low, high, back = (np.zeros(len(starts), np.uint64) for _ in range(3))
    total = np.uint64(0)
    for offset in range(0, len(text) + 1, PIECE):
        sums = _running_sums(text[offset:offset + PIECE], up) * np.uint64(pow(_BASE, offset, 1 << 64)) + total
        first, last = (np.flatnonzero((at >= offset) & (at < offset + PIECE)) for at in (starts, ends))
        low[first], high[last] = sums[starts[first] - offset], sums[ends[last] - offset]
        back[first] = down[starts[first] - offset] * np.uint64(pow(_INVERSE, offset, 1 << 64))
        total = sums[-1]
    return mix((high - low) * back)


def span_hashes(words: list[bytes], width: int = 1) -> np.ndarray:
    """One 64-bit hash for every run of ``width`` words, in order.

    With fewer words than ``width``, the whole sequence counts as one run; without words
    there is none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(joined == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    if len(words) >= width:
        starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return hash_spans(joined, starts, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in ascending order."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of a text, in ascending order.

    A long text is cut at white space, and each part takes over the last words of the one
    before, so that its words are never all in memory at once and no shingle is missed.
    """
    text = text or b""
    found, carried, start = [], [], 0
    while start < len(text):
        cut = _SPACE.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        words = carried + words_of(text[start:end])
        if len(words) >= width:
            found.append(distinct(span_hashes(words, width)))
            words = words[len(words) - width + 1:]
        carried, start = words, end
    if not found:
        return span_hashes(carried, width)
    return found[0] if len(found) == 1 else distinct(np.concatenate(found))


def letter_table(kept: bytes) -> bytes:
    """A ``bytes.translate`` table that lower-cases A-Z and blanks every other ASCII character
    that is not in ``kept``. Characters beyond ASCII stay."""
    return bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or b in kept else 32 for b in range(256))


def word_slices(text: bytes, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text after ``table``, about ``size`` bytes at a time, so that a very long
    text never has all its words in memory at once. No word is cut."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        start = end
        if words:
            yield words
