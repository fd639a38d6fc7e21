"""Byte-pair merges of many words at once, in whole-array steps.

A tokenizer merges one word's pairs in turn, best rank first. Here one step makes the next
merge of every word that still has one, so the cost of a step is shared by all of them.
"""

from __future__ import annotations

import json
import re

import numpy as np

# The printable characters of Latin-1, where lower-casing and character classes are fixed:
# letters, digits and number signs. Words with any other character are left to the library.
_LETTERS = "a-zªµºß-öø-ÿ"
_NUMBERS = "0-9²³¹¼-¾"
# So are words with "<", which may begin a special token.
ODD_WORD = re.compile("(?:(?<=\n)|^)[!-;=-~¡-ÿ]*[^\n!-;=-~¡-ÿ][^\n]*")
_UNITS = re.compile(f"\n|'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\n{_LETTERS}{_NUMBERS}]+")
#: The word-splitting rule that the pattern above follows, as vocabulary files state it.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is
    printable, else the next free one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordMerges:
    """The merges of one vocabulary file that lower-cases, splits by ``SPLIT_RULE`` and marks
    word ends with a suffix."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        characters = _byte_characters()
        self.inner = np.array([vocab.get(c, 0) for c in characters], np.int64)
        self.final = np.array([vocab.get(c + suffix, 0) for c in characters], np.int64)
        self.size = self.mark = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.made = keys[order], order.astype(np.int32), made[order]
        # How a byte merges with the next one, which is inside a unit or ends it.
        self.first = self._ranks(np.repeat(self.inner, 512), np.tile(np.append(self.inner, self.final), 256)).astype(np.int32)

    @classmethod
    def read(cls, path: str) -> WordMerges | None:
        """The merges of the file at ``path``; None if it states other rules."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [s.get("type") for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        split = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0].get("pattern", {}).get("Regex")
        suffix = spec["model"].get("end_of_word_suffix")
        return cls(spec) if steps == ["NFC", "Replace", "Lowercase"] and split == SPLIT_RULE and suffix else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row of ``keys`` that merges each pair, or -1."""
        keys = left * self.size + right
        found = np.searchsorted(self.keys, keys)
        found[found == len(self.keys)] = 0
        return np.where(self.keys[found] == keys, found, -1)

    def encode(self, words: str) -> list[bytes]:
        """The ids of each of the ``words`` that line feeds part; none may match ``ODD_WORD``."""
        if not words:
            return []
        units = np.frombuffer("\x01".join(_UNITS.findall(words.lower())).encode() + b"\x01", np.uint8)
        ends = np.append(units[1:] == 1, True)
        symbols = np.where(ends, self.final[units], self.inner[units])
        symbols[units == 10] = self.mark
        kept = units != 1
        symbols, ends, units = symbols[kept], ends[kept], units[kept].astype(np.int32)
        alive = np.ones(len(symbols), bool)
        # merge[i]: how symbol i of those still at work merges with the next one.
        at, unit = np.arange(len(symbols)), np.append(0, np.cumsum(ends)[:-1])
        merge = np.append(self.first.take(units[:-1] * 512 + units[1:] + 256 * ends[1:]), -1)
        merge[ends] = -1
        while len(hit := np.flatnonzero(merge >= 0)):
            owner, ranks = unit[hit], self.rank[merge[hit]]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(hit))))
            best = np.flatnonzero(ranks == lowest)
            best = hit[best[np.append(True, owner[best][1:] != owner[best][:-1])]]
            symbols[at[best]] = self.made[merge[best]]
            alive[at[best + 1]] = False
            stay = np.zeros(unit[-1] + 1, bool)
            stay[owner] = True
            stay = stay[unit]
            stay[best + 1] = False
            moved = np.cumsum(stay)[best] - 1
            at, unit, merge = at[stay], unit[stay], merge[stay]
            for pair in (moved, moved[moved > 0] - 1):
                after = np.minimum(pair + 1, len(at) - 1)
                found = self._ranks(symbols[at[pair]], symbols[at[after]])
                merge[pair] = np.where((unit[pair] == unit[after]) & (after > pair), found, -1)
        ids = symbols[alive]
        ends = np.append(np.flatnonzero(ids == self.mark), len(ids)) * 4
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist(), strict=True)]
