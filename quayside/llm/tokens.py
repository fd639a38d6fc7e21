"""Token ids of whole texts under a vocabulary whose tokens never cross white space.

Such a tokenizer treats every run of characters between white space on its own, so a word's
ids can be kept and used again. Ids travel as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

from quayside.llm.merges import ODD_WORD, WordMerges

DEFAULT_FILE = "word_bpe_49k.json"
CACHED_BYTES = 128 << 20
ENTRY_BYTES = 160  # of a cached word besides its letters and ids
LONG_WORD = 64  # bytes; the library's time grows with a word's length, that of whole-array steps with its square


class WordEncoder:
    """Encodes texts word by word and keeps the ids of recent words."""

    def __init__(self, path: str, cached_bytes: int = CACHED_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids("a1 b") != self._ids("a1") + self._ids("b"):
            raise ValueError(f"{path}: tokens depend on white space, so words can't be encoded apart")
        self.merges = WordMerges.read(path)
        self.limit, self.size = cached_bytes, 0
        self.words: dict[bytes, bytes] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, words: set[bytes]) -> None:
        """Put the ids of all ``words`` into the cache, which starts anew when it is full."""
        if self.size > self.limit:
            self.words, self.size = {}, 0
        new = words.difference(self.words)
        # A word of n bytes has n ids at most, of four bytes each.
        self.size += len(new) * ENTRY_BYTES + 2 * sum(map(len, new))
        if self.merges and new:
            other = {w for w in new if len(w) > LONG_WORD}
            other.update(w.encode() for w in ODD_WORD.findall(b"\n".join(new - other).decode()))
            plain = list(new - other)
            self.words.update(zip(plain, self.merges.encode(b"\n".join(plain).decode()), strict=True))
            new = other
        for word in new:
            self.words[word] = np.array(self._ids(word.decode()), "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text, exactly as the tokenizer gives them for the whole text."""
        split = [text.split() for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with a blank between them, which is how a tokenizer without a
        decoder of its own writes ids as text."""
        return b" ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()


@functools.lru_cache(maxsize=2)
def encoder(path: str | None = None) -> WordEncoder:
    """This process's encoder for the vocabulary file at ``path``, or the default file of the
    folder that TOKENIZER_DIR names. Python workers serve many tasks, so words learned in one
    task serve the next."""
    return WordEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
