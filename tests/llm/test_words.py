"""Long texts are hashed in pieces and give the same shingles as short ones."""

import random

import numpy as np
import pytest

from quayside.llm import words


def some_text(seed: int) -> bytes:
    rng = random.Random(seed)
    parts = [rng.choice(["a", "Bc", "déf", "w" * rng.randrange(1, 90)]) + rng.choice([" ", "\n", "\t \r\n", "\x0b"]) for _ in range(300)]
    return "".join(parts).encode()


@pytest.mark.parametrize("piece", [1, 7, 64, 1000])
@pytest.mark.parametrize("width", [1, 5])
def test_pieces_lose_no_shingle(monkeypatch, piece, width):
    texts = [None, b"", b" \n", b"one", b"one two three", b"x" * 500, b" " * 500 + b"a b c d e f", *map(some_text, range(5))]
    whole = [words.shingle_set(t, width) for t in texts]
    monkeypatch.setattr(words, "PIECE", piece)
    for text, expected in zip(texts, whole, strict=True):
        assert np.array_equal(words.shingle_set(text, width), expected)


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_span_hashes_do_not_depend_on_pieces(monkeypatch, piece):
    text = np.frombuffer(some_text(9)[:900], np.uint8)
    edges = np.random.default_rng(1).integers(0, len(text) + 1, (2, 200))
    starts, ends = edges.min(0), edges.max(0)
    whole = words.hash_spans(text, starts, ends)
    monkeypatch.setattr(words, "PIECE", piece)
    assert np.array_equal(words.hash_spans(text, starts, ends), whole)
    same = [words.hash_spans(text[a:b], np.array([0]), np.array([b - a]))[0] for a, b in zip(starts, ends, strict=True)]
    assert np.array_equal(same, whole)
