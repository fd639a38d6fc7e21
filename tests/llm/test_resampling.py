"""Importance resampling and its distributed sort against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from quayside.llm import radix, resampling
from quayside.llm.staging import Staging

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) % resampling.BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected_rows(docs, target, percent, least_words):
    found = {i: features(t) for i, t in docs}
    corpus, wanted = Counter(b for f in found.values() for b in f), Counter(b for t in target for b in features(t))
    all_, all_wanted, n = sum(corpus.values()), sum(wanted.values()), resampling.BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_ + n) / ((corpus[b] + 1) * (all_wanted + n)))) for b in range(n)]
    rows, eligible = {}, []
    for i, f in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(f), weight, score, None]
        if len(f) >= 2 * least_words - 1:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draws_what_plain_python_draws(spark):
    rng = random.Random(3)
    words = ["river", "Stone", "of", "über", "42", "it's", "日本語", "end."]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 19, 20, 21, 60]))) for _ in range(200)]
    docs = list(enumerate([*texts, None, "", " .,;", "x" * 3000, " ".join(rng.choices(words, k=40_000)), texts[0]], -5))
    target = ["stone river stone", None, "of 42"]
    df = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    found = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), Staging(spark, "test"), percent=40)
    assert {r["doc_id"]: list(r)[1:] for r in found.collect()} == expected_rows(docs, target, 40, 20)


def test_a_text_longer_than_a_slice_keeps_the_pairs_across_slices():
    text = "one two three four five " * 60_000
    assert Counter(resampling.feature_buckets(text.encode()).tolist()) == Counter(features(text))


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs.select("text"), Staging(spark, "test")).count() == 0


@pytest.mark.parametrize("bits, block", [(3, 7), (12, 1 << 20)])
def test_places_are_ranks(spark, monkeypatch, bits, block):
    monkeypatch.setattr(radix, "DIGIT_BITS", bits)
    monkeypatch.setattr(radix, "BLOCK_ROWS", block)
    rng = random.Random(1)
    rows = [(rng.choice([-3, 0, 5, 1 << 40]), rng.randrange(-(1 << 62), 1 << 62)) for _ in range(150)]
    rows += [(0, i) for i in range(40)] + [(0, 7)] * 3
    df = spark.createDataFrame(rows, "a long, b long").repartition(4)
    found = sorted((r["place"], r["a"], r["b"]) for r in radix.radix_ranks(df, ["a", "b"], Staging(spark, "test")).collect())
    assert found == [(i, *r) for i, r in enumerate(sorted(rows))]
