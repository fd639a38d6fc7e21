"""The audit of sources against plain Python with exact integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quayside.llm import divergence
from quayside.llm.staging import Staging

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def gap(p, q):
    return (p - q) ** 2 // (p + q)


def expected_rows(docs, least_docs):
    groups, texts_with = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or ""][source or ""].update(terms)
        texts_with[lang or ""].update(set(terms))
    rows = []
    for lang, sources in groups.items():
        kept = [t for t, n in texts_with[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        everywhere = shares(sum(sources.values(), Counter()))
        of = {s: shares(c) for s, c in sources.items()}
        for source, p in of.items():
            pairs = [(sum(gap(p[t], q[t]) for t in kept), other) for other, q in of.items() if other != source]
            terms = [(gap(p[t], everywhere[t]), t) for t in kept if sources[source][t] and p[t] > everywhere[t]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("tile, block", [(2, 4), (256, 2048)])
def test_audit_equals_plain_python(spark, monkeypatch, tile, block):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rng = random.Random(2)
    words = [*"abcdefghijklmnop", "Über", "a-b", "x1y", "日本語"]
    docs = [(" ".join(rng.choices(words[: 4 + 4 * (n % 5)], k=rng.randint(0, 12))), rng.choice(["l1", "l2", None]), rng.choice(["s1", "s2", "S3", "ß", None]))
            for n in range(150)]
    docs += [(None, "l1", "no text"), ("", "l3", "only"), ("rare words", "l4", "s1"), ("others", "l4", "s2"), docs[0], ("a b " * 9000, "l2", "long")]
    df = spark.createDataFrame([(*d, 5) for d in docs], "text string, lang string, source string, value int").repartition(3)
    found = divergence.audit_sources(df, Staging(spark, "test"), least_docs=4)
    assert sorted(map(tuple, found.collect())) == expected_rows(docs, 4)
    assert divergence.audit_sources(df.limit(0), Staging(spark, "test")).count() == 0


def test_equal_subtrees_share_a_node():
    levels = divergence.shared_nodes(np.array([[1, 2, 0, 0], [1, 2, 3, 0], [0, 0, 1, 2]]))
    assert levels[1][0, 0] == levels[1][1, 0] == levels[1][2, 1] and levels[1][0, 1] == levels[1][2, 0]
    assert len(set(levels[2][:, 0])) == 3


def test_shares_are_exact_for_large_counts():
    n, total = np.array([10**13 + 7, 0, 9 * 10**14]), np.array([10**15 + 1, 10**15 + 1, 9 * 10**14 + 2])
    assert divergence._shares(n, total).tolist() == [1 + 10**9 * (int(a) + 2) // int(b) for a, b in zip(n, total)]
