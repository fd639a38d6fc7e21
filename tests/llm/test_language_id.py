"""Language identification: the automaton and the parse against plain Python, and its accuracy."""

import random

import numpy as np

from quayside.llm import language_id
from quayside.llm.staging import Staging

# Made up for the test: syllables that tell three languages apart.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tun"], "bb": ["sch", "ein", "ber", "lich"], "cc": ["eau", "oix", "ent", "ça"]}


def prose(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_the_automaton_spells_exactly_the_runs_of_its_sample():
    sample = bytes(random.Random(5).choices(range(3), k=60))
    moves = language_id.suffix_automaton(sample)
    spelled, ends = set(), [(0, b"")]
    while ends:
        state, path = ends.pop()
        spelled.add(path)
        ends += [(target, path + bytes([symbol])) for symbol, target in moves[state].items()]
    assert spelled == {sample[a:b] for a in range(61) for b in range(a, 61)}


def phrases(text, sample):
    n = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        n, at = n + 1, at + size
    return n


def test_costs_count_the_longest_matches():
    rng = random.Random(6)
    samples = tuple(language_id.symbols(prose(lang, 80, rng).encode()).tobytes() for lang in SYLLABLES)
    texts = [prose(lang, n, rng).encode() for lang in SYLLABLES for n in (1, 7, 150, 700)] + [b"", b"123", "zzz 日本".encode()]
    costs = language_id.CrossParser(samples).costs(texts)
    for text, row in zip(texts, costs, strict=True):
        coded = language_id.symbols(text).tobytes()
        pieces = [coded[i:i + language_id.PIECE] for i in range(0, len(coded), language_id.PIECE)]
        assert np.allclose(row, [sum(phrases(p, s) for p in pieces) * np.log2(len(s) + 2) for s in samples])


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(7)
    rows = [(i, prose(lang, rng.randint(3, 60), rng), lang, "own") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    odd = [(900, None, "aa", ""), (901, "", None, ""), (902, "42 !?", "bb", ""), (903, prose("cc", 30_000, rng), None, ""), (904, "ß", None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string").repartition(3)
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs, docs.where("doc_id % 2 = 0"), Staging(spark, "test")).collect()}
    assert len(found) == 405
    held_out = [found[i]["lang_pred"] == lang for i, _, lang, _ in rows if i % 2]
    assert np.mean(held_out) > 0.98
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "cc"] and found[904]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.predict_languages(docs, docs, Staging(spark, "test")).collect()] == [(1, "und", 0.0)]
    assert language_id.predict_languages(docs.limit(0), docs, Staging(spark, "test")).count() == 0
