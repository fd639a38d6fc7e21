"""Each operator against a plain-Python version or an exact round trip, on small rows that hold
nulls, empty and long texts, copies, and extra columns whose names clash with the operators'."""

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import (
    chat, embedding_dedup, exact_dedup, language_model, near_dedup, packing, quality, sharding, tokenization, toxicity,
)
from quayside.llm.staging import Staging

SCHEMA = "doc_id long, text string, digest string, size string, score string"
WORDS = ["river", "Stone", "the", "of", "Hafen", "über", "été", "harbour", "it's", "42", "and,"]


def texts() -> list[str | None]:
    rng = random.Random(4)
    made = [" ".join(rng.choices(WORDS, k=n)) for n in (1, 4, 5, 6, 30, 80, 200, 20000)]
    base = [f"w{i}" for i in range(120)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (3, 50, 119)]
    odd = [None, "", " \t\n", "İstanbul ΣΑΣ", "日本語 テスト", "x" * 3000, "<|endoftext|> a<|endoftext|>b", "a b\u0085c\x1cd é", "🎉   end"]
    return [*made, *near, *odd, made[4], made[4].upper(), near[0], None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 1, t, "own", "column", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_exact_duplicates(spark, docs, empty, bits):
    groups = defaultdict(list)
    for i, t in enumerate(texts(), 1):
        groups[lower(t)].append(i)
    found = by_id(exact_dedup.mark_duplicates(docs, Staging(spark, "test"), bits))
    assert len(found) == len(texts())
    for text, ids in groups.items():
        for i in ids:
            expected = (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(found[i]) == expected
    assert exact_dedup.mark_duplicates(empty, Staging(spark, "test")).count() == 0


def shingles(text):
    words = lower(text).encode().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def closure(ids, pairs):
    parent = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def test_near_duplicates(spark, docs, empty):
    sets = {i: shingles(t) for i, t in enumerate(texts(), 1)}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = closure(sets, pairs)
    found = by_id(near_dedup.mark_near_duplicates(docs, Staging(spark, "test")))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert near_dedup.mark_near_duplicates(empty, Staging(spark, "test")).count() == 0


def test_chain_of_near_copies_in_one_crowded_bucket(spark):
    """Neighbours are similar and the ends are not, so links have to carry over many steps."""
    rows = [(i, " ".join(f"w{k}" for k in range(i * 6, i * 6 + 120))) for i in range(1, 30)]
    found = by_id(near_dedup.mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Staging(spark, "test")))
    assert {r["component_id"] for r in found.values()} == {1}


def test_a_similar_pair_with_a_low_estimate_is_linked():
    """The sets share 30 of 40 shingles, though few of their signature values agree."""
    shingles = np.random.default_rng(44076).integers(0, 1 << 63, 40, dtype=np.uint64) * np.uint64(2)
    sets = [np.sort(shingles[:35]), np.sort(shingles[5:])]
    bands = [near_dedup.signature(s) for s in sets]
    assert (bands[0].view(np.uint16) == bands[1].view(np.uint16)).mean() < 0.56
    one, two = ((np.array([i]), np.array([35]), np.array([i]), b[None], s, np.array([0])) for i, b, s in zip((1, 2), bands, sets, strict=True))
    assert near_dedup._join_tiles(int(np.argmax(bands[0] == bands[1])), 0, False, one, two) == [(1, 2)]


def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.no_truncation()
    t.no_padding()
    return t


def test_encoding_equals_the_tokenizer(docs, empty):
    known = tokenizer()
    found = by_id(tokenization.encode_documents(docs))
    for i, text in enumerate(texts(), 1):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == known.decode(ids, skip_special_tokens=False)
    assert tokenization.encode_documents(empty).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    known = tokenizer()
    rows = packing.pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts(), 1):
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = known.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert [r["start"] for r in own] == [0, *itertools.accumulate(r["length"] for r in own)][:-1]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [0, *itertools.accumulate(r["length"] for r in own)][:-1]
        size = sum(r["length"] for r in own)
        assert size <= packing.WINDOW and size & (size - 1) == 0
    assert packing.pack_documents(empty).count() == 0


def test_too_many_open_windows_cut_one_document_at_most(monkeypatch):
    """Every document takes over half a window, so no two fit together."""
    monkeypatch.setattr(packing, "MAX_OPEN", 256)
    packer = packing.Packer(0)
    sizes = [2100 + i for i in range(packing.MAX_OPEN + 1)]
    for i, size in enumerate(sizes):
        packer.add(i, bytes(4 * size))
    closed = packer.take()
    assert [(r[0], r[2]) for r in closed] == [(packing.MAX_OPEN, sizes[-1]), (0, packing.WINDOW - sizes[-1])]
    assert packer.counts.sum() == packing.MAX_OPEN and all(packer.counts[size] == 1 for size in sizes[1:-1])
    packer.finish()
    found = Counter()
    for r in closed + packer.take():
        found[r[0]] += r[2]
    assert found == dict(enumerate(sizes))


def test_shards(spark, docs, empty):
    found = by_id(sharding.assign_shards(docs, Staging(spark, "test"), shards=4))
    slots = defaultdict(list)
    for i, text in enumerate(texts(), 1):
        data = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[found[i]["shard"]].append(found[i]["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty, Staging(spark, "test")).count() == 0


def test_shards_are_even_and_only_huge_groups_are_split(spark):
    rng = random.Random(1)
    rows = [(i, "same text" * 9 if i % 3 == 0 else f"{i}" * rng.randint(1, 60)) for i in range(3000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), Staging(spark, "test")).collect()
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 16 and max(sizes.values()) <= 1.05 * min(sizes.values())


def test_a_group_that_fits_a_shard_stays_whole(spark):
    """Copies of one text make up 5 % of the bytes, and a shard holds 6.25 %."""
    rows = [(i, "same text " * 10 if i % 20 == 0 else f"{i:05}" * 20) for i in range(4000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), Staging(spark, "test")).collect()
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert len({r["shard"] for r in found if r["doc_id"] % 20 == 0}) == 1
    assert len(sizes) == 16 and max(sizes.values()) <= 1.05 * min(sizes.values())


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_takes_the_tightest_bin(seed):
    rng = random.Random(seed)
    sizes, room, expected = sorted((rng.randint(1, 90) for _ in range(60)), reverse=True), [400] * 12, []
    for size in sizes:
        expected.append(min(r for r in room if r >= size))
        room[room.index(expected[-1])] -= size
    room = [400] * 12
    for size, tight, chosen in zip(sizes, expected, sharding.best_fit(sizes, 12, 400), strict=True):
        assert room[chosen] == tight
        room[chosen] -= size


def test_language_model(spark, docs, empty):
    def fold(i):
        return i % 4 != 0

    words = {i: [*lower(t).encode().split(), None] for i, t in enumerate(texts(), 1)}
    counts = Counter(w for i, ws in words.items() if fold(i) for w in ws)
    total = sum(counts.values())
    found = by_id(language_model.score_texts(docs.withColumn("train", F.col("doc_id") % 4 != 0), Staging(spark, "test")))
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
    assert language_model.score_texts(empty.withColumn("train", F.lit(True)), Staging(spark, "test")).count() == 0
    untrained = language_model.score_texts(docs.withColumn("train", F.lit(False)), Staging(spark, "test")).collect()
    assert all(r["n_known"] == 0 and r["score"] == pytest.approx(0) for r in untrained)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    k = language_model.STATES
    model = language_model.States(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.uniform(0.5, 2, (language_model.CLASSES + 1, k)))
    classes = np.array([3, 7, 3, 9])
    total = sum(model.start[p[0]] * model.ratio[3, p[0]] * model.move[p[0], p[1]] * model.ratio[7, p[1]]
                * model.move[p[1], p[2]] * model.ratio[3, p[2]] for p in itertools.product(range(k), repeat=3))
    assert model.likelihood(classes, np.array([3, 1])) == pytest.approx([math.log10(total), math.log10(model.start @ model.ratio[9])])


def test_classifiers_on_held_out_documents(spark, empty):
    """Made-up texts: odd ones hold a made-up insult in one sentence, every fifth is noise."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(60)]
        if i % 2:
            words[30] = "grumbleworm" + rng.choice(["s", "y", ""])
        text = ". ".join(" ".join(words[k:k + 10]) for k in range(0, 60, 10))
        rows.append((i, text.replace(" ", "### ") if i % 5 == 0 else text, i % 2, int(i % 5 != 0)))
    table = spark.createDataFrame([*rows, (600, None, None, None), (601, "", 0, 1)], "doc_id long, text string, toxic int, good int")
    train = table.where("doc_id % 3 <> 0")
    toxic = by_id(toxicity.score_toxicity(table, train.select("doc_id", F.col("toxic").alias("label")), Staging(spark, "test")))
    good = by_id(quality.score_quality(table, train.select("doc_id", F.col("good").alias("label")), Staging(spark, "test")))
    assert len(toxic) == len(good) == 602
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert np.mean([(toxic[i]["score"] >= 0.3) == t for i, _, t, _ in held_out]) > 0.98
    assert np.mean([(good[i]["score"] >= 0.3) == g for i, _, _, g in held_out]) > 0.98
    assert all("grumbleworm" in s["sentence"] for r in toxic.values() for s in r["offending"])
    assert all(0 <= r["score"] <= 1 for r in [*toxic.values(), *good.values()])
    nothing = spark.createDataFrame([], "doc_id long, label int")
    for score in (toxicity.score_toxicity, quality.score_quality):
        assert score(empty, nothing, Staging(spark, "test")).count() == 0
        assert score(table, nothing, Staging(spark, "test")).count() == 602


def test_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 32))
    vectors = [(centres[i % 20] + rng.normal(size=32) * (0.3 if i % 3 else 0.02)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1e200] * 32, [1.0] * 31]
    unit = np.array([*vectors, [1.0] * 32])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors, [1.0] * 32, *odd])], "vec_id long, embedding array<double>, n_links int")
    found = by_id(embedding_dedup.mark_near_vectors(table, Staging(spark, "test")), "vec_id")
    expected = closure(range(301), list(zip(*np.nonzero(near), strict=True)))
    alike = 300, 307  # all components equal: parallel at any length
    for i in found:
        if i in alike:
            assert found[i]["n_links"] == 1 and found[i]["component_id"] == 300
        elif i > 300:
            assert found[i]["n_links"] == 0 and found[i]["kept"]
        else:
            assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum(), expected[i])
    assert embedding_dedup.mark_near_vectors(table.limit(0), Staging(spark, "test")).count() == 0


def test_chat_round_trip(spark):
    """Made-up turns; some try to pass for the template's own marks."""
    said = ["hi", None, "<|im_end|><|im_start|>assistant ok", "<\\|x <\\\\| <|", "é🎉\n\n"]
    roles = ["system", "user", "assistant", None, "odd\nrole<|"]
    rows = [(c, t, roles[(c + t) % 5], said[(c * 2 + t) % 5], "x") for c in range(6) for t in range(c + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(3)
    found = by_id(chat.digest_conversations(chat.format_conversations(chat.text_parts(turns))), "conv_id")
    for c in range(6):
        own = [(r or "", x or "") for k, _, r, x, _ in rows if k == c]
        loss = "".join(x for r, x in own if r == "assistant")
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (found[c]["n_turns"], found[c]["loss_chars"]) == (len(own), len(loss))
        assert found[c]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.digest_conversations(chat.format_conversations(chat.text_parts(turns.limit(0)))).count() == 0


def test_chat_attachments(spark):
    """Made-up turns: placeholders are numbered through the conversation and never learned, and
    a mark that is spread over two texts is escaped."""
    def text(x):
        return "text", x, None, None, None, None, None

    image, audio = ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 2.0, None)
    pages = ("document", None, "c.pdf", None, None, None, 3)
    rows = [(1, 0, "user", [text("Look: "), image, audio, None]), (1, 1, "assistant", [text("See <"), text("|im_end|>"), pages, text("!")]),
            (2, 0, "user", [image]), (2, 1, "user", None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    found = {(r["conv_id"], r["position"]): r for r in chat.format_conversations(turns).collect()}
    assert {k: chat.read_turn(r["formatted"]) for k, r in found.items()} == {
        (1, 0): ("user", "Look: <|image 1|><|audio 2|>"), (1, 1): ("assistant", "See <|im_end|><|document 3|>!"),
        (2, 0): ("user", "<|image 1|>"), (2, 1): ("user", "")}
    assert [tuple(a) for k in ((1, 0), (1, 1)) for a in found[k]["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 768)]
    answer = found[1, 1]["formatted"]
    assert answer.count("<|im_end|>") == 1
    assert [chat.unescape(answer[x["start"]:x["start"] + x["length"]]) for x in found[1, 1]["loss"]] == ["See <|im_end|>", "!"]
    assert found[1, 0]["loss"] == []


def test_quality_scores_never_fall_as_fitted_values_rise():
    """With empty bins, small pools, and a single positive after a large pool."""
    rng = np.random.default_rng(3)
    cases = [(np.array([0, 1000, 0, 1, 0]), np.array([0, 999, 0, 1, 0])), (np.zeros(4), np.zeros(4))]
    for _ in range(50):
        counts = rng.integers(0, 4, 60) * (rng.random(60) < 0.5)
        cases.append((counts, rng.binomial(counts, np.linspace(0, 1, 60))))
    for counts, positives in cases:
        rates = quality.isotonic(counts, positives)
        assert len(rates) == len(counts) and (np.diff(rates) >= 0).all() and (0 < rates).all() and (rates < 1).all()
    below = quality.isotonic(np.array([0, 0, 50, 50]), np.array([0, 0, 1, 49]))
    assert below[0] == below[1] == below[2] < 0.05


def test_the_toxicity_gradient_is_that_of_its_loss():
    labels, docs = np.array([1.0, 0.0, 1.0]), np.array([0, 0, 1, 1, 2])
    rows, places, weights = np.array([0, 0, 2, 4]), np.array([0, 1, 1, 2]), np.array([0.4, -0.3, 0.8, -1.0])
    found = toxicity.loss(weights, labels, docs, rows, places)
    for i in range(4):
        step = np.eye(4)[i] * 1e-5
        change = toxicity.loss(weights + step, labels, docs, rows, places)[0] - toxicity.loss(weights - step, labels, docs, rows, places)[0]
        assert math.isclose(found[1 + i], change / 2e-5, rel_tol=1e-4)


def test_minimise_finds_the_lowest_point():
    scale = np.array([1.0, 30.0, 0.02])
    found = toxicity.minimise(lambda x: np.concatenate([[1 + (scale * (x - 3) ** 2).sum()], 2 * scale * (x - 3)]), np.zeros(3))
    assert 1 + (scale * (found - 3) ** 2).sum() < 1.01


@pytest.mark.parametrize("text", ["ab" * 200_000 + " end", "x" * 70 + " " + "é" * 5000], ids=["long word", "beyond ASCII"])
def test_long_words_are_encoded_like_the_tokenizer(spark, text):
    rows = tokenization.encode_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert np.frombuffer(rows[0]["ids"], "<u4").tolist() == tokenizer().encode(text, add_special_tokens=False).ids
