"""Shards, packed sequences and near-duplicate classes, checked on whole results."""
import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkeda.llm import bagminhash, near_duplicates, packing, sharding
from sparkeda.llm.components import components

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(rng, n):
    return [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randint(0, 400)}" for _ in range(n)]


def test_shards(spark):
    rng = random.Random(1)
    texts = [None, "", ""] + [" ".join(words(rng, rng.randint(1, 90))) for _ in range(3000)]
    texts += ["a text that many rows share"] * 400 + ["é" * 50]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    for fan_in, apart in ((20_000, 8), (500, 400)):  # one level, then several
        rows = sharding.shard_documents(docs, 8, fan_in=fan_in).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
        shards, load, slots = defaultdict(set), Counter(), defaultdict(list)
        for r in rows:
            body = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(body) + 8, zlib.crc32(body))
            shards[body].add(r["shard"])
            load[r["shard"]] += r["size"]
            slots[r["shard"]].append(r["slot"])
        assert all(len(s) == 1 for s in shards.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(load.values()) - min(load.values()) <= apart


def test_shards_do_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(1, 3000)) for i in range(1500)]
    found = []
    for parts in (1, 7):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found.append({r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shard_documents(docs, 6, fan_in=300).collect()})
    assert found[0] == found[1]


def test_packing_keeps_columns_with_clashing_names(spark):
    rows = [(i, 0, 1 + i % 9, i, -i, 7, 3 * i) for i in range(50)]
    names = ["doc_id", "piece", "length", "_bucket", "_rank", "offset", "_place"]
    packed = packing.pack(spark.createDataFrame(rows, names), 10)
    assert packed.columns == ["doc_id", "piece", "length", "_bucket", "_rank", "_place", "sequence_id", "offset"]
    assert sorted(tuple(r)[:6] for r in packed.collect()) == [r[:5] + r[6:] for r in rows]


def test_shards_of_few_rows(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), 24).count() == 0
    assert sharding.shard_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), 24).count() == 1


def test_fullest_combination():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randint(5, 40)
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(1, 8)))
        chosen = packing.fullest(counts, capacity)
        assert not Counter(chosen) - counts and chosen[0] == max(counts)
        rest = list((counts - Counter(chosen[:1])).elements())
        best = max(s for n in range(len(rest) + 1) for c in itertools.combinations(rest, n)
                   if (s := chosen[0] + sum(c)) <= capacity)
        assert sum(chosen) == best


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(2)
    odd = [None, "", "It's ÉTÉ, isn't it?  naïve café Σοφίας ΟΔΟΣ", "a\x1cb c", "<|endoftext|> x<|startoftext|>y 12,5% été",
           "İstanbul ŒUVRE 漢字 ½ #$%&*** 😀", "one. two, THREE. ... '' re's ,", "word " * 9000]
    texts = odd + [" ".join(words(rng, rng.randint(1, 900))) for _ in range(150)] + ["copies of a text"] * 70
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.token_pieces(docs, TOKENIZER)
    ids = {(r["doc_id"], r["piece"]): (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in pieces.collect()}
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = [ids[k] for k in sorted(ids) if k[0] == i]
        assert [x for _, part in own for x in part] == want, text
        assert [start for start, _ in own] == list(range(0, len(want), 4096))
    packed = packing.pack(pieces.drop("ids")).collect()
    assert {(r["doc_id"], r["piece"]) for r in packed} == set(ids) and len(packed) == len(ids)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 4096
    total = sum(r["length"] for r in packed)
    assert len(sequences) <= 1.03 * total / 4096 + 1


def test_words_before_marks_are_tokenized_without_the_marks(monkeypatch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    whole, encode = [], packing.WordTokens._encode
    monkeypatch.setattr(packing.WordTokens, "_encode", lambda self, text: whole.append(text) or encode(self, text))
    tokens = packing.WordTokens(TOKENIZER)
    whole.clear()
    text = " ".join(f"{a}{b}{marks}" for a in ("Ab", "été", "QU") for b in ("le", "rons", "x") for marks in ("!!", "$'", "_"))
    assert np.frombuffer(tokens.text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(whole) == ["!!", "$'", "_"]  # the slow way, only once for each run of marks


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, TOKENIZER).drop("ids")).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(4)
    left, right = [], []
    for repeats in (1, 2, 9):
        for _ in range(60):
            text = words(rng, 100)
            changed = [w if rng.random() > 0.02 else "x" for w in text]
            left.append(" ".join(text * repeats))
            right.append(" ".join(changed * repeats + text * (repeats // 2)))
    exact = bagminhash.similarities(left, right)
    agree = (bagminhash.signatures(left) == bagminhash.signatures(right)).mean(axis=1)
    assert abs(exact.mean() - agree.mean()) < 0.01 and np.abs(exact - agree).max() < 0.15


def shingle_bag(text):
    w = text.lower().split()
    return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))


def test_near_duplicate_classes(spark):
    rng = random.Random(6)
    shared = words(rng, 120)
    texts = [None, None, "", "", "four words are few", "four words are few", "Four words are few"]
    texts += [" ".join(words(rng, rng.randint(20, 300))) for _ in range(60)]
    for size in (2, 3, 40):  # groups of edited copies
        base = words(rng, 250)
        for _ in range(size):
            copy = list(base)
            for k in rng.sample(range(250), 3):
                copy[k] = "edited"
            texts.append(" ".join(copy))
    texts += [" ".join(shared + words(rng, 60)) for _ in range(60)]  # a passage in common, too little else
    texts += [texts[20]] * 30
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_duplicates.near_duplicates(docs).collect()}
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    bags = [shingle_bag(t or "") for t in texts]
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = (bags[i] & bags[j]).total()
        union = bags[i].total() + bags[j].total() - both
        if texts[i] is not None and (texts[i] == texts[j] or union and both / union >= 0.8):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    want = [root(i) for i in range(len(texts))]
    assert {i: c for i, (c, _) in got.items()} == dict(enumerate(want))
    assert all(n == want.count(c) for c, n in got.values())


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 40])
def test_near_duplicates_in_a_large_family_on_one_template(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(8)
    template, texts = words(rng, 175), []
    for _ in range(200):  # pairs are 0.82 alike, all others 0.75
        both = words(rng, 9)
        texts += [" ".join(template + both + words(rng, 20)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


def test_similar_texts_share_a_rare_shingle():
    rng = random.Random(12)
    base = words(rng, 80)
    texts = []
    for _ in range(60):
        own = list(base) * rng.choice((1, 1, 2))
        for k in rng.sample(range(len(own)), rng.randint(0, 3)):
            own[k] = "edited"
        texts.append(" ".join(own + words(rng, rng.randint(0, 14))))
    load = np.bincount((bagminhash.cells(texts)[1] % np.uint64(64)).astype(int), minlength=64)
    text, keys, leads, size = bagminhash.rarest(texts, load, 0.8)
    own = lambda i, rows: set(keys[(text == i) & rows].tolist())
    elements = dict(zip(text.tolist(), size.tolist()))
    similar = 0
    for a, b in itertools.combinations(range(60), 2):
        if bagminhash.similarities([texts[a]], [texts[b]])[0] >= 0.8:
            a, b = sorted((a, b), key=elements.get)
            assert own(a, leads) & own(b, text >= 0)
            similar += 1
    assert similar > 50


def test_texts_on_one_template_do_not_meet_again(spark):
    rng = random.Random(10)
    template = words(rng, 175)
    texts = [(i, i, " ".join(template + words(rng, 29))) for i in range(900)]  # 0.75 alike
    rows = spark.createDataFrame(texts, "node long, class long, text string")
    again = near_duplicates._by_rare_shingles(rows.select("node", "class"), rows.select("node", "text"), 0.8)
    assert again.count() < 900


def test_cross_similarities():
    rng = random.Random(9)
    base = words(rng, 60)
    texts = ["too short"] + [" ".join(base * (1 + i % 3) + words(rng, i)) for i in range(20)]
    left, right = np.arange(8), np.arange(8, 21)
    want = bagminhash.similarities([texts[i] for i in left for _ in right], [texts[j] for _ in left for j in right])
    for columns in (7, 4096):
        assert np.allclose(bagminhash.cross_similarities(texts, left, right, columns).ravel(), want, atol=1e-12)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 50), (50, 70), (7, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["class"] for r in rows} == {**{i: 0 for i in range(41)}, 50: 50, 70: 50, 100: 50}
