"""Passage search against a comparison of every window with every item."""

import random
from collections import Counter

import numpy as np

from adherex.llm.decontamination import RADIUS, ItemIndex, benchmark_passages


def bag(words, size=5):
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if len(words) >= size else Counter([tuple(words)])


def brute(docs, items):
    out = {}
    for d, text in docs:
        w = (text or "").lower().split()
        for i, item in items:
            m = (item or "").lower().split()
            for s in range(len(w) - len(m) + 1 if m else 0):
                a, b = bag(w[s : s + len(m)]), bag(m)
                alike = sum((a & b).values()) / sum((a | b).values())
                if alike >= 0.8 and alike > out.get((d, i), (0,))[0]:
                    out[d, i] = (alike, s, len(m))
    return out


def test_matches_every_window(spark):
    rng = random.Random(3)
    vocab = [f"v{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocab, k=rng.choice([3, 14, 30, 60])))) for i in range(25)]
    items += [(90, None), (91, " "), (92, "one"), (93, items[4][1])]
    docs = []
    for d in range(120):
        w = rng.choices(vocab, k=rng.choice([0, 10, 200]))
        if d % 2:
            passage = rng.choice(items[:25])[1].upper().split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.randrange(len(passage))] = "edited"
            at = rng.randint(0, len(w))
            w[at:at] = passage
        docs.append((d, "\n".join(w)))
    docs += [(200, None), (201, ""), (202, "ONE"), (203, "one two three")]
    got = benchmark_passages(
        spark.createDataFrame([(*r, 7) for r in docs], "doc_id long, text string, item_id int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in got.collect()}
    assert got == brute(docs, items)
    assert len(got) > 30


def test_index_finds_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(5)
    index = ItemIndex(5, np.arange(300), rng.integers(0, 2**64, (300, 9), dtype=np.uint64))
    asked = index.prints[rng.integers(0, 300, 200)] ^ np.packbits(rng.random((200, 64)) < 0.3, axis=1)
    apart = np.bitwise_count(asked[:, None] ^ index.prints).sum(2)
    assert set(zip(*index.candidates(asked))) == set(zip(*np.nonzero(apart <= RADIUS)))


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert benchmark_passages(none, items).collect() == []
    assert benchmark_passages(some, items.limit(0)).collect() == []
