"""The similarity join against a comparison of all pairs."""

import random

import pytest

from adherex.llm.jaccard_join import similar_documents


def words_of(text):
    return [w.lower() for w in (text or "").encode().split()]


def shingle_set(text, size=5):
    w = words_of(text)
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())


def brute(rows, percent=80):
    sets = {d: shingle_set(t) for d, t in rows}
    links = {d: [e for e in sets if e != d and sets[d] and sets[e]
                 and 100 * len(sets[d] & sets[e]) >= percent * len(sets[d] | sets[e])] for d in sets}
    out = {}
    for d in sets:
        seen, todo = {d}, [d]
        while todo:
            for e in links[todo.pop()]:
                if e not in seen:
                    seen.add(e)
                    todo.append(e)
        out[d] = (len(sets[d]), min(seen), len(links[d]))
    return out


def made_up_corpus(seed, n_families=12):
    """Families of edited copies around made-up base texts, sharing one common passage."""
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)]
    common = " ".join(rng.choices(vocab, k=30))
    rows = []
    for _ in range(n_families):
        base = rng.choices(vocab, k=rng.choice([6, 20, 60, 150]))
        for _ in range(rng.choice([1, 4, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocab)
            rows.append(" ".join(text) + (" " + common if rng.random() < 0.3 else ""))
    rng.shuffle(rows)
    odd = [None, "", " \n\t ", "one", "ONE", "one two", "Two words", "a b c d e", "A  b\nc\td e", "a b c d e f", "é x é x"]
    return list(enumerate(rows + odd, start=5))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_all_pairs(spark, seed):
    rows = made_up_corpus(seed)
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, code string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(df.repartition(3)).collect()}
    assert got == brute(rows)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    from adherex.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    rows = made_up_corpus(9, n_families=20)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
