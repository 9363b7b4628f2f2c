"""Removal of repeated strings against a table of all strings."""

import hashlib
import random

import pytest

from adherex.llm.repeated_text import without_repeats


def brute(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(rng, length):
    letters = "abcdeé \n"
    passages = ["".join(rng.choices(letters, k=rng.choice([length - 1, length, length + 1, 2 * length, 5 * length]))) for _ in range(8)]
    out = []
    for _ in range(60):
        parts = ["".join(rng.choices(letters, k=rng.randint(0, 2 * length))) if rng.random() < 0.5 else rng.choice(passages)
                 for _ in range(rng.randint(1, 5))]
        text = list("".join(parts))
        for _ in range(rng.choice([0, 0, 1, 3])):
            text[rng.randrange(len(text))] = "X"
        out.append("".join(text))
    return out + [out[3], out[3], None, "", "a" * (3 * length), "ab" * length, "a" * (length - 1)]


@pytest.mark.parametrize("length, seed", [(100, 32), (60, 20), (20, 6)])
def test_equals_the_table_of_all_strings(spark, length, seed):
    rng = random.Random(length + seed)
    texts = made_up_texts(rng, length)
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    df = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, kept binary").repartition(4)
    got = {r.doc_id: r for r in without_repeats(df, length, seed).collect()}
    assert {d: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for d, r in got.items()} == brute(rows, length)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got.values())


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(1)
    a, b = ("".join(rng.choices("abcdefgh", k=250)) for _ in range(2))
    rows = [(7, "b" + b), (7, "a" + a), (7, "a" + a), (3, b), (9, None), (9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.kept.decode()) for r in without_repeats(df).collect())
    assert got == [(3, 250, 0, b), (7, 251, 0, "a" + a), (7, 251, 250, "b"), (7, 251, 251, ""), (9, 0, 0, ""), (9, 0, 0, "")]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
