"""Codes against plain k-means that compares every part with every entry."""

import hashlib
import math

import numpy as np
import pytest

from adherex.llm.vector_codes import compress, reassign


def plain(rows, rounds=4):
    """By definition: rows of (id, vector, label), all usable and of one length."""
    whole = [[math.floor(1024 * float(np.float32(x))) for x in v] for _, v, _ in rows]
    size = len(whole[0]) // 4
    parts = [[v[p * size : (p + 1) * size] for v in whole] for p in range(4)]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))[:256]
    codes, errors, books = [], [0] * len(rows), []
    for part in parts:
        book = [part[i] for i in first]
        for turn in range(rounds + 1):
            distance = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in book] for x in part]
            code = [d.index(min(d)) for d in distance]
            if turn < rounds:
                for entry in set(code):
                    own = [x for x, c in zip(part, code) if c == entry]
                    book[entry] = [sum(c) // len(own) for c in zip(*own)]
        codes.append(code)
        books.append(book)
        errors = [e + min(d) for e, d in zip(errors, distance)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    labels = [sum(e for e, r in zip(errors, rows) if r[2] == row[2]) for row in rows]
    digest = hashlib.sha256(text.encode()).hexdigest()
    return sorted((r[0], "".join(f"{c[i]:02x}" for c in codes), errors[i], labels[i], digest) for i, r in enumerate(rows))


@pytest.mark.parametrize("count, values", [(400, None), (90, [0.0, 0.001, -0.5, 2.0])])
def test_equals_plain_k_means(spark, count, values):
    rng = np.random.default_rng(3)
    draw = lambda: [float(np.float32(x)) for x in (rng.choice(values, 8) if values else rng.normal(0, 0.02, 8))]
    rows = [(i, draw(), None if i % 7 == 0 else i % 3) for i in range(count)]
    rows += [rows[5], (6, draw(), 1)] + [(count + i, rows[2][1], 1) for i in range(60)]
    odd = [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [math.nan] * 8, 2), (903, [-math.inf] * 8, 2), (904, [], 1),
           (905, [1.0] * 7, 1), (906, [1.0] * 12, 1)]
    df = spark.createDataFrame([(*r, "x", 2) for r in rows + odd], "vec_id long, embedding array<float>, label int, code string, error int")
    assert sorted(map(tuple, compress(df.repartition(4)).collect())) == plain(rows)


def test_assignment_from_any_start(spark):
    rng = np.random.default_rng(4)
    entries = rng.integers(-5, 6, (256, 3)).astype(float)
    parts = rng.integers(-6, 7, (3000, 3)).astype(float)
    distance = ((parts[:, None] - entries) ** 2).sum(2)
    new, least = reassign(parts, entries, rng.integers(0, 256, 3000))
    assert (least == distance.min(1)).all() and (new == distance.argmin(1)).all()


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert compress(df).collect() == [] and compress(df.limit(0)).collect() == []
