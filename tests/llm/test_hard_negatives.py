"""Mined negatives against scores of all pairs."""

import math

import numpy as np
import pytest

from adherex.llm import hard_negatives
from adherex.llm.hard_negatives import mine, pairs_reaching


def all_pairs(rows):
    """By definition, from usable rows of one length with different ids."""
    ints = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows}
    out = []
    for anchor, (vector, label) in ints.items():
        if anchor % 10:
            continue
        scores = sorted((-int(vector @ v), i, other == label) for i, (v, other) in ints.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2]][:5]:
            fits = [s for s in scores if not s[2] and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            out += [(anchor, positive_id, n, i, -positive, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("values", [None, [-1.0, 0.0, 0.5, 1.0]])
def test_equals_all_pairs(spark, values):
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 1, (4, 20))
    draw = lambda i: rng.choice(values, 20) if values else centres[i % 4] + rng.normal(0, 0.7, 20)
    rows = [(i, [float(x) for x in draw(i)], i % 4 if i % 5 else (i + 1) % 4) for i in range(500)]
    rows += [(1000 + i, rows[20][1], i % 4) for i in range(80)]
    odd = [(2000, None, 1), (2010, [1.0] * 20, None), (2020, [math.nan] * 20, 1), (2030, [1.0, None] * 10, 1), (None, [1.0] * 20, 1),
           (2040, [], 1), (2050, [2.0] * 3, 1)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, score int, rank string")
    got = sorted(tuple(r) for r in mine(df.repartition(5), df["vec_id"] % 10 == 0).collect())
    assert got == all_pairs(rows)


def test_index_loses_no_pair():
    rng = np.random.default_rng(7)
    vectors = np.floor(rng.normal(0, 100, (300, 30)) * np.linspace(1, 0, 30) ** 3)
    vectors[:20] = 0
    anchors = vectors[10:80]
    scores = anchors @ vectors.T
    for least in (np.full(70, 1.0), np.full(70, 20000.0), np.zeros(70), np.full(70, -np.inf), np.full(70, np.inf), np.linspace(-9e4, 9e4, 70)):
        anchor, vector, score = pairs_reaching(anchors, vectors, least)
        expected = np.argwhere(scores >= least[:, None]).tolist()
        assert sorted(zip(anchor.tolist(), vector.tolist())) == sorted(map(tuple, expected))
        assert (score == scores[anchor, vector]).all()


def test_several_runs_and_repeated_rows(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 5)], i % 3) for i in range(100)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_RUN", 3)
    assert sorted(map(tuple, mine(df, df["vec_id"] % 10 == 0).collect())) == all_pairs(rows)
    doubled = mine(df.union(df.where("vec_id = 10")), df["vec_id"] == 10).collect()
    assert sorted(map(tuple, doubled)) == [r for r in all_pairs(rows) if r[0] == 10]


def test_nothing_to_find(spark):
    df = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert mine(df, df["vec_id"] == 0).collect() == []
    assert mine(df.limit(0), df["vec_id"] == 0).collect() == []
