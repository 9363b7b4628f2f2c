"""Search against scores of all pairs."""

import math

import numpy as np

from adherex.llm.topk_search import nearest


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.choice([-1.5, -0.2, 0.003, 0.4, 1.0], 6)]) for i in range(400)]
    rows += [(1000 + i, rows[10][1]) for i in range(50)]
    odd = [(2000, None), (2005, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2010, [math.nan] * 6), (2015, [math.inf] + [0.0] * 5), (2020, []),
           (2025, [3.0, 4.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int").repartition(5)
    got = {}
    for r in nearest(df, df["vec_id"] % 5 == 0, 4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ints = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    expected = {}
    for q in ints:
        if q % 5 == 0:
            best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:4]
            expected[q] = [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {q: sorted(v) for q, v in got.items()} == expected


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(df, df["vec_id"] == 0, 5).collect()] == [(0, 1, 1, 256 * 128)]
    assert nearest(df.limit(0), df["vec_id"] == 0, 5).collect() == []
