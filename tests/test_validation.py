"""Backtest, calibration, fairness, drift, thresholds and drivers against small plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from adherex.operators.calibration import calibrated, cheapest_thresholds, fit_platt
from adherex.operators.drift import population_stability


def _scored(spark, n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for model, noise in (("A", 0.1), ("B", 0.4)):
        for i in range(n):
            label = int(rng.random() < 0.3)
            score = round(min(1.0, max(0.0, 0.3 + 0.4 * label + rng.gauss(0, noise))), 2)
            rows.append((f"P{i}", model, label, score))
    return rows, spark.createDataFrame(rows, "patient_id string, model string, label int, raw_score double")


def test_platt_scaling_is_at_its_own_optimum(spark):
    rows, scored = _scored(spark)
    out = calibrated(scored)
    again = fit_platt(out)
    for model in ("A", "B"):
        own = [r for r in out.collect() if r.model == model]
        n1 = sum(r.label for r in own)
        n0 = len(own) - n1
        target = [(n1 + 1) / (n1 + 2) if r.label else 1 / (n0 + 2) for r in own]
        p = np.array([r.calibrated_score for r in own])
        x = np.array([r.raw_score for r in own])
        # Both derivatives of the cross-entropy vanish.
        assert abs(np.sum(p - target)) < 1e-5 and abs(np.sum((p - target) * x)) < 1e-5
        a, b = again[model]
        assert np.allclose(p, 1 / (1 + np.exp(a * x + b)), atol=1e-6)


@pytest.mark.parametrize("labels", [[0, 0, 0], [1, 1], [0, 1]])
def test_platt_scaling_of_equal_scores(spark, labels):
    df = spark.createDataFrame([("A", y, 0.5) for y in labels], "model string, label int, raw_score double")
    n1, n0 = sum(labels), len(labels) - sum(labels)
    mean = (n1 * (n1 + 1) / (n1 + 2) + n0 / (n0 + 2)) / len(labels)
    assert [r.calibrated_score for r in calibrated(df).collect()] == pytest.approx([mean] * len(labels), abs=1e-6)
    assert calibrated(df.limit(0)).collect() == []


def test_cheapest_thresholds_equal_a_search(spark):
    rows, scored = _scored(spark, 150)
    got = {(r.model, r.miss_cost): tuple(r)[2:] for r in cheapest_thresholds(scored, "raw_score").collect()}
    for model in ("A", "B"):
        own = [(y, s) for _, m, y, s in rows if m == model]
        for cost in (1, 2, 5, 10, 20):
            def outcome(t):
                missed = sum(y for y, s in own if s < t)
                needless = sum(1 - y for y, s in own if s >= t)
                return sum(s >= t for _, s in own), missed, needless, cost * missed + needless
            choices = {s for _, s in own if s < 1}
            best = min([*choices], key=lambda t: (outcome(t)[3], -t))
            nobody = (0, sum(y for y, _ in own), 0, cost * sum(y for y, _ in own))
            want = (best, *outcome(best)) if outcome(best)[3] < nobody[3] else (1.0, *nobody)
            assert got[model, cost] == (*want, outcome(0.5)[3])


def _psi(old, new):
    old, new = np.sort(np.round(old, 6)), np.round(new, 6)
    edges = sorted({old[-(-k * len(old) // 10) - 1] for k in range(1, 10)})
    share = lambda x: np.maximum(np.bincount(np.searchsorted(edges, x, "left"), minlength=len(edges) + 1) / len(x), 1e-4)
    b, c = share(old), share(new)
    return float(np.sum((c - b) * np.log(c / b)))


@pytest.mark.parametrize("n", [3, 10, 997])
def test_drift_equals_a_plain_version(spark, n):
    rng = np.random.default_rng(n)
    frames = []
    for shift, size in ((0.0, n), (0.4, n + 7)):
        frames.append(np.column_stack([rng.normal(shift, 1, size), rng.integers(0, 4, size) * (1 + shift), np.full(size, 2.0),
                                       np.where(rng.random(size) < 0.4, 1.0, rng.exponential(1e6, size))]))
    names = ["a", "b", "c", "d"]
    old, new = (spark.createDataFrame(x.tolist(), "a double, b double, c double, d double").repartition(3) for x in frames)
    got = {r.feature: r for r in population_stability(old, new, names).collect()}
    for i, name in enumerate(names):
        row = got[name]
        assert (row.n_baseline, row.n_current) == (n, n + 7)
        assert row.mean_current == pytest.approx(frames[1][:, i].mean())
        assert row.psi == pytest.approx(_psi(frames[0][:, i], frames[1][:, i]), abs=1e-12)
    assert {r.psi for r in population_stability(old, old, names).collect()} == {0.0}
