"""Split quotas, class weights, scaling and the logistic regression optimum."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adherex.operators import models as md
from adherex.operators import prep


def test_quotas_largest_remainder():
    # t = ceil(0.2 * 10) = 2; shares 1.4 and 0.6 -> remainders 0.4, 0.6 -> class 1 gets the extra row
    assert prep.test_quotas({0: 7, 1: 3}) == {0: 1, 1: 1}
    # t = ceil(0.2 * 11) = 3; shares 1.36 and 1.64: the larger remainder gets the extra row
    assert prep.test_quotas({0: 5, 1: 6}) == {0: 1, 1: 2}
    # t = ceil(0.2 * 12) = 3; shares 1.5 and 1.5: equal remainders go to the smaller label
    assert prep.test_quotas({0: 6, 1: 6}) == {0: 2, 1: 1}
    assert prep.test_quotas({1: 4}) == {1: 1}
    assert sum(prep.test_quotas({0: 1234, 1: 777}).values()) == math.ceil(0.2 * 2011)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(f"P{i:05d}", int(rng.random() < 0.37)) for i in range(2011)]
    return spark.createDataFrame(rows, "patient_id string, y int")


def test_split_exact_disjoint_complete(labelled):
    split = prep.stratified_split(labelled, "y").collect()
    assert len(split) == 2011 and len({r.patient_id for r in split}) == 2011
    counts = {0: 0, 1: 0}
    for r in labelled.collect():
        counts[r.y] += 1
    quotas = prep.test_quotas(counts)
    for c in (0, 1):
        assert sum(1 for r in split if r.y == c and r.split == "test") == quotas[c]


def test_split_ignores_partitioning_and_order(labelled):
    a = {r.patient_id: r.split for r in prep.stratified_split(labelled, "y").collect()}
    shuffled = labelled.repartition(7).orderBy(F.rand(11))
    b = {r.patient_id: r.split for r in prep.stratified_split(shuffled, "y").collect()}
    assert a == b


def test_balanced_weights(labelled):
    got = {r.y: (r.n_train, r.weight) for r in prep.balanced_class_weights(labelled, "y").collect()}
    n = labelled.count()
    n1 = labelled.filter("y = 1").count()
    assert got[1] == (n1, pytest.approx(n / (2 * n1)))
    assert got[0] == (n - n1, pytest.approx(n / (2 * (n - n1))))


def test_scaling_stats_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (6.0, 5.0)], "a double, b double")
    rows = {r.feature: r for r in prep.scaling_stats(df, ["a", "b"]).collect()}
    assert rows["a"].mean == pytest.approx(3.0)
    assert rows["a"].std == pytest.approx(np.std([1.0, 2.0, 6.0]))
    assert rows["b"].std == 0.0 and rows["b"].position == 2


def _newton(X, y, w, c):
    """Minimise c * sum w logloss + |beta|^2 / 2 (intercept unpenalised) by Newton's method."""
    Z = np.hstack([X, np.ones((len(X), 1))])
    theta = np.zeros(Z.shape[1])
    penalty = np.eye(Z.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Z @ theta))
        grad = c * Z.T @ (w * (p - y)) + penalty @ theta
        hess = c * (Z.T * (w * p * (1 - p))) @ Z + penalty
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_logistic_regression_reaches_the_weighted_l2_optimum(spark):
    rng = np.random.default_rng(4)
    n = 600
    x1 = rng.normal(10, 3, n)
    x2 = rng.integers(0, 2, n).astype(float)
    x3 = np.full(n, 7.0)  # constant feature: scaled to 0
    logit = 0.4 * (x1 - 10) - 1.2 * x2 + 0.3
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"P{i}", float(a), float(b), float(c), int(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, x3, y))]
    df = spark.createDataFrame(rows, "patient_id string, x1 double, x2 double, x3 double, y int")
    model = md.fit_logistic_regression(df, ["x1", "x2", "x3"], "y")
    coef = {r.term: r.coefficient for r in md.logistic_coefficients(model, ["x1", "x2", "x3"]).collect()}

    X = np.column_stack([x1, x2, x3])
    mean, std = X.mean(axis=0), X.std(axis=0)
    Z = np.where(std > 0, (X - mean) / np.where(std > 0, std, 1), 0.0)
    n1 = y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    theta = _newton(Z, y, w, 0.5)
    for name, expected in zip(["x1", "x2", "x3", "intercept"], theta):
        assert coef[name] == pytest.approx(expected, rel=1e-3, abs=1e-4)


def test_coefficient_ranking_orders_by_magnitude(spark):
    coefs = spark.createDataFrame(
        [("a", 1, -0.5), ("b", 2, 0.1), ("c", 3, 0.1), ("intercept", 4, 3.0)],
        "term string, position int, coefficient double",
    )
    got = [(r.feature, r.rank, r.is_positive) for r in md.coefficient_ranking(coefs).orderBy("rank").collect()]
    assert got == [("b", 1, True), ("c", 2, True), ("a", 3, False)]
