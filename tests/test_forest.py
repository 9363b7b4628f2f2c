"""The random forest: its splits, its leaves and what it may not depend on."""

import random

import pytest

from adherex.operators import models as md


def _values(model):
    return [model.getOrDefault(p) for p in (model.splitFeature, model.threshold, model.gain, model.leafProbability)]


def test_training_rows_are_not_shuffled(spark, monkeypatch):
    rows = spark.range(200).selectExpr("cast(id as string) patient_id", "id % 7 a", "id % 5 b", "cast(id % 7 > 3 as int) y")
    monkeypatch.setattr(type(rows), "repartition", lambda *_: pytest.fail("the training rows were shuffled"))
    model = md.fit_random_forest(rows, ["a", "b"], "y", trees=3, depth=2, leaf=5, per_split="2")
    assert [r.importance for r in md.forest_importances(model, ["a", "b"]).collect()] == pytest.approx([0, 1])
