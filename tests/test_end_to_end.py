"""The whole flow on sf0.01: features, split, both fits, scoring and metrics."""

from pyspark.sql import functions as F

from adherex.plans import modeling
from adherex.sources import read_table
from tests.conftest import sf_dir


def test_end_to_end_models_separate_the_classes(spark):
    summary = {r.model: r for r in modeling.risk_model_end_to_end_job(spark, sf_dir("0.01")).collect()}
    assert set(summary) == {"logistic_regression", "random_forest"}
    for row in summary.values():
        assert row.roc_auc > 0.85 and row.avg_precision > 0.85
        assert 0.0 <= row.accuracy <= 1.0


def test_current_scores_cover_every_patient_once_per_model(spark):
    scores = modeling.risk_scores_current_job(spark, sf_dir("0.01"))
    n_patients = read_table(spark, sf_dir("0.01"), "patients").count()
    counts = scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("k")
    )
    per_model = {r.model: (r.n, r.k) for r in counts.collect()}
    assert per_model == {m: (n_patients, n_patients) for m in ("logistic_regression", "random_forest")}
    assert scores.filter("score < 0 or score > 1").count() == 0
