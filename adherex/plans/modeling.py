"""Model jobs: prepare data, train, score and evaluate the risk models.

Data flow: feature table -> model input -> exact stratified split, written as
``train`` and ``test`` tables below the shared folder (cutting the feature
lineage before the iterative fits) -> both models fitted with balanced class
weights and saved as pipelines -> the test table scored once into a long
``(model, patient_id, label, score, predicted)`` table -> metrics, curve and
histogram tables.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adherex.operators import evaluation as ev
from adherex.operators import models as md
from adherex.operators import prep
from adherex.operators import quality as qa
from adherex.operators.coverage import adherence_label
from adherex.operators.refills import COVERAGE_COLUMNS, valid_fills
from adherex.plans import features as ft
from adherex.session import run_path
from adherex.sources import read_table
from adherex.sources.sinks import write_json, write_parquet

FEATURES = ft.MODEL_FEATURES
LABEL = ft.LABEL
MODEL_NAMES = ("logistic_regression", "random_forest")


def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    refills = read_table(spark, data_dir, "refills")
    return ft.model_input(ft.feature_table(patients, refills))


def _raw_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    refills = read_table(spark, data_dir, "refills")
    return ft.model_input(ft.feature_table_unfilled(patients, refills))


def prepare_model_data(raw_model_input: DataFrame, out_dir: str) -> DataFrame:
    """Audit, zero-fill, split and write ``train`` and ``test`` tables.

    ``raw_model_input`` is the model input before zero-filling.  It is
    written once (so the features are computed once and their lineage ends
    there); the audit, the class log, the split and both writes read that
    table.  Returns both tables, read back, with a ``split`` column.
    """
    raw = write_parquet(raw_model_input, f"{out_dir}/model_input_raw")
    qa.log_rows("missing values per feature", qa.missing_value_audit(raw, FEATURES))
    filled = qa.impute_zero(raw, FEATURES)
    qa.log_rows("class distribution", qa.class_distribution(filled, LABEL))
    split = write_parquet(prep.stratified_split(filled, LABEL), f"{out_dir}/split")
    train = write_parquet(split.filter(F.col("split") == "train"), f"{out_dir}/train")
    test = write_parquet(split.filter(F.col("split") == "test"), f"{out_dir}/test")
    return train.unionByName(test)


def prepare_model_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input split 80/20 by label and written as train and test tables."""
    return prepare_model_data(_raw_model_input(spark, data_dir), run_path(spark, "model_data"))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    fills = valid_fills(read_table(spark, data_dir, "refills"), columns=COVERAGE_COLUMNS)
    labels = adherence_label(patients, fills).select("patient_id", LABEL)
    # Splitting counts the labels and then ranks them; they are computed once.
    return write_parquet(labels, run_path(spark, "labels"))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact stratified 80/20 split of the labelled patients."""
    return prep.stratified_split(_labels(spark, data_dir), LABEL)


def balanced_class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return prep.training_class_weights(_labels(spark, data_dir), LABEL)


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of each model feature over all patients."""
    return prep.scaling_stats(_model_input(spark, data_dir), FEATURES)


def _fit_all_rows_lr(spark: SparkSession, data_dir: str) -> PipelineModel:
    rows = write_parquet(_model_input(spark, data_dir), run_path(spark, "model_data", "all_rows"))
    model = md.fit_logistic_regression(rows, FEATURES, LABEL)
    model.write().overwrite().save(run_path(spark, "models", "logistic_regression_all_rows"))
    return model


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weighted logistic regression on all patients; its coefficients."""
    return md.logistic_coefficients(_fit_all_rows_lr(spark, data_dir), FEATURES)


def coefficient_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic regression's scaled coefficients ranked by magnitude."""
    return md.coefficient_ranking(
        md.logistic_coefficients(_fit_all_rows_lr(spark, data_dir), FEATURES)
    )


def _prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    out = run_path(spark, "model_data")
    prepare_model_data(_raw_model_input(spark, data_dir), out)
    return spark.read.parquet(f"{out}/train"), spark.read.parquet(f"{out}/test")


def train_models(train: DataFrame, model_dir: str) -> dict[str, PipelineModel]:
    """Fit both models on the training table and save them under ``model_dir``."""
    fitted = {
        "logistic_regression": md.fit_logistic_regression(train, FEATURES, LABEL),
        "random_forest": md.fit_random_forest(train, FEATURES, LABEL),
    }
    for name, model in fitted.items():
        model.write().overwrite().save(f"{model_dir}/{name}")
    return fitted


def load_models(model_dir: str) -> dict[str, PipelineModel]:
    return {name: PipelineModel.load(f"{model_dir}/{name}") for name in MODEL_NAMES}


def score_models(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Long table of scores: one row per model and row."""
    scored = [md.score(m, rows, name, LABEL) for name, m in models.items()]
    out = scored[0]
    for other in scored[1:]:
        out = out.unionByName(other)
    return out


def evaluate_models(models: dict[str, PipelineModel], test: DataFrame, out_dir: str) -> DataFrame:
    """Score the test table once, write metrics, curve and histogram tables; return metrics."""
    scores = write_parquet(score_models(models, test), f"{out_dir}/scores")
    write_parquet(ev.roc_curve(scores), f"{out_dir}/roc_curve")
    write_parquet(ev.score_histogram(scores), f"{out_dir}/score_histogram")
    write_parquet(ev.confusion_matrix(scores), f"{out_dir}/confusion_matrix")
    write_parquet(ev.classification_report(scores), f"{out_dir}/classification_report")
    summary = write_json(ev.model_summary(scores), f"{out_dir}/metrics_json")
    qa.log_rows("model metrics", summary)
    return summary


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weighted forest on the training table; one row per fitted tree."""
    train, _ = _prepared(spark, data_dir)
    model = md.fit_random_forest(train, FEATURES, LABEL)
    model.write().overwrite().save(run_path(spark, "models", "random_forest"))
    return md.forest_trees(model)


def importance_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's impurity importances, ascending."""
    train, _ = _prepared(spark, data_dir)
    return md.forest_importances(md.fit_random_forest(train, FEATURES, LABEL), FEATURES)


def train_risk_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train job: fit and save both models; one row per saved model."""
    train, _ = _prepared(spark, data_dir)
    model_dir = run_path(spark, "models")
    train_models(train, model_dir)
    n = train.count()
    rows = [(name, f"{model_dir}/{name}", n) for name in MODEL_NAMES]
    return spark.createDataFrame(rows, "model string, path string, n_train long")


def risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' class-1 probability and predicted class for the test patients."""
    train, test = _prepared(spark, data_dir)
    models = train_models(train, run_path(spark, "models"))
    return score_models(models, test)


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both models, reload them, and compare test scores before and after."""
    train, test = _prepared(spark, data_dir)
    model_dir = run_path(spark, "models")
    before = score_models(train_models(train, model_dir), test)
    after = score_models(load_models(model_dir), test).select(
        "model", "patient_id", F.col("score").alias("reloaded_score")
    )
    return before.join(after, ["model", "patient_id"]).withColumn(
        "identical", F.col("score") == F.col("reloaded_score")
    )


def evaluate_risk_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation job: models fitted on the data's train table are loaded and evaluated on its test table."""
    train, test = _prepared(spark, data_dir)
    model_dir = run_path(spark, "models")
    train_models(train, model_dir)
    return evaluate_models(load_models(model_dir), test, run_path(spark, "evaluation"))


def risk_model_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, split, both fits, scoring and the metrics summary in one run."""
    train, test = _prepared(spark, data_dir)
    models = train_models(train, run_path(spark, "models"))
    return evaluate_models(models, test, run_path(spark, "evaluation"))


def risk_scores_current_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every patient on current features: one row per model and patient.

    ``model_dir`` names models that a train job saved; without it, models are
    fitted on the same data first.
    """
    raw = write_parquet(_raw_model_input(spark, data_dir), run_path(spark, "model_data", "all_rows"))
    if model_dir is None:
        model_dir = run_path(spark, "models")
        prepared = prepare_model_data(raw, run_path(spark, "model_data"))
        train_models(prepared.filter(F.col("split") == "train"), model_dir)
    return score_models(load_models(model_dir), qa.impute_zero(raw, FEATURES))
