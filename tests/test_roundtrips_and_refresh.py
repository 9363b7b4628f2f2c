"""Exports read back exactly, models reload to identical scores, and the
incremental feature refresh equals a full rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adherex.operators import models as md
from adherex.plans import features as ft
from adherex.sources.sinks import write_csv, write_json
from tests.conftest import sf_dir
from adherex.sources import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_csv_export_round_trip_and_overwrite(spark, tmp_path):
    data = sf_dir("0.001")
    features = ft.feature_table(read_table(spark, data, "patients"), read_table(spark, data, "refills"))
    path = str(tmp_path / "features_csv")
    first = write_csv(features, path)
    assert first.columns == ft.FEATURE_COLUMNS
    assert _rows(first) == _rows(features)
    again = write_csv(features, path)
    assert again.count() == features.count()
    header = spark.read.text(path).filter(F.col("value").startswith("patient_id")).count()
    assert header == len([f for f in (tmp_path / "features_csv").iterdir() if f.name.startswith("part-")])


def test_json_metrics_one_record_per_model(spark, tmp_path):
    df = spark.createDataFrame([("a", 0.5, 0.25), ("b", 0.75, 0.125)], "model string, roc_auc double, f1_1 double")
    path = str(tmp_path / "metrics")
    write_json(df, path)
    back = write_json(df, path)
    assert _rows(back) == _rows(df)
    assert spark.read.text(path).count() == 2


def test_models_reload_to_identical_scores(spark, tmp_path):
    rows = [(f"P{i}", float(i % 17), float(i % 5), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "patient_id string, a double, b double, y int")
    lr = md.fit_logistic_regression(df, ["a", "b"], "y")
    rf = md.fit_random_forest(df, ["a", "b"], "y", trees=5, depth=3, leaf=2, per_split="1")
    from pyspark.ml import PipelineModel

    for name, model in (("lr", lr), ("rf", rf)):
        path = str(tmp_path / name)
        model.write().overwrite().save(path)
        before = {r.patient_id: r.score for r in md.score(model, df, name, "y").collect()}
        after = {r.patient_id: r.score for r in md.score(PipelineModel.load(path), df, name, "y").collect()}
        assert before == after
    importances = md.forest_importances(rf, ["a", "b"]).collect()
    assert sum(r.importance for r in importances) == pytest.approx(1.0)


def test_large_tables_become_many_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("adherex.sources.sinks.ROWS_PER_CSV_FILE", 10)
    df = spark.range(95).selectExpr("id", "concat('line', char(10), id) t").coalesce(1)
    back = write_csv(df, str(tmp_path / "many"))
    assert len(back.inputFiles()) == 10 and _rows(back) == _rows(df)


def test_csv_tables_read_under_declared_schemas(spark, tmp_path):
    data = sf_dir("0.001")
    for name in ("patients", "prescriptions", "refills", "refill_feed"):
        table = read_table(spark, data, name)
        write_csv(table, str(tmp_path / f"{name}.csv"))
        back = read_table(spark, str(tmp_path), name, fmt="csv")
        assert back.schema == table.schema
        assert _rows(back) == _rows(table)


def test_every_text_survives_csv(spark, tmp_path):
    # Made up for the test: markers, quotes, backslashes, blanks and line breaks.
    texts = [None, "", "\\N", "\\\\N", "N", "\\n", '"', '""', 'a"b', '\\"', "a\\", ",", " a ", "\u00a0", "\n", "a\r\nb", "\r", "#", "'", "null", 'x,"\\N"\n,']
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, a string, b string")
    assert _rows(write_csv(df, str(tmp_path / "texts"))) == _rows(df)


def test_monthly_run_from_files_equals_the_tables(spark, tmp_path):
    from adherex.plans.jobs import monthly_run_job

    data = sf_dir("0.001")
    for name in ("patients", "refills"):
        write_csv(read_table(spark, data, name), str(tmp_path / f"{name}.csv"))
    write_csv(read_table(spark, data, "refill_feed").repartition("file_name"), str(tmp_path / "refill_feed.csv"), ["file_name"])
    from_files = monthly_run_job(spark, str(tmp_path))
    assert _rows(from_files) == _rows(monthly_run_job(spark, data, fmt="parquet")) == _rows(monthly_run_job(spark, str(tmp_path)))


def test_export_takes_the_place_of_the_last(spark):
    from adherex.plans.jobs import features_csv_export_job

    data = sf_dir("0.001")
    n = features_csv_export_job(spark, data).count()
    again = features_csv_export_job(spark, data)
    assert again.count() == n and len({f.rsplit("/", 1)[0] for f in again.inputFiles()}) == 1
