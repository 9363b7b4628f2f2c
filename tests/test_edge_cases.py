"""Cases at the edges of the results: other dates and formats, odd supplies, one-class models, bin edges."""

import datetime as dt

import pytest

from adherex.operators.coverage import pdc
from adherex.operators.models import training_input
from adherex.operators.refills import valid_fills
from adherex.plans import jobs, modeling
from adherex.sources.sinks import write_csv
from adherex.sources.tables import PATIENTS_SCHEMA, REFILLS_SCHEMA, read_csv

LOADED = dt.datetime(2024, 4, 1)


def claims(*fills):
    return [(f"RF{i}", "RX1", p, "statin", day, supply, i, LOADED) for i, (p, day, supply) in enumerate(fills)]


def test_feature_table_from_csv_for_another_date(spark, tmp_path):
    patients = spark.createDataFrame([("P1", 50, 1, 0), ("P2", 60, 0, 1)], PATIENTS_SCHEMA)
    # 30 days from 1 January and 45 from 15 February 2024, up to 31 March.
    refills = spark.createDataFrame(claims(("P1", dt.date(2024, 1, 1), 30), ("P1", dt.date(2024, 2, 15), 45)), REFILLS_SCHEMA)
    write_csv(patients, f"{tmp_path}/patients.csv")
    write_csv(refills, f"{tmp_path}/refills.csv")
    first = jobs.feature_table_job(spark, str(tmp_path), as_of=dt.date(2024, 3, 31), fmt="csv")
    later = jobs.feature_table_job(spark, str(tmp_path), as_of=dt.date(2024, 1, 31), fmt="csv")
    rows = {r.patient_id: r for r in first.collect()}
    assert rows["P1"].prior_pdc == pytest.approx(75 / 180) and rows["P1"].max_refill_gap_days == 15
    assert (rows["P1"].non_adherent_90d, rows["P2"].non_adherent_90d) == (0, 1)
    assert {r.patient_id: r.prior_pdc for r in later.collect()}["P1"] == pytest.approx(30 / 180)


def test_csv_keeps_line_breaks_and_names_malformed_values(spark, tmp_path):
    df = spark.createDataFrame([(1, 'two\nlines, "quoted"'), (2, " x "), (3, None)], "n int, t string")
    assert sorted(write_csv(df, f"{tmp_path}/t").collect()) == sorted(df.collect())
    (tmp_path / "bad.csv").write_text("n,t\nseven,x\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, f"{tmp_path}/bad.csv", df.schema).collect()


def test_enormous_supply_covers_the_window_once(spark):
    refills = spark.createDataFrame(claims(("P1", dt.date(2023, 10, 2), 2147483647)), REFILLS_SCHEMA)
    assert pdc(valid_fills(refills)).first().prior_pdc == pytest.approx(90 / 180)


def test_training_layout_does_not_depend_on_the_input(spark):
    rows = spark.createDataFrame([(f"P{i}",) for i in range(500)], "patient_id string")
    layouts = [training_input(rows.repartition(n)).rdd.glom().collect() for n in (1, 9)]
    assert layouts[0] == layouts[1] and len(layouts[0]) == 64


def test_evaluation_reads_the_data_it_is_given(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        modeling.evaluate_risk_models_job(spark, "/no/such/folder")
