"""Audits and small summaries on hand-made rows, odd values included."""

import datetime as dt

from adherex.operators import quality as qa
from adherex.operators.refills import current_versions, duplicates_audit, orphan_refills
from adherex.sources.tables import PATIENTS_SCHEMA, PRESCRIPTIONS_SCHEMA, REFILLS_SCHEMA

T = dt.datetime(2023, 1, 1)


def test_patient_issues(spark):
    patients = spark.createDataFrame(
        [("P1", None, 1, 0), ("P2", 999, 2, None), ("P3", 40, 0, 1), ("P4", -1, None, 3)], PATIENTS_SCHEMA
    )
    got = sorted(tuple(r) for r in qa.patient_quality_audit(patients).collect())
    assert got == [
        ("P1", "age_missing"),
        ("P2", "age_out_of_range"),
        ("P2", "chronic_flag_invalid"),
        ("P2", "gender_proxy_missing"),
        ("P4", "age_out_of_range"),
        ("P4", "chronic_flag_missing"),
        ("P4", "gender_proxy_invalid"),
    ]


def _refills(spark):
    day = dt.date(2023, 5, 1)
    return spark.createDataFrame(
        [
            ("R1", "X1", "P1", "statin", day, 30, 0, T),
            ("R1", "X1", "P1", "statin", day, 30, 0, T),  # word-for-word repeat
            ("R2", "X2", "P2", None, day, 30, None, T),
            ("R2", "X2", "P2", None, day, 60, None, T + dt.timedelta(days=3)),  # correction
            ("R3", "X9", "P1", "statin", None, None, 1, T),  # unknown prescription
            ("R4", "X1", None, "statin", day, 30, 1, T),  # no patient
            ("R5", "X2", "P1", "statin", day, 30, 1, T),  # prescription of someone else
            ("R6", "X1", "P7", "statin", day, 30, 1, T),  # unknown patient
        ],
        REFILLS_SCHEMA,
    )


def test_current_versions_keep_latest_and_collapse_repeats(spark):
    got = {r.refill_id: r for r in current_versions(_refills(spark)).collect()}
    assert len(got) == 6 and got["R2"].days_supply == 60 and got["R3"].fill_date is None


def test_duplicates_audit(spark):
    got = {r.refill_id: r for r in duplicates_audit(_refills(spark)).collect()}
    assert set(got) == {"R1", "R2"}
    assert (got["R1"].n_rows, got["R1"].n_versions, got["R1"].changed) == (2, 1, False)
    assert (got["R2"].n_rows, got["R2"].n_versions, got["R2"].changed) == (2, 2, True)


def test_orphans(spark):
    patients = spark.createDataFrame([("P1", 1, 1, 1), ("P2", 1, 1, 1)], PATIENTS_SCHEMA)
    rx = spark.createDataFrame(
        [("X1", "P1", "statin", None, 30), ("X2", "P2", "statin", None, 30)], PRESCRIPTIONS_SCHEMA
    )
    got = {r.refill_id: r.reason for r in orphan_refills(_refills(spark), rx, patients).collect()}
    assert got == {"R3": "unknown_rx", "R4": "no_patient", "R5": "patient_mismatch", "R6": "unknown_patient"}


def test_missing_audit_counts_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, float("nan")), (None, 2.0), (None, None)], "a int, b double")
    got = {r.column_name: r.n_missing for r in qa.missing_value_audit(df, ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 2, "total": 4}


def test_rate_and_distribution(spark):
    labels = spark.createDataFrame([(1,), (1,), (0,), (1,)], "non_adherent_90d int")
    rate = qa.adherence_rate(labels).first()
    assert (rate.n_patients, rate.n_non_adherent, rate.adherence_rate) == (4, 3, 0.25)
    assert [tuple(r) for r in qa.class_distribution(labels).collect()] == [(1, 3), (0, 1)]
