"""Adherence as known some days after a month end against adherence by all claims."""

import datetime as dt

from adherex.operators.restatement import adherence_restatement
from tests.fills import patients_df, refills_df

D, T = dt.date, dt.datetime
MONTH_END = D(2023, 6, 30)


def _claim(claim, patient, fill_date, supply, loaded):
    return (claim, f"RX-{patient}", patient, "statin", fill_date, supply, None, loaded)


def _by_wait(spark, patients, rows):
    out = adherence_restatement(patients_df(spark, patients), refills_df(spark, rows), [MONTH_END])
    return {r.wait_days: (r.n_patients, r.n_adherent, r.n_adherent_final, r.n_changed) for r in out.collect()}


def test_late_and_corrected_claims_count_from_their_load(spark):
    start = D(2023, 4, 1)
    rows = [
        # 72 days, loaded in the last second of the 30th day after the month end
        _claim("A", "P1", start, 72, T(2023, 7, 30, 23, 59, 59)),
        # in time, but corrected to 71 days after 61 days
        _claim("B", "P2", start, 90, T(2023, 5, 1)),
        _claim("B", "P2", start, 71, T(2023, 8, 30)),
        # given to another patient after 200 days
        _claim("C", "P3", start, 90, T(2023, 5, 1)),
        _claim("C", "P4", start, 90, T(2024, 1, 16)),
        # of nobody in the patients table
        _claim("E", "P9", start, 90, T(2023, 5, 1)),
    ]
    got = _by_wait(spark, ["P1", "P2", "P3", "P4", "P5"], rows)
    assert got == {0: (5, 2, 2, 4), 30: (5, 3, 2, 3), 60: (5, 3, 2, 3), 90: (5, 2, 2, 2), 180: (5, 2, 2, 2)}


def test_supply_beyond_both_ends_and_over_two_words_of_days(spark):
    rows = [
        _claim("A", "P1", D(2022, 1, 1), 2_000_000_000, T(2023, 1, 1)),
        # 36 days at each end of the window, loaded in one go with a repeat
        _claim("B", "P2", D(2023, 4, 1), 36, T(2023, 5, 1)),
        _claim("C", "P2", D(2023, 5, 25), 99, T(2023, 6, 1)),
        _claim("C", "P2", D(2023, 5, 25), 99, T(2023, 6, 1)),
        # a day less
        _claim("E", "P3", D(2023, 4, 1), 36, T(2023, 5, 1)),
        _claim("F", "P3", D(2023, 5, 26), 99, T(2023, 6, 1)),
    ]
    assert _by_wait(spark, ["P1", "P2", "P3"], rows)[0] == (3, 2, 2, 0)


def test_without_claims_or_patients(spark):
    assert _by_wait(spark, ["P1"], [])[30] == (1, 0, 0, 0)
    assert _by_wait(spark, [], [])[30] == (0, 0, 0, 0)
