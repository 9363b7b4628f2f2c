"""Window boundaries, the 0.80 threshold and the clipped/unclipped differences.

E = 2023-12-31: the 180-day window starts 2023-07-04, the 90-day window
2023-10-02.  Expected values are day counts before dividing.
"""

import pytest

from adherex.operators import coverage as cov
from adherex.operators.refills import valid_fills
from tests.fills import patients_df, refill_rows, refills_df

# case: (fills, pdc days, mpr supply, label days, label, unclipped pdc days, unclipped label days, label)
CASES = {
    "carry_in_only": (["06-19:30"], 15, None, 0, 1, None, 0, 1),
    "early_refill": (["10-02:30", "10-22:30"], 50, 60, 50, 1, 50, 50, 1),
    "exactly_080": (["10-20:90"], 72, 90, 72, 0, 90, 90, 0),
    "one_day_short": (["10-21:90"], 71, 90, 71, 1, 90, 90, 0),
    "fill_on_as_of": (["12-31:30"], 0, 30, 0, 1, 30, 30, 1),
    "nested": (["10-02:90", "10-10:30", "12-01:30"], 90, 150, 90, 0, 90, 90, 0),
    "cap_and_overrun": (["07-04:90", "10-02:90", "12-31:90"], 180, 270, 90, 0, 270, 180, 0),
    "zero_supply": (["11-01:0"], None, None, 0, 1, None, 0, 1),
    "no_fills": ([], None, None, 0, 1, None, 0, 1),
}


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for name, (fills, *_rest) in CASES.items():
        parsed = [(f.split(":")[0], int(f.split(":")[1])) for f in fills]
        rows += refill_rows(name, parsed)
    return patients_df(spark, list(CASES)), valid_fills(refills_df(spark, rows))


def _by_patient(df, column):
    return {r["patient_id"]: r[column] for r in df.collect()}


def test_clipped_pdc_days(tables):
    _, fills = tables
    got = _by_patient(cov.pdc(fills), "days_covered")
    for name, case in CASES.items():
        assert got.get(name) == case[1], name


def test_mpr_supply(tables):
    _, fills = tables
    got = _by_patient(cov.mpr(fills), "total_days_supply")
    for name, case in CASES.items():
        assert got.get(name) == case[2], name


def test_clipped_label(tables):
    patients, fills = tables
    got = {r["patient_id"]: r for r in cov.adherence_label(patients, fills).collect()}
    for name, case in CASES.items():
        assert got[name]["days_covered_90d"] == case[3], name
        assert got[name]["non_adherent_90d"] == case[4], name


def test_unclipped_pdc_days(tables):
    _, fills = tables
    got = _by_patient(cov.pdc_unclipped(fills), "days_covered")
    for name, case in CASES.items():
        assert got.get(name) == case[5], name


def test_unclipped_label(tables):
    patients, fills = tables
    got = {r["patient_id"]: r for r in cov.adherence_label_unclipped(patients, fills).collect()}
    for name, case in CASES.items():
        assert got[name]["days_covered_90d"] == case[6], name
        assert got[name]["non_adherent_90d"] == case[7], name


def test_clipped_pdc_never_exceeds_one(tables):
    _, fills = tables
    assert all(0.0 <= r["prior_pdc"] <= 1.0 for r in cov.pdc(fills).collect())


def test_month_end_series_ends_with_pdc(tables):
    _, fills = tables
    monthly = cov.pdc_by_month_end(fills)
    last = {r["patient_id"]: r["days_covered"] for r in monthly.filter("as_of = date'2023-12-31'").collect()}
    assert last == _by_patient(cov.pdc(fills), "days_covered")
    assert monthly.select("as_of").distinct().count() == 19


def test_persistence_grace_boundaries(spark):
    import datetime as dt

    rows = (
        refill_rows("gap60", [("01-01", 30), ("04-01", 30)])  # uncovered 01-31 .. 03-31: 60 days
        + refill_rows("gap61", [("01-01", 30), ("04-02", 30)])  # 61 days: discontinued on 01-31
        + refill_rows("open", [("09-01", 30)])  # uncovered from 10-01 to 12-31: 91 days, open
        + refill_rows("recent", [("11-15", 30)])  # open gap of 16 days only: still persistent
    )
    got = {r.patient_id: r for r in cov.persistence(valid_fills(refills_df(spark, rows))).collect()}
    # gap60 tolerated, but from its last supply end (05-01) to 12-31 the open gap exceeds 60 days
    assert got["gap60"].discontinued_on == dt.date(2023, 5, 1)
    assert got["gap61"].discontinued_on == dt.date(2023, 1, 31)
    assert got["gap61"].persistence_days == 30
    assert got["open"].discontinued_on == dt.date(2023, 10, 1) and got["open"].discontinued == 1
    assert got["recent"].discontinued_on is None and got["recent"].discontinued == 0
    assert got["recent"].persistence_days == (dt.date(2023, 12, 31) - dt.date(2023, 11, 15)).days
