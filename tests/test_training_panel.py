"""Snapshots know only what was loaded by their date; long supplies; prescriptions not started."""

import datetime as dt

from pyspark.sql import functions as F

from adherex.operators import coverage as cov
from adherex.operators.refills import fills_known_at, sequences_known_at, unfilled_prescriptions, valid_fills
from adherex.plans.features import adherence_trajectory, training_panel
from adherex.sources import read_table
from adherex.sources.tables import PRESCRIPTIONS_SCHEMA, REFILLS_SCHEMA
from tests.conftest import sf_dir
from tests.fills import patients_df, refill_rows, refills_df

D = dt.date


def _claim(claim, fill_date, supply, loaded, patient="P1", rx="RX1"):
    return (claim, rx, patient, "statin", fill_date, supply, None, loaded)


def test_late_loads_never_change_earlier_features(spark):
    data = sf_dir("0.001")
    patients, refills = read_table(spark, data, "patients"), read_table(spark, data, "refills")
    cut = dt.datetime(2023, 3, 31, 23, 59, 59)
    dates = [D(2022, 12, 31), D(2023, 3, 31)]
    later = refills.withColumn("days_supply", F.lit(999)).withColumn("loaded_at", F.lit(dt.datetime(2023, 4, 1)))
    label = "non_adherent_90d"
    before = training_panel(patients, refills.filter(F.col("loaded_at") <= cut), dates).drop(label)
    after = training_panel(patients, refills.unionByName(later), dates).drop(label)
    assert before.count() > 100
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_versions_stand_from_their_load_to_the_next(spark):
    rows = [
        _claim("A", D(2023, 1, 5), 10, dt.datetime(2023, 1, 31, 23, 59)),
        _claim("A", D(2023, 1, 5), 20, dt.datetime(2023, 2, 27)),
        _claim("A", D(2023, 1, 5), 30, dt.datetime(2023, 2, 28)),
        _claim("A", D(2023, 1, 5), 30, dt.datetime(2023, 2, 28)),
        _claim("A", D(2023, 1, 5), -5, dt.datetime(2023, 4, 1)),
        _claim("B", D(2023, 3, 15), 7, dt.datetime(2023, 1, 1)),
        _claim("C", D(2023, 1, 1), 7, dt.datetime(2023, 5, 1)),
    ]
    dates = [D(2023, 4, 30), D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 31)]
    known = fills_known_at(refills_df(spark, rows), dates)
    assert sorted((r.as_of, r.refill_id, r.days_supply) for r in known.collect()) == [
        (D(2023, 1, 31), "A", 10),
        (D(2023, 2, 28), "A", 30),
        (D(2023, 3, 31), "A", 30),
        (D(2023, 3, 31), "B", 7),
        (D(2023, 4, 30), "B", 7),
    ]


def test_label_looks_ahead_only(spark):
    loaded = dt.datetime(2023, 1, 1)
    # 72 of the 90 days after 31 January are covered by the second fill; the first ends on the date itself.
    rows = [_claim("A", D(2023, 1, 1), 31, loaded), _claim("B", D(2023, 2, 1), 72, dt.datetime(2024, 1, 1))]
    rows += [_claim("C", D(2023, 1, 1), 31, loaded, "P2", "RX2"), _claim("D", D(2023, 2, 1), 71, loaded, "P2", "RX2")]
    panel = training_panel(patients_df(spark, ["P1", "P2", "P3"]), refills_df(spark, rows), [D(2023, 1, 31)])
    got = {r.patient_id: (r.non_adherent_90d, r.num_prescriptions, round(r.prior_pdc * 180)) for r in panel.collect()}
    assert got == {"P1": (0, 1, 30), "P2": (1, 1, 30)}


def _put_in_order_per_date(table):
    """Whether rows are put in order after they were multiplied by the dates."""
    lines = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if line.lstrip(" :+-").startswith("Window"):
            for below, inside in zip(depth[i + 1 :], lines[i + 1 :]):
                if below <= depth[i]:
                    break
                if "Generate" in inside:
                    return True
    return False


def test_panel_puts_fills_in_order_once_for_all_dates(spark):
    rows = refill_rows("P1", [("01-01", 30), ("02-05", 30)])
    assert not _put_in_order_per_date(training_panel(patients_df(spark, ["P1"]), refills_df(spark, rows)))


def test_trajectory_puts_no_fills_in_order_per_date(spark):
    rows = refill_rows("P1", [("01-01", 30), ("02-05", 30)])
    assert not _put_in_order_per_date(adherence_trajectory(patients_df(spark, ["P1"]), refills_df(spark, rows)))


def test_gaps_follow_the_fills_known_at_each_date(spark):
    rows = [
        _claim("A", D(2023, 1, 1), 10, dt.datetime(2023, 1, 2)),
        _claim("C", D(2023, 1, 21), 10, dt.datetime(2023, 1, 22), "P2"),
        # arrives late and falls between the two
        _claim("B", D(2023, 1, 11), 5, dt.datetime(2023, 2, 10), "P2"),
    ]
    known = sequences_known_at(refills_df(spark, rows), [D(2023, 2, 28), D(2023, 1, 31)])
    assert sorted((r.as_of, r.refill_id, r.refill_gap_days, r.opens_rx) for r in known.collect()) == [
        (D(2023, 1, 31), "A", 0, True),
        (D(2023, 1, 31), "C", 10, True),
        (D(2023, 2, 28), "A", 0, True),
        (D(2023, 2, 28), "B", 0, True),
        (D(2023, 2, 28), "C", 5, False),
    ]


def test_no_claims(spark):
    empty = spark.createDataFrame([], REFILLS_SCHEMA)
    assert training_panel(patients_df(spark, ["P1"]), empty).collect() == []


def test_long_supplies_are_kept_whole(spark):
    rows = refill_rows("P1", [("01-01", 40_000), ("01-05", 10)]) + refill_rows("P2", [("12-01", 2**31 - 1)])
    fills = valid_fills(refills_df(spark, rows))
    assert cov.coverage_days(fills.filter("patient_id = 'P1'"), D(2023, 6, 1)).count() == 40_010
    assert {r.patient_id: r.days for r in cov.covered_spans(fills).collect()}["P1"] == 40_000
    assert {r.patient_id: r.days_covered for r in cov.pdc(fills).collect()} == {"P1": 180, "P2": 30}


def test_prescriptions_not_started_in_time(spark):
    loaded = dt.datetime(2024, 1, 1)
    start = D(2023, 3, 1)
    days = {"RX30": [30], "RX31": [31], "RXearly": [-3], "RXsame": [-9, 0], "RXnone": [], "RXlate": [-1, 45, 50]}
    fills = [_claim(f"{rx}{d}", start + dt.timedelta(days=d), 30, loaded, "someone else", rx) for rx, ds in days.items() for d in ds]
    rows = [(rx, "P1", None, start, 30) for rx in days]
    rows += [("RXnew", "P1", "statin", D(2023, 12, 2), 30), ("RXdue", "P1", "statin", D(2023, 12, 1), 30), ("RXnull", "P1", "statin", None, 30)]
    got = unfilled_prescriptions(spark.createDataFrame(rows, PRESCRIPTIONS_SCHEMA), valid_fills(refills_df(spark, fills)))
    assert {r.rx_id: r.days_to_first_fill for r in got.collect()} == {"RX31": 31, "RXearly": None, "RXnone": None, "RXlate": 45, "RXdue": None}
