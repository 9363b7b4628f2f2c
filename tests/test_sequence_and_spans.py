"""Refill sequence and covered spans against brute force on random fills.

The data has one hot prescription and one hot patient (most of the rows),
several fills on the same day, nested and touching intervals, so the
two-level ordered scans cross many day buckets.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from adherex.operators import coverage as cov
from adherex.operators.refills import refill_sequence, valid_fills
from adherex.plans.features import feature_table
from adherex.sources.tables import PATIENTS_SCHEMA, REFILLS_SCHEMA

BASE = dt.date(2022, 1, 1)


@pytest.fixture(scope="module")
def fills(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        hot = rng.random() < 0.6
        patient = "P-HOT" if hot else f"P{rng.randrange(40):03d}"
        rx = "RX-HOT" if hot and rng.random() < 0.7 else f"RX{rng.randrange(120):03d}"
        day = BASE + dt.timedelta(days=rng.randrange(200) if hot else rng.randrange(700))
        supply = rng.choice([1, 7, 14, 30, 30, 60, 90])
        rows.append((f"RF{i:06d}", rx, patient, "statin", day, supply, None, dt.datetime(2024, 1, 1)))
    return valid_fills(spark.createDataFrame(rows, REFILLS_SCHEMA)).persist()


def test_sequence_matches_brute_force(fills):
    rows = fills.select("refill_id", "rx_id", "fill_date", "days_supply").collect()
    by_rx = defaultdict(list)
    for r in rows:
        by_rx[r.rx_id].append(r)
    expected = {}
    for rx_rows in by_rx.values():
        rx_rows.sort(key=lambda r: (r.fill_date, r.refill_id))
        prev_end = None
        for n, r in enumerate(rx_rows):
            if prev_end is None:
                gap = overlap = 0
            else:
                d = (r.fill_date - prev_end).days
                gap, overlap = max(0, d), max(0, -d)
            expected[r.refill_id] = (n, gap, overlap)
            prev_end = r.fill_date + dt.timedelta(days=r.days_supply)
    got = {
        r.refill_id: (r.fill_number, r.refill_gap_days, r.overlap_days)
        for r in refill_sequence(fills).collect()
    }
    assert got == expected


def test_spans_match_brute_force(fills):
    days = defaultdict(set)
    for r in fills.select("patient_id", "fill_date", "days_supply").collect():
        for k in range(r.days_supply):
            days[r.patient_id].add(r.fill_date + dt.timedelta(days=k))
    expected = set()
    for patient, covered in days.items():
        ordered = sorted(covered)
        start = prev = ordered[0]
        for d in ordered[1:]:
            if (d - prev).days > 1:
                expected.add((patient, start, prev + dt.timedelta(days=1)))
                start = d
            prev = d
        expected.add((patient, start, prev + dt.timedelta(days=1)))
    spans = cov.covered_spans(fills).collect()
    assert {(r.patient_id, r.span_start, r.span_end) for r in spans} == expected
    assert all(r.days == (r.span_end - r.span_start).days for r in spans)


def test_window_days_match_brute_force(fills):
    as_of, n = dt.date(2022, 6, 30), 180
    lo = as_of - dt.timedelta(days=n)
    days = defaultdict(set)
    for r in fills.select("patient_id", "fill_date", "days_supply").collect():
        for k in range(r.days_supply):
            d = r.fill_date + dt.timedelta(days=k)
            if lo <= d < as_of:
                days[r.patient_id].add(d)
    got = {r.patient_id: r.days_covered for r in cov.pdc(fills, as_of, n).collect()}
    assert {p: v for p, v in got.items() if v} == {p: len(v) for p, v in days.items()}


def test_sequence_does_not_depend_on_partitioning(fills):
    a = {r.refill_id: tuple(r) for r in refill_sequence(fills.repartition(3)).collect()}
    b = {r.refill_id: tuple(r) for r in refill_sequence(fills.repartition(17, "patient_id")).collect()}
    assert a == b


def test_gap_statistics_are_identical_across_partitionings(fills):
    from adherex.operators import patient_features as pf

    def stats(df):
        return {tuple(r) for r in pf.gap_stats(pf.fill_statistics(refill_sequence(df))).collect()}

    assert stats(fills.repartition(2)) == stats(fills.repartition(23, "rx_id"))


def test_features_take_each_fill_once(spark, capsys):
    loaded = dt.datetime(2024, 1, 1)
    fills = [("F1", "RX1", "P1", "statin", 1), ("F2", "RX1", "P2", "statin", 5), ("F3", "RX1", "P1", "Insulin", 30), ("F4", "RX2", "P1", "statin", 40)]
    refills = spark.createDataFrame(
        [(i, rx, p, c, dt.date(2023, 10, 1) + dt.timedelta(day), 30, 0, loaded) for i, rx, p, c, day in fills], REFILLS_SCHEMA
    )
    patients = spark.createDataFrame([("P1", 50, 1, 0), ("P2", 60, 0, 1), ("P3", 70, 0, 1)], PATIENTS_SCHEMA)
    features = feature_table(patients, refills)
    features.explain()
    # Fills are neither copied for their statistics nor read anew for their coverage.
    plan = capsys.readouterr().out
    assert "Expand" not in plan and plan.count("Scan ExistingRDD") == 2
    got = {r.patient_id: r for r in features.collect()}
    # A prescription that two patients were served on counts for both.
    assert [(r.num_prescriptions, r.num_drug_classes) for r in (got["P1"], got["P2"], got["P3"])] == [(2, 2), (1, 1), (0, 0)]
    # 2 October to 9 December, and 6 October to 4 November.
    assert [got[p].prior_pdc for p in ("P1", "P2", "P3")] == pytest.approx([69 / 180, 30 / 180, 0])
