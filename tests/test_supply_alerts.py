"""Supply alerts do not depend on batches or restarts and equal a statement over the whole table."""

import datetime as dt

from pyspark.sql import functions as F

from adherex.sources import read_table
from adherex.streaming.alerts import pass_time, raise_alerts, raised_alerts, run_alerts
from tests.conftest import sf_dir
from tests.fills import refills_df
from tests.helpers import assert_frames_match, duck, sql_text

D, T = dt.date, dt.datetime


def _claim(claim, fill_date, supply, loaded, patient="P1", rx="RX1"):
    return (claim, rx, patient, "statin", fill_date, supply, None, loaded)


def _alerts(spark, root, *landings, files_per_batch=1):
    """Land tables one after the other, with a restart after each."""
    for rows in landings:
        if isinstance(rows, dt.date):
            pass_time(spark, f"{root}/claims", rows)
        else:
            rows.coalesce(1).write.mode("append").parquet(f"{root}/claims")
        run_alerts(spark, f"{root}/claims", root, files_per_batch)
    return sorted((r.rx_id, r.supply_end, r.alert_date, r.patient_id) for r in raised_alerts(spark, root).collect())


def test_corrections_repeats_and_quiet_days(spark, tmp_path):
    first = [
        _claim("A", D(2023, 1, 1), 30, T(2023, 1, 2)),
        _claim("B", D(2023, 1, 1), 10, T(2023, 1, 2), rx="RX2"),
        _claim("C", D(2023, 1, 1), 0, T(2023, 1, 2), rx="RX3"),
        _claim("E", D(2023, 1, 1), 30, T(2023, 1, 2), patient=None, rx="RX4"),
        # keyed ahead of its day
        _claim("F", D(2023, 2, 5), 5, T(2023, 1, 2), patient="P5", rx="RX5"),
    ]
    second = [
        # refilled late, after the alert of 18 January
        _claim("G", D(2023, 1, 11), 10, T(2023, 1, 20), patient="P2", rx="RX2"),
        _claim("A", D(2023, 1, 1), 30, T(2023, 1, 21)),
    ]
    # corrected on the last day before its alert
    third = [_claim("A", D(2023, 1, 1), 31, T(2023, 2, 6, 23, 59, 59))]
    got = _alerts(spark, str(tmp_path), *[refills_df(spark, rows) for rows in (first, second, third)], D(2023, 3, 1))
    assert got == [
        ("RX1", D(2023, 2, 1), D(2023, 2, 8), "P1"),
        ("RX2", D(2023, 1, 11), D(2023, 1, 18), "P1"),
        ("RX2", D(2023, 1, 21), D(2023, 1, 28), "P2"),
        ("RX5", D(2023, 2, 10), D(2023, 2, 17), "P5"),
    ]


def test_equals_the_statement_over_the_whole_table(spark, tmp_path):
    data = sf_dir("0.001")
    refills = read_table(spark, data, "refills")
    cuts = [T(2000, 1, 1), T(2022, 9, 10, 12), T(2023, 7, 1, 8), T(2100, 1, 1)]
    parts = [refills.filter((F.col("loaded_at") >= a) & (F.col("loaded_at") < b)) for a, b in zip(cuts, cuts[1:])]
    _alerts(spark, str(tmp_path), *parts, D(2024, 8, 1))
    got = raised_alerts(spark, str(tmp_path), D(2023, 12, 31)).toPandas()
    assert len(got) > 100
    assert_frames_match(got, duck(data, sql_text("streaming/lapsed_supplies.sql")), ["rx_id", "supply_end"])


def test_a_repeated_batch_writes_each_alert_once_and_looks_at_few_prescriptions(spark, tmp_path):
    root = str(tmp_path)
    first = [_claim(f"A{i}", D(2023, 1, 1), 200, T(2023, 1, 2), rx=f"RX{i}") for i in range(20)]
    first.append(_claim("B", D(2023, 1, 1), 10, T(2023, 1, 2), rx="RXB"))
    second = [_claim("C", D(2023, 1, 25), 10, T(2023, 2, 1), rx="RXC")]
    third = [_claim("D", D(2023, 2, 28), 10, T(2023, 3, 1), rx="RXD")]
    for batch_id, rows in [(0, first), (1, second), (1, second), (2, third), (2, third)]:
        raise_alerts(refills_df(spark, rows), root, batch_id)
    alerts = sorted((r.rx_id, r.alert_date) for r in raised_alerts(spark, root).collect())
    assert alerts == [("RXB", D(2023, 1, 18)), ("RXC", D(2023, 2, 11))]
    assert {r.rx_id for r in spark.read.parquet(f"{root}/work/batch=2").collect()} == {"RXC"}
