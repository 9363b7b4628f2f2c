"""Jobs over a folder of dispensing tables.

Each job takes a session and the folder holding ``patients``,
``prescriptions``, ``refills`` and ``refill_feed`` (one Parquet table each)
and returns the result as a DataFrame.  Jobs that must also write a table
(features, exports, quarantine) write below the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adherex import AS_OF
from adherex.operators import coverage as cov
from adherex.operators import patient_features as pf
from adherex.operators import quality as qa
from adherex.operators import feed as fd
from adherex.operators.restatement import adherence_restatement
from adherex.operators.refills import (
    current_versions,
    duplicates_audit,
    fills_in_window,
    orphan_refills,
    COVERAGE_COLUMNS,
    refill_sequence,
    rx_fill_summary,
    unfilled_prescriptions,
    valid_fills,
)
from adherex.plans import features as ft
from adherex.session import output_path, run_path
from adherex.sources import read_table
from adherex.sources.sinks import write_csv, write_parquet


# The month after the observed period.
NEXT_AS_OF = dt.date(2024, 1, 31)


def _fills(spark: SparkSession, data_dir: str, with_class: bool = True) -> DataFrame:
    return valid_fills(read_table(spark, data_dir, "refills"), with_class)


def _coverage_fills(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Valid fills with only the columns coverage needs (patient, date, supply)."""
    return valid_fills(read_table(spark, data_dir, "refills", fmt), columns=COVERAGE_COLUMNS)


def _stats(spark: SparkSession, data_dir: str, with_class: bool = True) -> DataFrame:
    return pf.fill_statistics(refill_sequence(_fills(spark, data_dir, with_class)))


# Claims and validation ----------------------------------------------------


def refills_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per claim id."""
    return current_versions(read_table(spark, data_dir, "refills"))


def refill_duplicates_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids loaded more than once, repeats told from corrections."""
    return duplicates_audit(read_table(spark, data_dir, "refills"))


def orphan_refills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims with a missing or unknown patient or prescription."""
    return orphan_refills(
        read_table(spark, data_dir, "refills"),
        read_table(spark, data_dir, "prescriptions"),
        read_table(spark, data_dir, "patients"),
    )


def patient_quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rows with missing or out-of-domain attributes."""
    return qa.patient_quality_audit(read_table(spark, data_dir, "patients"))


def dataset_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of patients, prescriptions and refills."""
    names = ["patients", "prescriptions", "refills"]
    return qa.dataset_counts({n: read_table(spark, data_dir, n) for n in names})


def impute_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient attributes with nulls replaced by 0."""
    patients = read_table(spark, data_dir, "patients")
    return qa.impute_zero(patients, ["age", "chronic_flag", "gender_proxy"])


# Fills and coverage -------------------------------------------------------


def fills_in_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid fills dated in the closed 180-day window before the as-of date."""
    return fills_in_window(_fills(spark, data_dir, False)).select(
        "refill_id", "rx_id", "patient_id", "fill_date", "days_supply"
    )


def coverage_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills' covered days clipped to the 180-day window."""
    return cov.coverage_intervals(_coverage_fills(spark, data_dir))


def coverage_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recent fill and supplied day."""
    return cov.coverage_days(_coverage_fills(spark, data_dir))


def covered_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of covered days per patient over all history."""
    return cov.covered_spans(_coverage_fills(spark, data_dir))


def pdc_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Clipped proportion of days covered over the last 180 days."""
    return cov.pdc(_coverage_fills(spark, data_dir, fmt), as_of)


def pdc_unclipped_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Warehouse PDC from fills dated in the last 180 days."""
    return cov.pdc_unclipped(_coverage_fills(spark, data_dir, fmt), as_of)


def mpr_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Possession ratio of the closed 180-day window, capped at 1."""
    return cov.mpr(_coverage_fills(spark, data_dir, fmt), as_of)


def mpr_open_ended_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Warehouse possession ratio with no upper date bound."""
    return cov.mpr_open_ended(_coverage_fills(spark, data_dir, fmt), as_of)


def adherence_label_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """90-day non-adherence label per patient."""
    return cov.adherence_label(read_table(spark, data_dir, "patients", fmt), _coverage_fills(spark, data_dir, fmt), as_of)


def adherence_label_unclipped_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Warehouse 90-day label from unclipped recent supply."""
    return cov.adherence_label_unclipped(
        read_table(spark, data_dir, "patients", fmt), _coverage_fills(spark, data_dir, fmt), as_of
    )


def pdc_by_month_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 180-day PDC at each month end, June 2022 to December 2023."""
    return cov.pdc_by_month_end(_coverage_fills(spark, data_dir))


def pdc_by_drug_class_month_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 180-day PDC per patient and drug class at each month end, June 2022 to December 2023."""
    return cov.pdc_by_drug_class_month_end(_fills(spark, data_dir))


def unfilled_prescriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions not filled within 30 days of being written."""
    return unfilled_prescriptions(read_table(spark, data_dir, "prescriptions"), _fills(spark, data_dir, False))


def adherence_by_drug_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """180-day PDC per patient and drug class."""
    return cov.adherence_by_drug_class(_fills(spark, data_dir))


def adherence_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share of treated patients covered on at least 80% of days, per drug class."""
    return cov.adherence_by_year(_fills(spark, data_dir))


def adherence_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients adherent over the last 90 days."""
    return qa.adherence_rate(adherence_label_job(spark, data_dir))


def class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per label value, largest first."""
    return qa.class_distribution(adherence_label_job(spark, data_dir))


# Refill sequence and per-patient features ---------------------------------


def refill_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill numbers, gaps and overlaps per prescription."""
    return refill_sequence(_fills(spark, data_dir, False)).select(
        "refill_id",
        "rx_id",
        "patient_id",
        "fill_date",
        "days_supply",
        "fill_number",
        "refill_gap_days",
        "overlap_days",
    )


def gap_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient gap statistics over all history."""
    return pf.gap_stats(_stats(spark, data_dir, with_class=False))


def gap_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent minus prior 90-day mean gap per patient."""
    return pf.gap_trend(_stats(spark, data_dir, with_class=False))


def rx_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient prescription counts, classes, switches, mean supply."""
    return pf.rx_features(_stats(spark, data_dir))


def early_refill_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each patient's fills that came early."""
    return pf.early_refill_share(_stats(spark, data_dir, with_class=False))


def gap_features_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse gap statement with the 90-day trend."""
    return pf.gap_features_warehouse(_stats(spark, data_dir, with_class=False))


def rx_features_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse prescription statement with the early-fill share."""
    return pf.rx_features_warehouse(_stats(spark, data_dir))


def rx_fill_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-prescription fill span, count, supply and supply end."""
    return rx_fill_summary(_fills(spark, data_dir, False))


def approx_gap_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate gap percentiles per drug class."""
    return pf.approx_gap_quantiles(refill_sequence(_fills(spark, data_dir)))


def approx_distinct_patients_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients and exact fills per drug class."""
    return pf.approx_distinct_patients_by_class(_fills(spark, data_dir))


# Feature tables -----------------------------------------------------------


def _patients_refills(spark: SparkSession, data_dir: str, fmt: str = "parquet"):
    return read_table(spark, data_dir, "patients", fmt), read_table(spark, data_dir, "refills", fmt)


def feature_table_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Build and write the features table; returns it as written."""
    features = ft.feature_table(*_patients_refills(spark, data_dir, fmt), as_of=as_of)
    return write_parquet(features, run_path(spark, "features"))


def feature_table_warehouse_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Build and write the warehouse features table."""
    features = ft.feature_table_warehouse(*_patients_refills(spark, data_dir, fmt), as_of=as_of)
    return write_parquet(features, run_path(spark, "features_warehouse"))


def feature_table_holdout_window_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Build and write the features table whose features end before the label window."""
    features = ft.feature_table_holdout(*_patients_refills(spark, data_dir, fmt), label_as_of=as_of)
    return write_parquet(features, run_path(spark, "features_holdout"))


def training_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the model input at 16 month ends, each as known then and labelled by the 90 days after."""
    panel = ft.training_panel(*_patients_refills(spark, data_dir))
    return write_parquet(panel, run_path(spark, "training_panel"))


def adherence_trajectory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write each panel row's coverage in the six periods before its date."""
    trajectory = ft.adherence_trajectory(*_patients_refills(spark, data_dir))
    return write_parquet(trajectory, run_path(spark, "adherence_trajectory"))


def features_csv_export_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Export the feature table as headered CSV, in place of the last export, and read it back."""
    features = ft.feature_table(*_patients_refills(spark, data_dir, fmt), as_of=as_of)
    return write_csv(features, output_path(spark, "exports", "features_csv"))


def model_input_job(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """The model's input columns per patient."""
    return ft.model_input(ft.feature_table(*_patients_refills(spark, data_dir, fmt), as_of=as_of))


def missing_value_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per model feature before zero-filling; logged and returned."""
    unfilled = ft.feature_table_unfilled(*_patients_refills(spark, data_dir))
    audit = write_parquet(qa.missing_value_audit(unfilled, ft.MODEL_FEATURES), run_path(spark, "missing_values"))
    qa.log_rows("missing values per feature", audit)
    return audit


# Feed ---------------------------------------------------------------------


def refill_feed_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed lines with their rejection reason."""
    return fd.parse_feed(read_table(spark, data_dir, "refill_feed"))


def refill_feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected feed lines to the quarantine table and return them."""
    rejected = fd.quarantine(fd.parse_feed(read_table(spark, data_dir, "refill_feed")))
    return write_parquet(rejected, run_path(spark, "quarantine"))


def refill_feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's accepted claims into the refills table (batch)."""
    from adherex.streaming.ingest import ingest_batch

    return ingest_batch(
        spark,
        read_table(spark, data_dir, "refills"),
        read_table(spark, data_dir, "refill_feed"),
        run_path(spark, "ingest"),
    )


def monthly_run_job(spark: SparkSession, data_dir: str, as_of: dt.date = NEXT_AS_OF, fmt: str = "csv") -> DataFrame:
    """Apply the feed files to the claims and build the features table for a new as-of date.

    ``data_dir`` holds ``patients.csv``, ``refills.csv`` and the folder
    ``refill_feed.csv`` with a folder ``file_name=<name>`` for each feed file.
    Rejected feed lines are quarantined beside the updated claims.  The order
    of files does not matter, and a rerun gives the same table.
    """
    from adherex.streaming.ingest import ingest_batch

    patients, refills = _patients_refills(spark, data_dir, fmt)
    out = run_path(spark, "monthly_run")
    claims = ingest_batch(spark, refills, read_table(spark, data_dir, "refill_feed", fmt), f"{out}/claims")
    return write_parquet(ft.feature_table(patients, claims, as_of=as_of), f"{out}/features")


# Further reports ----------------------------------------------------------


def coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncovered runs between each patient's covered spans, up to the as-of date."""
    return cov.coverage_gaps(cov.covered_spans(_coverage_fills(spark, data_dir)))


def persistence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first fill to the first gap longer than 60 days, censored at the as-of date."""
    return cov.persistence(_coverage_fills(spark, data_dir))


def persistence_by_drug_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence per patient and drug class, censored at the as-of date."""
    fills = valid_fills(
        read_table(spark, data_dir, "refills"), columns=("patient_id", "drug_class", "fill_date", "days_supply")
    )
    return cov.persistence_by_drug_class(fills)


def adherence_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's adherence rate changes as late and corrected claims arrive."""
    dates = cov.month_ends(dt.date(2022, 6, 1), AS_OF)
    return adherence_restatement(*_patients_refills(spark, data_dir), dates)


def feed_file_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected lines per landing file."""
    return fd.file_summary(fd.parse_feed(read_table(spark, data_dir, "refill_feed")))
