"""Per-patient feature tables.

``feature_table`` is the model's input: demographics, refill-gap and
prescription features, clipped PDC, MPR and the 90-day label, one row per
patients row.  ``feature_table_warehouse`` is the warehouse statement's
variant (unclipped coverage, open-ended windows, rounding, its own defaults).

Plan shape: one scan and one claim-version shuffle of refills feed the refill
sequence, whose fills are reduced to one row per patient (statistics, and the
covered days of PDC and label as bits) before the left join onto patients, so
no fill-level row is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adherex import ADHERENCE_THRESHOLD, AS_OF, FEATURE_WINDOW_DAYS, LABEL_WINDOW_DAYS
from adherex.functions import lit_date, ratio_half_up
from adherex.operators import coverage as cov
from adherex.operators import patient_features as pf
from adherex.operators.refills import COVERAGE_COLUMNS, fills_known_at, refill_sequence, sequences_known_at, valid_fills

FEATURE_COLUMNS = [
    "patient_id",
    "age",
    "chronic_flag",
    "gender_proxy",
    "avg_refill_gap_days",
    "refill_gap_std",
    "max_refill_gap_days",
    "overlap_days",
    "num_fills",
    "num_prescriptions",
    "avg_days_supply",
    "num_drug_classes",
    "switch_count",
    "prior_pdc",
    "prior_mpr",
    "non_adherent_90d",
]

# The twelve model features, in the order the models consume them.
MODEL_FEATURES = [
    "age",
    "chronic_flag",
    "num_prescriptions",
    "avg_days_supply",
    "prior_mpr",
    "prior_pdc",
    "avg_refill_gap_days",
    "refill_gap_std",
    "switch_count",
    "overlap_days",
    "num_drug_classes",
    "max_refill_gap_days",
]
LABEL = "non_adherent_90d"

# First and last month whose end is a date of the training panel; the last label ends with the year.
PANEL_MONTHS = (dt.date(2022, 6, 1), dt.date(2023, 9, 30))

WAREHOUSE_COLUMNS = [
    "patient_id",
    "age",
    "chronic_flag",
    "num_prescriptions",
    "avg_days_supply",
    "num_drug_classes",
    "switch_count",
    "prior_pdc",
    "prior_mpr",
    "avg_refill_gap_days",
    "refill_gap_std",
    "max_refill_gap_days",
    "overlap_days",
    LABEL,
]


def _refill_features(stats: DataFrame, window_days: int, *others: str | Column) -> DataFrame:
    """The refill features that follow from ``fill_statistics``, after ``others``."""
    return pf.with_gap_std(stats).select(
        "patient_id",
        *others,
        "avg_refill_gap_days",
        F.coalesce("_gap_std", F.lit(0.0)).alias("refill_gap_std"),
        "max_refill_gap_days",
        "overlap_days",
        "num_fills",
        "num_prescriptions",
        "avg_days_supply",
        "num_drug_classes",
        F.greatest(F.col("num_drug_classes") - 1, F.lit(0)).cast("long").alias("switch_count"),
        F.when(
            F.col("_window_supply").isNotNull(),
            F.least(F.col("_window_supply") / F.lit(float(window_days)), F.lit(1.0)),
        ).alias("prior_mpr"),
    )


def patient_feature_parts(
    fills: DataFrame,
    as_of: dt.date = AS_OF,
    window_days: int = FEATURE_WINDOW_DAYS,
    label_window: tuple[dt.date, int] | None = None,
) -> DataFrame:
    """Per-patient refill features before joining onto patients (nulls kept).

    With ``label_window = (label_as_of, n)`` the covered days of the label
    window come out of the same aggregate as ``days_covered_90d``.
    """
    windows = {"_pdc_days": (as_of, window_days)}
    if label_window is not None:
        windows["days_covered_90d"] = label_window
    words = {name: cov.covered_bits(lit_date(end), n) for name, (end, n) in windows.items()}
    bits = [word.alias(f"{name}_{i}") for name, found in words.items() for i, word in enumerate(found)]
    stats = pf.fill_statistics(refill_sequence(fills), as_of, window_days, further=tuple(bits))
    days = {name: sum(F.bit_count(f"{name}_{i}") for i in range(len(found))) for name, found in words.items()}
    pdc = days.pop("_pdc_days") / F.lit(float(window_days))
    return _refill_features(stats, window_days, pdc.alias("prior_pdc"), *[n.cast("long").alias(name) for name, n in days.items()])


def features_from_fills(
    patients: DataFrame,
    fills: DataFrame,
    as_of: dt.date = AS_OF,
    feature_cutoff: dt.date | None = None,
    label_as_of: dt.date | None = None,
    window_days: int = FEATURE_WINDOW_DAYS,
    label_days: int = LABEL_WINDOW_DAYS,
    threshold: float = ADHERENCE_THRESHOLD,
) -> DataFrame:
    """The feature table before zero-filling, from valid fills (see ``valid_fills``).

    When the features see all fills, the label's covered days come from the
    same spans and aggregate as the PDC; with a cut-off the label is built
    separately over all fills.
    """
    base = patients.select("patient_id", "age", "chronic_flag", "gender_proxy")
    if feature_cutoff is None:
        parts = patient_feature_parts(fills, as_of, window_days, (label_as_of or as_of, label_days))
        days = F.coalesce(F.col("days_covered_90d"), F.lit(0))
        joined = base.join(parts, "patient_id", "left").withColumn(
            LABEL, F.when(days / F.lit(float(label_days)) < F.lit(threshold), 1).otherwise(0)
        )
        return joined.select(*FEATURE_COLUMNS)
    feature_fills = fills.filter(F.col("fill_date") <= lit_date(feature_cutoff))
    parts = patient_feature_parts(feature_fills, as_of, window_days)
    label = cov.adherence_label(
        patients, fills, label_as_of or as_of, label_days, threshold
    ).select("patient_id", LABEL)
    joined = base.join(parts, "patient_id", "left").join(label, "patient_id", "left")
    return joined.select(*FEATURE_COLUMNS)


def feature_table_unfilled(
    patients: DataFrame,
    refills: DataFrame,
    as_of: dt.date = AS_OF,
    feature_cutoff: dt.date | None = None,
    label_as_of: dt.date | None = None,
) -> DataFrame:
    """The feature table before zero-filling, with the label (never null).

    ``feature_cutoff`` restricts the features to fills dated on or before it
    (gaps recomputed from those fills alone); ``as_of`` is then the features'
    as-of date while the label uses ``label_as_of`` and all fills.
    """
    return features_from_fills(
        patients, valid_fills(refills), as_of, feature_cutoff, label_as_of
    )


def zero_fill(features: DataFrame) -> DataFrame:
    numeric = [c for c in features.columns if c not in ("patient_id", "as_of")]
    return features.na.fill(0, subset=numeric)


def feature_table(
    patients: DataFrame,
    refills: DataFrame,
    as_of: dt.date = AS_OF,
    feature_cutoff: dt.date | None = None,
    label_as_of: dt.date | None = None,
) -> DataFrame:
    """The zero-filled 16-column feature table, one row per patients row."""
    return zero_fill(
        feature_table_unfilled(patients, refills, as_of, feature_cutoff, label_as_of)
    )


def feature_table_holdout(
    patients: DataFrame,
    refills: DataFrame,
    label_as_of: dt.date = AS_OF,
    label_days: int = LABEL_WINDOW_DAYS,
) -> DataFrame:
    """Features that see only fills up to the day before the label window opens.

    With a 90-day label ending 2023-12-31 the cut-off is 2023-10-01, so no
    fill that decides the label also shapes a feature.
    """
    cutoff = label_as_of - dt.timedelta(days=label_days + 1)
    return feature_table(patients, refills, cutoff, feature_cutoff=cutoff, label_as_of=label_as_of)


def model_input(features: DataFrame) -> DataFrame:
    """patient_id, the twelve model features in order, and the label."""
    return features.select("patient_id", *MODEL_FEATURES, LABEL)


def training_panel(patients: DataFrame, refills: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Model input of every patient at several dates, with the label taken from the 90 days after each.

    The features see what was known on the date (see ``fills_known_at``), one
    row per date and patient with at least one fill known by then.  The label
    looks at the days after the date with all that the table holds, so no fill
    that decides the label needs to be known to a feature.
    """
    dates = dates or cov.month_ends(*PANEL_MONTHS)
    words = [word.alias(f"_bits{i}") for i, word in enumerate(cov.covered_bits(F.col("as_of"), FEATURE_WINDOW_DAYS))]
    stats = pf.fill_statistics(
        sequences_known_at(refills, dates), F.col("as_of"), keys=("patient_id", "as_of"), further=tuple(words)
    )
    covered = sum(F.bit_count(f"_bits{i}") for i in range(len(words)))
    parts = _refill_features(stats, FEATURE_WINDOW_DAYS, "as_of", (covered / F.lit(float(FEATURE_WINDOW_DAYS))).alias("prior_pdc"))
    ahead = {str(d): (d + dt.timedelta(days=LABEL_WINDOW_DAYS + 1), LABEL_WINDOW_DAYS) for d in dates}
    spans = cov.covered_spans(valid_fills(refills, columns=COVERAGE_COLUMNS))
    # One row per patient holds the days ahead of every date.
    label = cov.days_covered_in_windows(spans, ahead).select(
        "patient_id", F.map_from_arrays(F.array(*[F.lit(d) for d in dates]), F.array(*[f"`{d}`" for d in ahead])).alias("_ahead")
    )
    joined = patients.join(label, "patient_id", "left").join(parts, "patient_id")
    days = F.coalesce(F.col("_ahead")[F.col("as_of")], F.lit(0))
    joined = joined.withColumn(LABEL, cov.label_from_days(days, LABEL_WINDOW_DAYS, ADHERENCE_THRESHOLD))
    return zero_fill(joined.select("patient_id", "as_of", *MODEL_FEATURES, LABEL))


TRAJECTORY_PERIODS = 6
PERIOD_DAYS = 30


def adherence_trajectory(patients: DataFrame, refills: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Coverage of the six 30-day periods before each date of the training panel, as known then, and its slope.

    One row per row of ``training_panel``.  ``pdc_1`` is the most recent
    period; ``pdc_slope`` is the least-squares slope of the shares per period.
    """
    fills = fills_known_at(refills, dates or cov.month_ends(*PANEL_MONTHS))
    keys, as_of = ["patient_id", "as_of"], F.col("as_of")
    periods = range(1, TRAJECTORY_PERIODS + 1)
    days = {f"pdc_{k}": cov.covered_bits(F.date_sub(as_of, PERIOD_DAYS * (k - 1)), PERIOD_DAYS)[0] for k in periods}
    covered = fills.groupBy(*keys).agg(*[bits.alias(name) for name, bits in days.items()])
    shares = patients.select("patient_id").join(covered, "patient_id")
    shares = shares.select(*keys, *[(F.bit_count(name) / F.lit(float(PERIOD_DAYS))).alias(name) for name in days])
    middle = (TRAJECTORY_PERIODS + 1) / 2
    slope = sum((middle - k) * F.col(f"pdc_{k}") for k in periods) / sum((middle - k) ** 2 for k in periods)
    return shares.withColumn("pdc_slope", slope)


def feature_table_warehouse(
    patients: DataFrame,
    refills: DataFrame,
    as_of: dt.date = AS_OF,
    window_days: int = FEATURE_WINDOW_DAYS,
    label_days: int = LABEL_WINDOW_DAYS,
    threshold: float = ADHERENCE_THRESHOLD,
) -> DataFrame:
    """Warehouse feature table (14 columns) with its own defaults.

    Unclipped PDC, open-ended MPR and the unclipped label; mean supply rounded
    to 1 place; missing values become 30 for mean supply, 1 for the label and 0
    elsewhere; age and chronic_flag keep their nulls.
    """
    fills = valid_fills(refills)
    stats = pf.with_gap_std(pf.fill_statistics(refill_sequence(fills), as_of, window_days))
    per_patient = stats.select(
        "patient_id",
        "num_prescriptions",
        ratio_half_up("_total_supply", "_n_supply", 1).alias("avg_days_supply"),
        "num_drug_classes",
        F.greatest(F.col("num_drug_classes") - 1, F.lit(0)).cast("long").alias("switch_count"),
        "avg_refill_gap_days",
        F.col("_gap_std").alias("refill_gap_std"),
        "max_refill_gap_days",
        "overlap_days",
        # least() skips nulls, so a patient without supply in the window keeps a null here.
        F.when(
            F.col("_open_supply").isNotNull(),
            F.least(F.lit(1.0), ratio_half_up("_open_supply", window_days, 4)),
        ).alias("prior_mpr"),
    )
    supplied = cov.supplied_days(fills, as_of, {"_days": window_days, "_label_days": label_days}).select(
        "patient_id",
        ratio_half_up("_days", window_days, 4).alias("prior_pdc"),
        cov.label_from_days(F.coalesce("_label_days", F.lit(0)), label_days, threshold).alias(LABEL),
    )
    joined = (
        patients.select("patient_id", "age", "chronic_flag")
        .join(per_patient, "patient_id", "left")
        .join(supplied, "patient_id", "left")
    )
    defaults = {c: 0 for c in WAREHOUSE_COLUMNS if c not in ("patient_id", "age", "chronic_flag")}
    defaults["avg_days_supply"] = 30.0
    defaults[LABEL] = 1
    return joined.select(*WAREHOUSE_COLUMNS).na.fill(defaults)
