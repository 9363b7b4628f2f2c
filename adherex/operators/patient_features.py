"""Per-patient refill-gap and prescription aggregates, and class-level summaries.

All per-patient statistics come from one grouped aggregate over the
sequenced fills (``fill_statistics``); each query selects its columns and
Catalyst prunes the aggregates it does not use.  The aggregates are
algebraic (counts, sums, sums of squares, max), so the facility account is
combined map-side before the shuffle, and the gap deviation is formed from
exact integer moments, so it does not depend on how rows were partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adherex import AS_OF, FEATURE_WINDOW_DAYS, LABEL_WINDOW_DAYS
from adherex.functions import lit_date, ratio_half_up


def fill_statistics(
    sequenced: DataFrame,
    as_of: dt.date | Column = AS_OF,
    window_days: int = FEATURE_WINDOW_DAYS,
    recent_days: int = LABEL_WINDOW_DAYS,
    keys: tuple[str, ...] = ("patient_id",),
    further: tuple[Column, ...] = (),
) -> DataFrame:
    """Every per-patient statistic of the sequenced fills, and ``further`` aggregates, in one aggregate.

    Windows: supply for the possession ratio counts fills dated
    ``[as_of - window_days, as_of]``; the gap trend compares fills dated from
    ``as_of - recent_days`` on with fills dated ``[as_of - window_days,
    as_of - recent_days]`` (the boundary day counts in both).  Fills that mark
    a patient's first on a prescription (``opens_rx``) are counted by that mark.
    """
    end = lit_date(as_of)
    window_start = F.date_sub(end, window_days)
    recent_start = F.date_sub(end, recent_days)
    fd = F.col("fill_date")
    gap = F.col("refill_gap_days")
    supply = F.col("days_supply").cast("long")
    classes = F.col("class_key") if "class_key" in sequenced.columns else F.lit(None).cast("string")
    marked = "opens_rx" in sequenced.columns
    return sequenced.groupBy(*keys).agg(
        *further,
        F.count(F.lit(1)).alias("num_fills"),
        F.avg(gap).alias("avg_refill_gap_days"),
        F.sum(gap.cast("long")).alias("_gap_sum"),
        F.sum(gap.cast("long") * gap.cast("long")).alias("_gap_sum_sq"),
        F.max(gap).alias("max_refill_gap_days"),
        F.sum(F.col("overlap_days").cast("long")).alias("overlap_days"),
        F.count(F.when(F.col("overlap_days") > 0, 1)).alias("_n_overlapping"),
        (F.count_if("opens_rx") if marked else F.count_distinct("rx_id")).alias("num_prescriptions"),
        F.count_distinct(classes).alias("num_drug_classes"),
        F.avg("days_supply").alias("avg_days_supply"),
        F.sum(supply).alias("_total_supply"),
        F.count(F.lit(1)).alias("_n_supply"),
        F.sum(F.when(fd.between(window_start, end), supply)).alias("_window_supply"),
        F.sum(F.when(fd >= window_start, supply)).alias("_open_supply"),
        F.avg(F.when(fd >= recent_start, gap)).alias("recent_avg_gap_90d"),
        F.avg(F.when(fd.between(window_start, recent_start), gap)).alias("prior_avg_gap_90d"),
    )


def _sample_std(n: str, total: str, total_sq: str):
    """Sample standard deviation from exact integer moments; null for fewer than two values.

    ``n * sum(x^2) - sum(x)^2`` is formed exactly in decimal arithmetic, so
    the result is the same however the rows were partitioned, unlike a
    streaming variance whose rounding depends on the merge order.
    """
    dec = "decimal(38,0)"
    spread = F.col(n).cast(dec) * F.col(total_sq).cast(dec) - F.col(total).cast(dec) * F.col(total).cast(dec)
    pairs = F.col(n).cast("double") * (F.col(n) - 1).cast("double")
    return F.when(F.col(n) > 1, F.sqrt(spread.cast("double") / pairs))


def with_gap_std(stats: DataFrame) -> DataFrame:
    """Adds ``_gap_std`` (null for a single fill) to ``fill_statistics`` output."""
    return stats.withColumn("_gap_std", _sample_std("num_fills", "_gap_sum", "_gap_sum_sq"))


def _switches():
    return F.greatest(F.col("num_drug_classes") - 1, F.lit(0)).cast("long").alias("switch_count")


def _trend_delta():
    return F.coalesce(
        F.col("recent_avg_gap_90d") - F.col("prior_avg_gap_90d"), F.lit(0.0)
    ).alias("gap_trend_delta")


def _early_share():
    return ratio_half_up("_n_overlapping", "num_fills", 4).alias("pct_fills_with_overlap")


def gap_stats(stats: DataFrame) -> DataFrame:
    """Mean, sample deviation (0 for one fill) and max gap, total overlap, fill count."""
    return with_gap_std(stats).select(
        "patient_id",
        "avg_refill_gap_days",
        F.coalesce("_gap_std", F.lit(0.0)).alias("refill_gap_std"),
        "max_refill_gap_days",
        "overlap_days",
        "num_fills",
    )


def gap_trend(stats: DataFrame) -> DataFrame:
    """Recent minus prior mean gap; 0 when either window has no fill."""
    return stats.select("patient_id", "recent_avg_gap_90d", "prior_avg_gap_90d", _trend_delta())


def rx_features(stats: DataFrame) -> DataFrame:
    """Distinct prescriptions and classes, class switches, mean supply per fill."""
    return stats.select(
        "patient_id", "num_prescriptions", "num_drug_classes", _switches(), "avg_days_supply"
    )


def early_refill_share(stats: DataFrame) -> DataFrame:
    """Share of fills that came before the previous supply ran out, 4 places."""
    return stats.select("patient_id", _early_share())


def gap_features_warehouse(stats: DataFrame) -> DataFrame:
    """Warehouse gap statement: gap statistics (single-fill deviation null) and trend."""
    return with_gap_std(stats).select(
        "patient_id",
        "avg_refill_gap_days",
        F.col("_gap_std").alias("refill_gap_std"),
        "max_refill_gap_days",
        F.col("overlap_days").alias("total_overlap_days"),
        "num_fills",
        "recent_avg_gap_90d",
        "prior_avg_gap_90d",
        _trend_delta(),
    )


def rx_features_warehouse(stats: DataFrame) -> DataFrame:
    """Warehouse prescription statement: counts, switches, mean supply to 1 place, early share."""
    return stats.select(
        "patient_id",
        "num_prescriptions",
        "num_drug_classes",
        _switches(),
        ratio_half_up("_total_supply", "_n_supply", 1).alias("avg_days_supply"),
        _early_share(),
    )


def approx_gap_quantiles(sequenced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile gap per normalised drug class.

    ``percentile_approx`` keeps a mergeable sketch per class, so a class with
    most of the fills is still combined map-side.  Rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("refill_gap_days", [0.5, 0.9, 0.99], accuracy)
    return (
        sequenced.filter(F.col("class_key").isNotNull())
        .groupBy(F.col("class_key").alias("drug_class"))
        .agg(F.count(F.lit(1)).alias("n_fills"), q.alias("_q"))
        .select(
            "drug_class",
            "n_fills",
            F.col("_q")[0].cast("int").alias("p50_gap"),
            F.col("_q")[1].cast("int").alias("p90_gap"),
            F.col("_q")[2].cast("int").alias("p99_gap"),
        )
    )


def approx_distinct_patients_by_class(fills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact fill count and HyperLogLog++ distinct-patient estimate per drug class.

    The estimate is capped by the fill count, which the true count never exceeds.
    """
    return (
        fills.filter(F.col("class_key").isNotNull())
        .groupBy(F.col("class_key").alias("drug_class"))
        .agg(
            F.count(F.lit(1)).alias("n_fills"),
            F.approx_count_distinct("patient_id", rsd).alias("_approx"),
        )
        .select("drug_class", "n_fills", F.least("_approx", "n_fills").alias("approx_patients"))
    )
