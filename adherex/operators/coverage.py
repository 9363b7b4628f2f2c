"""Days covered, possession ratios and the non-adherence label.

Coverage is an interval union: a fill covers ``[fill_date, supply_end)``, and a
day counts once however many fills (of any drug) cover it, so early refills
never push coverage forward.  The union is computed as maximal covered spans
per key (``covered_spans``); any window's days covered is then the sum of the
spans' overlaps with the window.

Scale: before the ordered scan, intervals are reduced map-side to one row per
key and start day.  A key's scan therefore sees at most one row per calendar
day however many fills it has, which keeps the facility account (a tenth or
more of all fills under one patient id) from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adherex import ADHERENCE_THRESHOLD, AS_OF, FEATURE_WINDOW_DAYS, LABEL_WINDOW_DAYS
from adherex.functions import lit_date, overlap_days, ratio_half_up
from adherex.operators.refills import fills_in_window


def window_bounds(as_of: dt.date, window_days: int):
    """Start (inclusive) and end (exclusive) of the window ``[as_of - n, as_of)``."""
    end = lit_date(as_of)
    return F.date_sub(end, window_days), end


def coverage_intervals(
    fills: DataFrame, as_of: dt.date = AS_OF, window_days: int = FEATURE_WINDOW_DAYS
) -> DataFrame:
    """Each fill's covered days clipped to ``[as_of - n, as_of)``; empty results dropped."""
    lo, hi = window_bounds(as_of, window_days)
    start = F.greatest(F.col("fill_date"), lo)
    end = F.least(F.col("supply_end"), hi)
    # Bounds on the raw column let the filter run before the projection.
    return (
        fills.filter((F.col("fill_date") < hi) & (F.col("supply_end") > lo))
        .select("refill_id", "patient_id", start.alias("start_date"), end.alias("end_date"))
        .filter(F.col("end_date") > F.col("start_date"))
    )


def coverage_days(
    fills: DataFrame, as_of: dt.date = AS_OF, window_days: int = FEATURE_WINDOW_DAYS
) -> DataFrame:
    """One row per fill dated on or after ``as_of - n`` and per day it supplies.

    No upper date bound and no clipping: supply past ``as_of`` is listed, and
    overlapping fills each list their shared days.
    """
    recent = fills_in_window(fills, as_of, window_days, upper_bound=False)
    return recent.select(
        "refill_id",
        "patient_id",
        F.explode(F.sequence(F.col("fill_date"), F.date_sub("supply_end", 1))).alias(
            "coverage_day"
        ),
    )


def covered_spans(
    intervals: DataFrame,
    keys: list[str] | tuple[str, ...] = ("patient_id",),
    start: str = "fill_date",
    end: str = "supply_end",
) -> DataFrame:
    """Maximal runs of consecutive covered days per key.

    Intervals are half-open ``[start, end)``; touching or overlapping intervals
    merge.  Output: keys, span_start, span_end (exclusive), days.
    """
    keys = list(keys)
    starts = intervals.groupBy(*keys, F.col(start).alias("_s")).agg(F.max(end).alias("_e"))
    ordered = Window.partitionBy(*keys).orderBy("_s")
    reach = F.max("_e").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("_s") > reach), 1).otherwise(0)
    runs = starts.withColumn("_opens", opens).withColumn(
        "_run", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.groupBy(*keys, "_run")
        .agg(F.min("_s").alias("span_start"), F.max("_e").alias("span_end"))
        .select(
            *keys,
            "span_start",
            "span_end",
            F.datediff("span_end", "span_start").cast("long").alias("days"),
        )
    )


def days_covered(
    spans: DataFrame,
    as_of: dt.date,
    window_days: int,
    keys: list[str] | tuple[str, ...] = ("patient_id",),
    name: str = "days_covered",
) -> DataFrame:
    """Per key, days of ``[as_of - n, as_of)`` inside its spans (0 if none)."""
    lo, hi = window_bounds(as_of, window_days)
    return spans.groupBy(*keys).agg(
        F.sum(overlap_days("span_start", "span_end", lo, hi)).cast("long").alias(name)
    )


def days_covered_in_windows(
    spans: DataFrame,
    windows: dict[str, tuple[dt.date, int]],
    keys: list[str] | tuple[str, ...] = ("patient_id",),
) -> DataFrame:
    """Per key, days covered in each named window ``name -> (as_of, n)``, in one aggregate."""
    sums = [
        F.sum(overlap_days("span_start", "span_end", *window_bounds(as_of, n))).cast("long").alias(name)
        for name, (as_of, n) in windows.items()
    ]
    return spans.groupBy(*keys).agg(*sums)


# Days per long; its sign bit stays free.
WORD = 60


def day_bits(first: Column, end: Column, word: int) -> Column:
    """The days from ``first`` to before ``end`` that fall into a word, as bits."""

    def below(day: Column) -> Column:
        inside = F.least(F.greatest(day - word * WORD, F.lit(0)), F.lit(WORD))
        return F.call_function("shiftleft", F.lit(1).cast("long"), inside)

    return below(end) - below(first)


def covered_bits(as_of: Column, window_days: int) -> list[Column]:
    """Aggregates for the days of ``[as_of - n, as_of)`` that fills cover, as bits of a few longs.

    Bits combine before the shuffle, so no fills have to be put in order.
    """
    start = F.date_sub(as_of, window_days)
    first, end = [F.least(F.datediff(day, start), F.lit(window_days)) for day in ("fill_date", "supply_end")]
    return [F.bit_or(day_bits(first, end, word)) for word in range(-(-window_days // WORD))]


def pdc(fills: DataFrame, as_of: dt.date = AS_OF, window_days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Proportion of days covered over ``[as_of - n, as_of)``, all drugs together.

    One row per patient with any valid fill; earlier fills count for the days
    they reach into the window, later supply is clipped, so the ratio is in
    [0, 1].  Columns: patient_id, days_covered, prior_pdc.
    """
    covered = days_covered(covered_spans(fills), as_of, window_days)
    return covered.withColumn("prior_pdc", F.col("days_covered") / F.lit(float(window_days)))


def supplied_days(fills: DataFrame, as_of: dt.date, windows: dict[str, int]) -> DataFrame:
    """Per patient and window ``name -> n``, the distinct days supplied by fills dated on or after ``as_of - n``.

    Supply is not clipped.  One ordered scan serves all windows: a start day adds
    the days that no earlier start day of the same window has reached.  A
    patient without fills in a window has null there.
    """
    recent = fills_in_window(fills, as_of, max(windows.values()), upper_bound=False)
    starts = recent.groupBy("patient_id", F.col("fill_date").alias("_s")).agg(F.max("supply_end").alias("_e"))
    earlier = Window.partitionBy("patient_id").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    for name, n in windows.items():
        inside = F.col("_s") >= F.date_sub(lit_date(as_of), n)
        reach = F.max(F.when(inside, F.col("_e"))).over(earlier)
        added = F.greatest(F.datediff("_e", F.greatest("_s", reach)), F.lit(0))
        starts = starts.withColumn(name, F.when(inside, added))
    return starts.groupBy("patient_id").agg(*[F.sum(name).alias(name) for name in windows])


def pdc_unclipped(
    fills: DataFrame, as_of: dt.date = AS_OF, window_days: int = FEATURE_WINDOW_DAYS
) -> DataFrame:
    """Warehouse PDC: distinct days supplied by fills dated in the last n days.

    Supply after ``as_of`` counts and earlier fills never do, so the ratio can
    exceed 1; it is rounded to 4 places, halves away from zero.
    """
    return supplied_days(fills, as_of, {"days_covered": window_days}).select(
        "patient_id",
        "days_covered",
        F.lit(window_days).alias("window_days"),
        ratio_half_up("days_covered", window_days, 4).alias("prior_pdc"),
    )


def mpr(fills: DataFrame, as_of: dt.date = AS_OF, window_days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Medication possession ratio: supply dated in ``[as_of - n, as_of]`` over n, capped at 1."""
    return (
        fills_in_window(fills, as_of, window_days)
        .groupBy("patient_id")
        .agg(F.sum(F.col("days_supply").cast("long")).alias("total_days_supply"))
        .withColumn(
            "prior_mpr",
            F.least(F.col("total_days_supply") / F.lit(float(window_days)), F.lit(1.0)),
        )
    )


def mpr_open_ended(
    fills: DataFrame, as_of: dt.date = AS_OF, window_days: int = FEATURE_WINDOW_DAYS
) -> DataFrame:
    """Warehouse MPR: supply of fills dated from ``as_of - n`` on, rounded, then capped."""
    return (
        fills_in_window(fills, as_of, window_days, upper_bound=False)
        .groupBy("patient_id")
        .agg(F.sum(F.col("days_supply").cast("long")).alias("total_days_supply"))
        .select(
            "patient_id",
            "total_days_supply",
            F.lit(window_days).alias("window_days"),
            F.least(F.lit(1.0), ratio_half_up("total_days_supply", window_days, 4)).alias(
                "prior_mpr"
            ),
        )
    )


def label_from_days(days: str | Column, window_days: int, threshold: float):
    return F.when((F.col(days) if isinstance(days, str) else days) / F.lit(float(window_days)) < F.lit(threshold), 1).otherwise(0)


def adherence_label(
    patients: DataFrame,
    fills: DataFrame,
    as_of: dt.date = AS_OF,
    window_days: int = LABEL_WINDOW_DAYS,
    threshold: float = ADHERENCE_THRESHOLD,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Non-adherence label per patients row from clipped coverage of the last n days.

    A patient without valid fills has 0 days and label 1.  ``spans`` may pass
    precomputed ``covered_spans`` of the same fills.
    """
    spans = covered_spans(fills) if spans is None else spans
    covered = days_covered(spans, as_of, window_days, name="days_covered_90d")
    return (
        patients.select("patient_id")
        .join(covered, "patient_id", "left")
        .withColumn("days_covered_90d", F.coalesce("days_covered_90d", F.lit(0).cast("long")))
        .withColumn("pdc_90d", F.col("days_covered_90d") / F.lit(float(window_days)))
        .withColumn(
            "non_adherent_90d", label_from_days("days_covered_90d", window_days, threshold)
        )
    )


def adherence_label_unclipped(
    patients: DataFrame,
    fills: DataFrame,
    as_of: dt.date = AS_OF,
    window_days: int = LABEL_WINDOW_DAYS,
    threshold: float = ADHERENCE_THRESHOLD,
) -> DataFrame:
    """Warehouse label: distinct days supplied by fills dated in the last n days, unclipped."""
    supplied = supplied_days(fills, as_of, {"days_covered_90d": window_days})
    return (
        patients.select("patient_id")
        .join(supplied, "patient_id", "left")
        .withColumn("days_covered_90d", F.coalesce("days_covered_90d", F.lit(0).cast("long")))
        .select(
            "patient_id",
            "days_covered_90d",
            ratio_half_up("days_covered_90d", window_days, 4).alias("pdc_90d"),
            label_from_days("days_covered_90d", window_days, threshold).alias("non_adherent_90d"),
        )
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of the months from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def days_covered_by_date(
    spans: DataFrame, windows: dict[dt.date, tuple[dt.date, int]], keys: list[str] | tuple[str, ...] = ("patient_id",)
) -> DataFrame:
    """Per key and date, the days covered in the date's window ``date -> (as_of, n)``.

    A single aggregate sums each window's overlap as its own column, and the
    columns are turned into rows: keys, as_of (the date) and days_covered.
    """
    wide = days_covered_in_windows(spans, {f"_d{i}": w for i, w in enumerate(windows.values())}, keys)
    cells = F.array(
        *[F.struct(F.lit(d).alias("as_of"), F.col(f"_d{i}").alias("days_covered")) for i, d in enumerate(windows)]
    )
    return wide.select(*keys, F.explode(cells).alias("_c")).select(*keys, "_c.as_of", "_c.days_covered")


def pdc_by_month_end(
    fills: DataFrame,
    first_month: dt.date = dt.date(2022, 6, 1),
    last_month: dt.date = AS_OF,
    window_days: int = FEATURE_WINDOW_DAYS,
    keys: list[str] | tuple[str, ...] = ("patient_id",),
) -> DataFrame:
    """Rolling PDC per patient at every month end from ``first_month`` to ``last_month``.

    The spans are computed once for all dates.  One row per patient (or other
    ``keys``) with any valid fill and per month end.
    """
    windows = {d: (d, window_days) for d in month_ends(first_month, last_month)}
    covered = days_covered_by_date(covered_spans(fills, keys), windows, keys)
    return covered.withColumn("pdc", F.col("days_covered") / F.lit(float(window_days)))


def adherence_by_drug_class(
    fills: DataFrame, as_of: dt.date = AS_OF, window_days: int = FEATURE_WINDOW_DAYS
) -> DataFrame:
    """PDC per patient and normalised drug class; fills without a class are left out."""
    keys = ["patient_id", "drug_class"]
    covered = days_covered(covered_spans(by_class(fills), keys), as_of, window_days, keys)
    return covered.withColumn("pdc", F.col("days_covered") / F.lit(float(window_days)))


def by_class(fills: DataFrame) -> DataFrame:
    """Covered days of fills with a drug class, under its normalised name."""
    return fills.filter(F.col("class_key").isNotNull()).select(
        "patient_id", F.col("class_key").alias("drug_class"), "fill_date", "supply_end"
    )


def pdc_by_drug_class_month_end(fills: DataFrame) -> DataFrame:
    """Rolling PDC per patient and normalised drug class at every month end."""
    return pdc_by_month_end(by_class(fills), keys=["patient_id", "drug_class"])


def coverage_gaps(
    spans: DataFrame,
    as_of: dt.date = AS_OF,
    min_days: int = 1,
    keys: list[str] | tuple[str, ...] = ("patient_id",),
) -> DataFrame:
    """Uncovered runs between a key's covered spans, up to ``as_of``.

    One row per gap of at least ``min_days``: gap_start (the first uncovered
    day), gap_end (exclusive: the next span's start, or ``as_of`` for the
    open gap after the last span), days, and ``open`` for that last gap.
    Spans starting on or after ``as_of`` are ignored.  The per-key window
    runs over spans, which are at most one per two calendar days.
    """
    keys = list(keys)
    end = lit_date(as_of)
    live = spans.filter(F.col("span_start") < end)
    ordered = Window.partitionBy(*keys).orderBy("span_start")
    following = F.lead("span_start").over(ordered)
    gaps = live.select(
        *keys,
        F.col("span_end").alias("gap_start"),
        F.coalesce(following, end).alias("gap_end"),
        following.isNull().alias("open"),
    ).filter(F.col("gap_start") < F.col("gap_end"))
    return gaps.withColumn("days", F.datediff("gap_end", "gap_start").cast("long")).filter(
        F.col("days") >= min_days
    ).select(*keys, "gap_start", "gap_end", "days", "open")


def persistence(
    fills: DataFrame,
    as_of: dt.date = AS_OF,
    grace_days: int = 60,
    keys: list[str] | tuple[str, ...] = ("patient_id",),
) -> DataFrame:
    """Days on therapy from the first fill until the first gap longer than ``grace_days``.

    Fills dated after ``as_of`` are ignored.  A key (a patient, or a patient
    and drug class) discontinues on the first uncovered day of the first gap
    exceeding the grace period (an open gap counts once it is longer than the
    grace period by ``as_of``); otherwise it is still persistent and is
    censored at ``as_of``.  Columns: keys, first_fill_date, discontinued_on
    (null if persistent), persistence_days, discontinued (0/1).
    """
    keys = list(keys)
    end = lit_date(as_of)
    seen = fills.filter(F.col("fill_date") <= end)
    spans = covered_spans(seen, keys)
    first = spans.groupBy(*keys).agg(F.min("span_start").alias("first_fill_date"))
    lapses = (
        coverage_gaps(spans, as_of, grace_days + 1, keys)
        .groupBy(*keys)
        .agg(F.min("gap_start").alias("discontinued_on"))
    )
    stop = F.coalesce(F.col("discontinued_on"), end)
    return first.join(lapses, keys, "left").select(
        *keys,
        "first_fill_date",
        "discontinued_on",
        F.greatest(F.datediff(stop, "first_fill_date"), F.lit(0)).cast("long").alias(
            "persistence_days"
        ),
        F.col("discontinued_on").isNotNull().cast("int").alias("discontinued"),
    )


def persistence_by_drug_class(
    fills: DataFrame, as_of: dt.date = AS_OF, grace_days: int = 60
) -> DataFrame:
    """Persistence per patient and normalised drug class; fills without a class are left out."""
    return persistence(by_class(fills), as_of, grace_days, ["patient_id", "drug_class"])


def adherence_by_year(fills: DataFrame, years: tuple[int, ...] = (2022, 2023), threshold: float = ADHERENCE_THRESHOLD) -> DataFrame:
    """Share of treated patients covered on enough days, per year and normalised drug class.

    A patient is treated if fills of the class are dated on two or more days of
    the year.  Their coverage is taken from the first of these days to the end
    of the year, with what earlier fills still supply.
    """
    keys = ["patient_id", "drug_class"]
    classed = by_class(fills)
    year = F.year("fill_date")
    treated = (
        classed.filter(year.isin(*years))
        .groupBy(*keys, year.alias("year"))
        .agg(F.min("fill_date").alias("_first"), F.max("fill_date").alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
        .withColumn("_end", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    )
    days = F.sum(F.coalesce(overlap_days("span_start", "span_end", F.col("_first"), F.col("_end")), F.lit(0)))
    share = (
        treated.join(covered_spans(classed, keys), keys)
        .groupBy(*keys, "year", "_first", "_end")
        .agg((days / F.datediff("_end", "_first")).alias("pdc"))
    )
    adherent = F.count(F.when(F.col("pdc") >= threshold, 1))
    return share.groupBy("year", "drug_class").agg(
        F.count("*").alias("n_treated"),
        adherent.alias("n_adherent"),
        (adherent / F.count("*")).alias("adherence_rate"),
        F.avg("pdc").alias("mean_pdc"),
    )
