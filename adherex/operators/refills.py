"""Claim versions, valid fills and per-prescription refill sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adherex import AS_OF, FEATURE_WINDOW_DAYS
from adherex.functions import drug_class_key, lit_date

REFILL_COLUMNS = [
    "refill_id",
    "rx_id",
    "patient_id",
    "drug_class",
    "fill_date",
    "days_supply",
    "refill_number",
    "loaded_at",
]


def current_versions(refills: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``refill_id``: the version with the latest ``loaded_at``.

    Rows equal in ``refill_id`` and ``loaded_at`` are copies, so any of them
    may stand for the claim.  The reduction is an aggregate with a map-side
    partial step, so repeated loads are combined before the shuffle.
    ``columns`` limits the carried columns (``loaded_at`` is always kept).

    Rows are put in order by a hash of the id first: ids often begin alike,
    which makes them slow to compare.
    """
    keep = [c for c in (columns or refills.columns) if c not in ("refill_id", "loaded_at")]
    latest = F.max_by(F.struct(*keep, "loaded_at"), F.col("loaded_at"))
    return (
        refills.groupBy(F.hash("refill_id").alias("_hash"), "refill_id")
        .agg(latest.alias("_latest"))
        .select("refill_id", *[F.col(f"_latest.{c}").alias(c) for c in keep + ["loaded_at"]])
    )


FILL_COLUMNS = ("rx_id", "patient_id", "drug_class", "fill_date", "days_supply")
# Keyed supplies can be any whole number; later supply ends would leave the calendar.
LAST_DAY = dt.date(9999, 12, 31)
COVERAGE_COLUMNS = ("patient_id", "fill_date", "days_supply")


def valid_fills(
    refills: DataFrame, with_class: bool = True, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Current claims that count as fills, with their exclusive supply end.

    A valid fill has a patient, a fill date and a positive supply.  Columns:
    refill_id, the carried claim columns (by default rx_id, patient_id,
    drug_class with its normalised ``class_key``, fill_date, days_supply) and
    supply_end (the first day no longer covered).  ``columns`` narrows the
    carried columns, for example to ``COVERAGE_COLUMNS``, so the scan reads
    only what the caller needs; ``with_class=False`` drops the drug class.
    """
    cols = [c for c in (columns or FILL_COLUMNS) if with_class or c != "drug_class"]
    current = current_versions(refills, cols)
    return only_valid(current).drop("loaded_at")


def only_valid(claims: DataFrame) -> DataFrame:
    """Claims that count as fills, with ``supply_end`` and, if they have a drug class, ``class_key``."""
    fills = claims.filter(
        F.col("patient_id").isNotNull()
        & F.col("fill_date").isNotNull()
        & (F.col("days_supply") > 0)
    )
    days = F.least("days_supply", F.datediff(lit_date(LAST_DAY), "fill_date"))
    fills = fills.withColumn("supply_end", F.date_add("fill_date", days))
    if "drug_class" in fills.columns:
        fills = fills.withColumn("class_key", drug_class_key("drug_class"))
    return fills


def fills_in_window(
    fills: DataFrame,
    as_of: dt.date = AS_OF,
    window_days: int = FEATURE_WINDOW_DAYS,
    upper_bound: bool = True,
) -> DataFrame:
    """Fills dated ``as_of - window_days`` to ``as_of``, both ends included.

    With ``upper_bound=False`` fills after ``as_of`` are kept too.
    """
    lo = F.date_sub(lit_date(as_of), window_days)
    cond = F.col("fill_date") >= lo
    if upper_bound:
        cond = cond & (F.col("fill_date") <= lit_date(as_of))
    return fills.filter(cond)


def _lateness(previous_end: Column) -> tuple[Column, Column]:
    """Days a fill came after the previous fill's supply end, and before it; 0 on a first fill."""
    late = F.datediff("fill_date", previous_end)
    return tuple(F.coalesce(F.greatest(F.lit(0), days), F.lit(0)) for days in (late, -late))


def refill_sequence(fills: DataFrame) -> DataFrame:
    """Number each prescription's fills and measure lateness against supply.

    Within an ``rx_id``, fills are ordered by ``(fill_date, refill_id)``.
    ``fill_number`` counts from 0; ``refill_gap_days`` is how many days after
    the previous fill's supply end a fill came, ``overlap_days`` how many days
    before it; both are 0 on the first fill.  ``opens_rx`` marks a patient's
    first fill on a prescription.

    A prescription has at most a few hundred fills, so one window holds it.
    """
    order = Window.partitionBy("_hash", "rx_id").orderBy("fill_date", "refill_id")
    theirs = Window.partitionBy("_hash", "rx_id", "patient_id").orderBy("fill_date", "refill_id")
    gap, overlap = _lateness(F.col("_prev_end"))
    return (
        fills.withColumn("_hash", F.hash("rx_id"))
        .withColumn("_prev_end", F.lag("supply_end").over(order))
        .withColumn("fill_number", (F.row_number().over(order) - 1).cast("int"))
        .withColumn("refill_gap_days", gap)
        .withColumn("overlap_days", overlap)
        .withColumn("opens_rx", F.col("rx_id").isNotNull() & (F.row_number().over(theirs) == 1))
        .drop("_prev_end", "_hash")
    )


def rx_fill_summary(fills: DataFrame) -> DataFrame:
    """Per prescription: first and last fill, fill count, total supply, supply end."""
    return fills.groupBy("rx_id").agg(
        F.min("fill_date").alias("first_fill_date"),
        F.max("fill_date").alias("last_fill_date"),
        F.count(F.lit(1)).alias("num_fills"),
        F.sum(F.col("days_supply").cast("long")).alias("total_days_supply"),
        F.max("supply_end").alias("supply_end"),
    )


def duplicates_audit(refills: DataFrame) -> DataFrame:
    """Claim ids loaded more than once, telling repeats from corrections.

    ``changed`` is true when two rows of the id differ in a column other than
    ``loaded_at`` (null equal to null): the id has more than one distinct
    content once ``loaded_at`` is set aside.
    """
    content = [c for c in refills.columns if c not in ("refill_id", "loaded_at")]
    # One row per distinct (id, content, load time); the map-side combine
    # collapses word-for-word repeats before the shuffle.
    per_version = refills.groupBy("refill_id", *content, "loaded_at").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        per_version.groupBy("refill_id")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count_distinct("loaded_at").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min(F.struct(*content)).alias("_lo"),
            F.max(F.struct(*content)).alias("_hi"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            "refill_id",
            "n_rows",
            "n_versions",
            "first_loaded_at",
            "last_loaded_at",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"),
        )
    )


def orphan_refills(refills: DataFrame, prescriptions: DataFrame, patients: DataFrame) -> DataFrame:
    """Current claims whose patient or prescription is missing or unknown.

    Reasons, first failing check wins: ``no_patient``, ``unknown_patient``,
    ``unknown_rx``, ``patient_mismatch`` (the prescription belongs to someone
    else).  Ids match exactly.  The claim-side joins are skewed on the
    facility account; adaptive execution splits that partition.
    """
    current = current_versions(refills, ["rx_id", "patient_id"])
    known_patients = patients.select("patient_id").withColumn("_known", F.lit(True))
    rx_owner = prescriptions.select("rx_id", F.col("patient_id").alias("_rx_patient")).withColumn(
        "_rx_known", F.lit(True)
    )
    # Claims without a patient need no lookup and would all meet in one task.
    nobody = current.filter(F.col("patient_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    somebody = current.filter(F.col("patient_id").isNotNull()).join(known_patients, "patient_id", "left")
    joined = somebody.unionByName(nobody).join(rx_owner, "rx_id", "left")
    reason = (
        F.when(F.col("patient_id").isNull(), "no_patient")
        .when(F.col("_known").isNull(), "unknown_patient")
        .when(F.col("_rx_known").isNull(), "unknown_rx")
        .when(~F.col("_rx_patient").eqNullSafe(F.col("patient_id")), "patient_mismatch")
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("refill_id", "rx_id", "patient_id", "reason")
    )


def _known_versions(refills: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Valid claim versions with the dates at which they stand: ``_since`` up to, not including, ``_until``.

    A version counts from the first date after its load to the next version's, so the
    table is read once however many dates there are.  Only the last of a claim's loads
    between two dates passes the first shuffle, however often it was loaded.
    """
    days = F.array(*[F.lit(d) for d in sorted(dates)])
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    since = F.array_min(F.filter(days, lambda d: d >= loaded))
    content = [c for c in FILL_COLUMNS if c in refills.columns]
    versions = (
        refills.withColumn("_since", since)
        .filter(F.col("_since").isNotNull())
        .groupBy("refill_id", "_since")
        .agg(F.max_by(F.struct(*content), "loaded_at").alias("_claim"))
    )
    until = F.lead("_since").over(Window.partitionBy("refill_id").orderBy("_since"))
    return only_valid(versions.select("refill_id", "_since", until.alias("_until"), "_claim.*"))


def _stands(date: Column) -> Column:
    """Whether a version of ``_known_versions`` is a known fill at a date."""
    ended = F.col("_until").isNotNull() & (date >= F.col("_until"))
    return (date >= F.col("_since")) & ~ended & (date >= F.col("fill_date"))


def fills_known_at(refills: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Valid fills as they were known at the end of each of some dates: one row per date and fill.

    At a date, a claim stands as its latest version loaded by that day (UTC), so later
    loads never change earlier dates; fills dated after the date are left out.  Columns:
    as_of, the claim's columns, supply_end and class_key.
    """
    known = F.filter(F.array(*[F.lit(d) for d in sorted(dates)]), _stands)
    return _known_versions(refills, dates).select(F.explode(known).alias("as_of"), "*").drop("_since", "_until")


# Rows per task, over all dates, when sequences are taken apart by date.
ROWS_AT_ONCE = 4_000_000


def sequences_known_at(refills: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``fills_known_at`` with ``refill_gap_days`` and ``overlap_days`` among the fills known at the same date.

    ``opens_rx`` marks a patient's first known fill on a prescription.

    The versions of a prescription are put in order once for all dates, while a
    fill is still one row; each date then looks back to the last fill it knows.
    """
    dates = sorted(dates)
    # Shuffled data says little about the rows it grows to, so tasks are dealt by their number.
    tasks = max(refills.sparkSession.sparkContext.defaultParallelism, refills.count() * len(dates) // ROWS_AT_ONCE)
    position = ["fill_date", "refill_id", "_since"]
    earlier = Window.partitionBy("rx_id").orderBy(*position).rowsBetween(Window.unboundedPreceding, -1)
    theirs = Window.partitionBy("rx_id", "patient_id").orderBy(*position).rowsBetween(Window.unboundedPreceding, -1)
    at = {f"_{i}": F.lit(d) for i, d in enumerate(dates)}
    versions = _known_versions(refills, dates).repartition(tasks, "rx_id")
    versions = versions.select(
        "*",
        *[F.last(F.when(_stands(d), F.col("supply_end")), ignorenulls=True).over(earlier).alias(f"_end{i}") for i, d in at.items()],
        *[F.max(_stands(d)).over(theirs).alias(f"_seen{i}") for i, d in at.items()],
    )
    cells = [
        F.when(
            _stands(d),
            F.struct(d.alias("as_of"), F.col(f"_end{i}").alias("end"), (~F.coalesce(f"_seen{i}", F.lit(False))).alias("opens_rx")),
        )
        for i, d in at.items()
    ]
    fills = versions.withColumn("_at", F.explode(F.array_compact(F.array(*cells))))
    columns = [c for c in versions.columns if not c.startswith("_")]
    gap, overlap = _lateness(F.col("_at.end"))
    return fills.select("_at.as_of", *columns, gap.alias("refill_gap_days"), overlap.alias("overlap_days"), "_at.opens_rx")


def unfilled_prescriptions(
    prescriptions: DataFrame, fills: DataFrame, as_of: dt.date = AS_OF, grace_days: int = 30
) -> DataFrame:
    """Prescriptions without a fill within ``grace_days`` of being written.

    Judged are those written at least ``grace_days`` before ``as_of``.  Fills
    count from the day of writing to ``as_of``, whoever received them; a fill
    on the last day of grace is in time.  Fills are reduced to one row per
    prescription and day before they meet the prescriptions.
    """
    end = lit_date(as_of)
    written = prescriptions.filter(F.col("rx_start_date") <= F.date_sub(end, grace_days)).select(
        "rx_id", "patient_id", "drug_class", "rx_start_date"
    )
    days = fills.filter(F.col("fill_date") <= end).select("rx_id", F.col("fill_date").alias("_filled")).distinct()
    first = (
        written.join(days, "rx_id")
        .filter(F.col("_filled") >= F.col("rx_start_date"))
        .groupBy("rx_id")
        .agg(F.min("_filled").alias("first_fill_date"))
    )
    late = F.datediff("first_fill_date", "rx_start_date")
    return (
        written.join(first, "rx_id", "left")
        .withColumn("days_to_first_fill", late)
        .filter(F.col("days_to_first_fill").isNull() | (F.col("days_to_first_fill") > grace_days))
    )
