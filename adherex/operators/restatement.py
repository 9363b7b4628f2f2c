"""How adherence reported for a month changes as late and corrected claims arrive.

A month end is judged several times: from the claims loaded some days later, and
from all claims.  Covered days are kept as bits of a few longs per patient and
month end, one set for each wait.  Bits of any number of claims combine before
the shuffle, so a patient with a large share of all claims needs no ordered scan,
and the claims are read once for all month ends and waits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adherex import ADHERENCE_THRESHOLD, LABEL_WINDOW_DAYS
from adherex.operators.coverage import WORD, day_bits
from adherex.operators.refills import COVERAGE_COLUMNS, only_valid

WAITS = (0, 30, 60, 90, 180)


def version_validity(refills: DataFrame, columns: tuple[str, ...] = COVERAGE_COLUMNS) -> DataFrame:
    """Claim versions with the days at whose end they stand: ``known_from`` up to, not including, ``known_until``.

    Days are UTC.  Of a claim's loads on one day the last counts; the version
    that still stands has no ``known_until``.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    versions = refills.groupBy("refill_id", day.alias("known_from")).agg(
        F.max_by(F.struct(*columns), "loaded_at").alias("_claim")
    )
    following = F.lead("known_from").over(Window.partitionBy("refill_id").orderBy("known_from"))
    return versions.select("refill_id", "known_from", following.alias("known_until"), "_claim.*")


def adherence_restatement(
    patients: DataFrame,
    refills: DataFrame,
    dates: list[dt.date],
    waits: tuple[int, ...] = WAITS,
    window_days: int = LABEL_WINDOW_DAYS,
    threshold: float = ADHERENCE_THRESHOLD,
) -> DataFrame:
    """Adherent patients at each date as known some days later, and by all claims.

    A patient is adherent if at least ``threshold`` of the ``window_days`` days
    before the date are covered.  One row per date and wait: n_patients (all
    rows of ``patients``), n_adherent and adherence_rate as known after the
    wait, n_adherent_final by all claims, and n_changed, the patients for whom
    the two differ.  Claims of unknown patients are ignored.
    """
    fills = only_valid(version_validity(refills))
    reached = F.filter(
        F.array(*[F.lit(d) for d in dates]),
        lambda d: (F.col("fill_date") < d) & (F.col("supply_end") > F.date_sub(d, window_days)),
    )
    fills = fills.withColumn("as_of", F.explode(reached))
    start = F.date_sub("as_of", window_days)
    # Supplies reach past the window's end, where bits end too.
    first, end = F.datediff("fill_date", start), F.least(F.datediff("supply_end", start), F.lit(window_days))
    words = range(-(-window_days // WORD))

    def stands(wait: int) -> Column:
        seen = F.date_add("as_of", wait)
        return (F.col("known_from") <= seen) & (F.col("known_until").isNull() | (F.col("known_until") > seen))

    known = {f"_w{wait}": stands(wait) for wait in waits} | {"_final": F.col("known_until").isNull()}
    covered = fills.groupBy("patient_id", "as_of").agg(
        *[F.bit_or(F.when(c, day_bits(first, end, w))).alias(f"{name}_{w}") for name, c in known.items() for w in words]
    )

    def adherent(name: str) -> Column:
        days = sum((F.coalesce(F.bit_count(f"{name}_{w}"), F.lit(0)) for w in words), F.lit(0))
        return days / F.lit(float(window_days)) >= threshold

    judged = covered.select("patient_id", "as_of", *[adherent(name).alias(name) for name in known])
    counts = [F.count_if("_final").alias("_final")]
    for wait in waits:
        counts.append(F.count_if(f"_w{wait}").alias(f"_w{wait}"))
        counts.append(F.count_if(F.col(f"_w{wait}") != F.col("_final")).alias(f"_changed{wait}"))
    per_date = patients.select("patient_id").join(judged, "patient_id").groupBy("as_of").agg(*counts)

    one = patients.groupBy().agg(F.count("*").alias("n_patients"))
    all_dates = one.select("n_patients", F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of"))
    none = F.lit(0).cast("long")
    cells = F.array(
        *[
            F.struct(
                F.lit(wait).alias("wait_days"),
                F.coalesce(f"_w{wait}", none).alias("n_adherent"),
                F.coalesce(f"_changed{wait}", none).alias("n_changed"),
            )
            for wait in waits
        ]
    )
    return (
        all_dates.join(per_date, "as_of", "left")
        .select("as_of", "n_patients", F.coalesce("_final", none).alias("n_adherent_final"), F.explode(cells).alias("_c"))
        .select(
            "as_of",
            "_c.wait_days",
            "n_patients",
            "_c.n_adherent",
            F.try_divide("_c.n_adherent", "n_patients").alias("adherence_rate"),
            "n_adherent_final",
            "_c.n_changed",
        )
    )
