"""How far the distribution of a feature has moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.operators.ordered import running_totals

BINS = 10
PLACES = 6
# Shares of a bin below this count as this, so that empty bins keep the index finite.
LEAST_SHARE = 0.0001
# Groups of neighbouring values that are scanned apart.
BUCKETS = 200


def value_counts(baseline: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and distinct rounded value, how many rows of each set have it."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), PLACES).alias("value")) for f in features])
    both = baseline.select(cells.alias("_c"), F.lit(1).alias("_old")).unionByName(current.select(cells.alias("_c"), F.lit(0).alias("_old")))
    return (
        both.select(F.explode("_c").alias("_c"), "_old")
        .groupBy("_c.feature", "_c.value")
        .agg(F.sum("_old").alias("b"), F.sum(1 - F.col("_old")).alias("c"))
    )


def values_at_shares(counts: DataFrame, bins: int = BINS, buckets: int = BUCKETS) -> DataFrame:
    """Per feature, the distinct values ``edges`` at ranks ``ceil(k n / bins)`` of its ``b`` rows, k from 1.

    The ranks are exact.  Approximate quantiles only cut the values into
    buckets of about equal size, which are counted side by side.
    """
    held = counts.filter(F.col("b") > 0)
    marks = [i / buckets for i in range(1, buckets)]
    cuts = held.groupBy("feature").agg(F.percentile_approx("value", marks).alias("_cuts"), F.sum("b").alias("_n"))
    # One row per feature: a bounded broadcast.
    placed = held.join(F.broadcast(cuts), "feature").withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda cut: cut < F.col("value")))
    )
    ranked = running_totals(placed.drop("_cuts"), ["feature"], ["value"], ["b"])
    # Rank ceil(k n / bins) lies in (before, b_cum] for some k from 1 to bins - 1.
    step = lambda upto: F.floor(upto * bins / F.col("_n"))
    reached = F.least(step(F.col("b_cum")), F.lit(bins - 1)) > F.least(step(F.col("b_cum") - F.col("b")), F.lit(bins - 1))
    return ranked.filter(reached).groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("edges"))


def population_stability(baseline: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: rows and mean in both sets, and the population stability index.

    Values are rounded to six places.  Bins end at the baseline's deciles,
    equal deciles once; the index is the sum over bins of ``(c - b) ln(c / b)``
    for the bin's shares ``b`` and ``c`` of the two sets.  Null when a set is empty.
    """
    counts = value_counts(baseline, current, features)
    edges = values_at_shares(counts)
    total = counts.groupBy("feature").agg(
        F.sum("b").alias("n_baseline"),
        F.sum("c").alias("n_current"),
        F.try_divide(F.sum(F.col("value") * F.col("b")), F.sum("b")).alias("mean_baseline"),
        F.try_divide(F.sum(F.col("value") * F.col("c")), F.sum("c")).alias("mean_current"),
    )
    bins = (
        counts.join(F.broadcast(edges), "feature")
        .groupBy("feature", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("_bin"))
        .agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
        .join(F.broadcast(total), "feature")
    )
    b = F.greatest(F.try_divide("b", "n_baseline"), F.lit(LEAST_SHARE))
    c = F.greatest(F.try_divide("c", "n_current"), F.lit(LEAST_SHARE))
    psi = bins.groupBy("feature").agg(F.sum((c - b) * F.log(c / b)).alias("psi"))
    known = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    return total.join(psi, "feature", "left").withColumn("psi", F.when(known, F.greatest("psi", F.lit(0.0))))
