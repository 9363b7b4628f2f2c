"""Model data preparation: exact stratified split, class weights, scaling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adherex import SEED, TEST_FRACTION
from adherex.operators.ordered import running_totals

SPLIT_BUCKET_BITS = 12


def test_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ``ceil(f n)`` shared by largest remainder.

    Each class first gets ``floor(t n_c / n)``; the leftover rows go to the
    largest remainders ``t n_c mod n``, equal remainders to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(round(test_fraction * n, 9))
    base = {c: (t * k) // n for c, k in class_counts.items()}
    left = t - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def split_hash(key: str, seed: int = SEED):
    """A 60-bit rank key from ``md5("<seed>:<key>")``; depends only on seed and key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def stratified_split(
    df: DataFrame,
    label: str,
    key: str = "patient_id",
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test counts.

    Within each class, rows are ranked by a seeded hash of ``key`` (ties by
    key) and the lowest ranks up to the class's quota are the test rows.  The
    rank is an ordered scan over hash-prefix buckets, so no class is ever
    gathered into one task; membership does not depend on partitioning or
    row order.  Only the per-class counts (one row per label value) reach
    the driver.
    """
    spark: SparkSession = df.sparkSession
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = test_quotas(counts, test_fraction)
    quota_rows = [(c, q) for c, q in quotas.items()]
    quota_df = spark.createDataFrame(quota_rows, f"{label} {dict(df.dtypes)[label]}, _quota long")
    hashed = df.withColumn("_h", split_hash(key, seed)).withColumn(
        "_bucket", F.shiftright("_h", 60 - SPLIT_BUCKET_BITS)
    ).withColumn("_one", F.lit(1))
    ranked = running_totals(hashed, [label], [F.col("_h"), F.col(key)], ["_one"])
    # The quota table has one row per label value, so broadcasting it is bounded.
    return (
        ranked.join(F.broadcast(quota_df), label, "left")
        .withColumn("split", F.when(F.col("position") <= F.col("_quota"), "test").otherwise("train"))
        .select(*df.columns, "split")
    )


def balanced_class_weights(train: DataFrame, label: str) -> DataFrame:
    """Per class: training rows and weight ``N / (k n_c)``."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_train"))
    # The per-class table has one row per label value, so one window over it is small.
    everything = Window.partitionBy()
    return per_class.select(
        label,
        "n_train",
        (
            F.sum("n_train").over(everything)
            / (F.count(F.lit(1)).over(everything) * F.col("n_train"))
        ).alias("weight"),
    )


def training_class_weights(df: DataFrame, label: str, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """The balanced class weights of the rows that ``stratified_split`` would train on.

    The split's class sizes follow from the class counts, so no row is ranked.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = test_quotas(counts, test_fraction)
    train = {c: n - quotas[c] for c, n in counts.items() if n > quotas[c]}
    rows = [(c, n, sum(train.values()) / (len(train) * n)) for c, n in train.items()]
    return df.sparkSession.createDataFrame(rows, f"{label} {dict(df.dtypes)[label]}, n_train long, weight double")


def with_class_weights(train: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Training rows with their balanced class weight attached."""
    weights = balanced_class_weights(train, label).select(label, F.col("weight").alias(weight))
    # One row per label value: a bounded broadcast.
    return train.join(F.broadcast(weights), label)


def scaling_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: position, mean and population standard deviation (one pass)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.col(f"{f}__mean").alias("mean"),
                F.col(f"{f}__std").alias("std"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.explode(cells).alias("_s")).select("_s.*")


def scaling_sql(stats: list[tuple[str, float, float]], prefix: str = "z_") -> str:
    """A SQL projection applying fitted z-scores; a constant feature maps to 0."""
    exprs = []
    for name, mean, std in stats:
        if std is None or std == 0 or math.isnan(std):
            exprs.append(f"CAST(0.0 AS DOUBLE) AS {prefix}{name}")
        else:
            exprs.append(f"(CAST({name} AS DOUBLE) - ({mean!r})) / ({std!r}) AS {prefix}{name}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"
