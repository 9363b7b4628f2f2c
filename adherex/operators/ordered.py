"""Ordered scans that never need a whole group in one task.

A running sum over a large ordered group (all of one model's scores, all
patients of one class) would put the group in a single task if taken with one
window.  Instead the caller assigns each row a ``_bucket`` whose order agrees
with the scan order; rows are scanned within their bucket, and each bucket is
offset by the totals of the buckets before it (a small table of one row per
bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: list[str], order, values: list[str]) -> DataFrame:
    """Inclusive running sums of ``values`` and a 1-based position, per ``keys``.

    ``df`` carries a ``_bucket`` column whose order agrees with ``order``;
    rows are scanned within a bucket and offset by earlier buckets' totals.
    """
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    scanned = df.select(
        "*",
        *[F.sum(v).over(running).alias(f"_run_{v}") for v in values],
        F.row_number().over(local).alias("_run_n"),
    )
    totals = df.groupBy(*keys, "_bucket").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in values], F.count(F.lit(1)).alias("_tot_n")
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        F.coalesce(F.sum("_tot_n").over(before), F.lit(0)).alias("_off_n"),
    )
    out = scanned.join(offsets, [*keys, "_bucket"])
    for v in values:
        out = out.withColumn(f"{v}_cum", F.col(f"_off_{v}") + F.col(f"_run_{v}"))
    out = out.withColumn("position", F.col("_off_n") + F.col("_run_n"))
    return out.drop(*[c for c in out.columns if c.startswith(("_run_", "_off_"))])
