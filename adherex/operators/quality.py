"""Data-quality audits, row counts and label summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def patient_quality_audit(patients: DataFrame) -> DataFrame:
    """One row per (patient_id, issue) for missing or out-of-domain attributes."""
    checks = [
        ("age_missing", F.col("age").isNull()),
        ("age_out_of_range", (F.col("age") < 0) | (F.col("age") > 120)),
        ("chronic_flag_missing", F.col("chronic_flag").isNull()),
        ("chronic_flag_invalid", ~F.col("chronic_flag").isin(0, 1)),
        ("gender_proxy_missing", F.col("gender_proxy").isNull()),
        ("gender_proxy_invalid", ~F.col("gender_proxy").isin(0, 1)),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        patients.select("patient_id", F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def dataset_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count per table, repeated and null-bearing rows included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in tables.items()
    ]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


def impute_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls (and NaN) in the numeric ``columns`` (default: all numeric) become 0."""
    if columns is None:
        columns = [
            f.name
            for f in df.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")
        ]
    return df.na.fill(0, subset=columns)


def missing_value_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing (null or NaN) count per column, in the given order, plus a total row."""
    types = dict(df.dtypes)

    def missing(c: str):
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count(F.when(cond, 1)).alias(c)

    wide = df.agg(*[missing(c) for c in columns])
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in columns],
        F.struct(
            F.lit("total").alias("column_name"),
            sum((F.col(c) for c in columns), F.lit(0).cast("long")).alias("n_missing"),
        ),
    )
    return wide.select(F.explode(cells).alias("_c")).select("_c.column_name", "_c.n_missing")


def log_rows(title: str, df: DataFrame) -> None:
    """Write a summary table, which must be small, to the job log."""
    rows = df.collect()
    log.info("%s: %s", title, ", ".join(str(r.asDict()) for r in rows))


def class_distribution(labels: DataFrame, label: str = "non_adherent_90d") -> DataFrame:
    """Rows per label value, largest first, ties by label."""
    return (
        labels.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n_patients"))
        .orderBy(F.desc("n_patients"), F.asc(label))
    )


def adherence_rate(labels: DataFrame, label: str = "non_adherent_90d") -> DataFrame:
    """Patient count, non-adherent count and 1 - non-adherent share."""
    return labels.agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count(F.when(F.col(label) == 1, 1)).alias("n_non_adherent"),
    ).withColumn(
        "adherence_rate",
        F.lit(1.0) - F.try_divide(F.col("n_non_adherent"), F.col("n_patients").cast("double")),
    )
