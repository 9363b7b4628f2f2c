"""Declared schemas of the dispensing tables and Parquet readers.

Reading under a declared schema means a file with a drifted column type fails
at the scan instead of silently changing a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("chronic_flag", T.IntegerType()),
        T.StructField("gender_proxy", T.IntegerType()),
    ]
)

PRESCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("rx_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("drug_class", T.StringType()),
        T.StructField("rx_start_date", T.DateType()),
        T.StructField("days_supply", T.IntegerType()),
    ]
)

REFILLS_SCHEMA = T.StructType(
    [
        T.StructField("refill_id", T.StringType()),
        T.StructField("rx_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("drug_class", T.StringType()),
        T.StructField("fill_date", T.DateType()),
        T.StructField("days_supply", T.IntegerType()),
        T.StructField("refill_number", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The feed carries every claim field as text, exactly as it landed.
FEED_TEXT_FIELDS = [
    "refill_id",
    "rx_id",
    "patient_id",
    "drug_class",
    "fill_date",
    "days_supply",
    "refill_number",
]
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEED_TEXT_FIELDS]
)

SCHEMAS = {
    "patients": PATIENTS_SCHEMA,
    "prescriptions": PRESCRIPTIONS_SCHEMA,
    "refills": REFILLS_SCHEMA,
    "refill_feed": FEED_SCHEMA,
}


# Timestamps in CSV keep microseconds and the UTC offset.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Null is written as \N so that it stays distinct from the empty string.  Text that
# consists of backslashes and an N carries one more backslash in the file.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": CSV_TIMESTAMP,
    "nullValue": CSV_NULL,
    # Quotes inside quoted values are doubled; backslashes mean nothing.
    "escape": '"',
}


def csv_text(df: DataFrame, escape: bool) -> DataFrame:
    """Text columns as they stand in a CSV file, or back as they were."""

    def changed(name: str):
        if escape:
            return F.when(F.col(name).rlike(r"^\\+N$"), F.concat(F.lit("\\"), name)).otherwise(F.col(name))
        return F.when(F.col(name).rlike(r"^\\{2,}N$"), F.expr(f"substring(`{name}`, 2)")).otherwise(F.col(name))

    return df.withColumns({f.name: changed(f.name) for f in df.schema if isinstance(f.dataType, T.StringType)})


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of ``data_dir`` (``<name>.parquet`` or ``<name>.csv``) under its declared schema."""
    if fmt == "csv":
        return read_csv(spark, table_path(data_dir, name, "csv"), SCHEMAS.get(name))
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """Read a headered CSV file or folder under a declared schema (no inference).

    A malformed value fails the read and is named in the error, instead of
    becoming a null.  Columns may come from partition folders, such as one per
    feed file.  Quoted values may hold line breaks, so a file is read by
    one task: deliver large extracts as many files.
    """
    if schema is None:
        raise ValueError("a declared schema is required to read CSV")
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", multiLine=True)
    return csv_text(reader.schema(schema).csv(path).select(*schema.names), escape=False)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
