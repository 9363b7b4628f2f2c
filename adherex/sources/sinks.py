"""Writers for the library's output tables.

Each writer replaces the table at ``path`` (Spark's overwrite save mode) and
returns the table read back, so a job's result is what was durably written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adherex.sources.tables import CSV_OPTIONS, csv_text, read_csv


# A CSV file is read by one task, so a large table is written as many files.
ROWS_PER_CSV_FILE = 1_000_000


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Headered CSV folder without an index column; read back under ``df``'s schema.

    Doubles are written in their shortest round-trip form, so they read back
    exactly; leading and trailing blanks in text are kept.
    """
    writer = csv_text(df, escape=True).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """One JSON record per row, replacing earlier output; read back under ``df``'s schema."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path).select(*df.columns)
