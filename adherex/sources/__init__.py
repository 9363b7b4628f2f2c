"""Table schemas, readers and writers."""

from adherex.sources.tables import (
    FEED_SCHEMA,
    PATIENTS_SCHEMA,
    PRESCRIPTIONS_SCHEMA,
    REFILLS_SCHEMA,
    read_csv,
    read_table,
    read_tables,
)

__all__ = [
    "FEED_SCHEMA",
    "PATIENTS_SCHEMA",
    "PRESCRIPTIONS_SCHEMA",
    "REFILLS_SCHEMA",
    "read_csv",
    "read_table",
    "read_tables",
]
