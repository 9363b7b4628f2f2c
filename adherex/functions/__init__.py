"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from adherex.functions.columns import (
    blank_to_null,
    days_between,
    drug_class_key,
    lit_date,
    overlap_days,
    parse_bounded_int,
    parse_iso_date,
    ratio_half_up,
    trimmed,
)

__all__ = [
    "blank_to_null",
    "days_between",
    "drug_class_key",
    "lit_date",
    "overlap_days",
    "parse_bounded_int",
    "parse_iso_date",
    "ratio_half_up",
    "trimmed",
]
