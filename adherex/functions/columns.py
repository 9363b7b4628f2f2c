"""Scalar column expressions.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode included (the feed and the hand-keyed
# drug classes carry no-break spaces as well as ASCII blanks).
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Text forms accepted by the feed validation rules.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DIGITS = r"^[0-9]+$"

INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str | Column) -> Column:
    """A date literal from a ``date``, an ISO string or a column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def trimmed(c: Column | str) -> Column:
    """Text without leading or trailing white space; null stays null."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with the empty string turned into null."""
    t = trimmed(c)
    return F.when(t != "", t)


def drug_class_key(c: Column | str = "drug_class") -> Column:
    """Comparable drug class: trimmed and lower-cased; blank or null gives null."""
    return F.lower(blank_to_null(c))


def parse_iso_date(c: Column | str) -> Column:
    """Date from trimmed ``YYYY-MM-DD`` text naming a real calendar day, else null."""
    t = trimmed(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_bounded_int(c: Column | str, minimum: int) -> Column:
    """Int from trimmed ASCII digits with value in ``[minimum, 2**31 - 1]``, else null.

    Signs, decimals, exponents and words are rejected rather than coerced.
    """
    t = trimmed(c)
    significant = F.regexp_replace(t, r"^0+(?=[0-9])", "")
    value = F.when(t.rlike(DIGITS) & (F.length(significant) <= 10), significant.cast("long"))
    return F.when(value.between(minimum, INT_MAX), value.cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(_col(later), _col(earlier))


def overlap_days(start: Column | str, end: Column | str, lo: Column, hi: Column) -> Column:
    """Days shared by ``[start, end)`` and ``[lo, hi)``, never negative."""
    return F.greatest(
        F.lit(0), F.datediff(F.least(_col(end), hi), F.greatest(_col(start), lo))
    )


def ratio_half_up(numerator: Column | str, denominator: Column | str | int, places: int) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away from zero.

    Rounds in integer arithmetic, so ratios of whole numbers round exactly
    (``x.xxxx5`` never drifts to the even or the lower neighbour through binary
    floating point).  Both arguments must be non-negative whole numbers.
    """
    num = _col(numerator).cast("long")
    den = (F.lit(denominator) if isinstance(denominator, int) else _col(denominator)).cast("long")
    scale = 10**places
    scaled = F.floor((num * (2 * scale) + den) / (den * 2))
    return F.when(den > 0, scaled / F.lit(float(scale)))
