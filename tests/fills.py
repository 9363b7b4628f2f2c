"""Builders for small hand-made refills tables."""

from __future__ import annotations

import datetime as dt
import itertools

from adherex.sources.tables import PATIENTS_SCHEMA, REFILLS_SCHEMA

_ids = itertools.count()


def refill_rows(patient: str, fills: list[tuple[str, int]], year: int = 2023, rx: str | None = None,
                drug_class: str = "statin", loaded: dt.datetime | None = None):
    """Rows for ``month-day:supply`` fills of one patient on one prescription."""
    rows = []
    for md, supply in fills:
        month, day = (int(x) for x in md.split("-"))
        rows.append(
            (
                f"RF{next(_ids):013d}",
                rx or f"RX-{patient}",
                patient,
                drug_class,
                dt.date(year, month, day),
                supply,
                None,
                loaded or dt.datetime(2024, 1, 1),
            )
        )
    return rows


def refills_df(spark, rows):
    return spark.createDataFrame(rows, REFILLS_SCHEMA)


def patients_df(spark, ids):
    return spark.createDataFrame([(p, 50, 1, 0) for p in ids], PATIENTS_SCHEMA)
