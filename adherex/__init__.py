"""adherex: medication-adherence analytics on Spark.

Turns pharmacy dispensing tables (patients, prescriptions, refills and the raw
refill feed) into coverage, possession-ratio, refill-gap and prescription
features, labels 90-day non-adherence, and trains, scores and evaluates risk
models with MLlib.  Every operator is a DataFrame -> DataFrame function; dates
and window lengths are arguments.
"""

from datetime import date

AS_OF = date(2023, 12, 31)
"""Default as-of date: the end of the observation span."""

FEATURE_WINDOW_DAYS = 180
LABEL_WINDOW_DAYS = 90
ADHERENCE_THRESHOLD = 0.80
SEED = 42
TEST_FRACTION = 0.2

__all__ = [
    "AS_OF",
    "FEATURE_WINDOW_DAYS",
    "LABEL_WINDOW_DAYS",
    "ADHERENCE_THRESHOLD",
    "SEED",
    "TEST_FRACTION",
]
