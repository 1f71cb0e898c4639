"""Cardholder attributes. Ages are computed as of the run date, not the payment date."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound, in years, of each age band after the first.
AGE_BAND_STARTS = (25, 40, 60)

GENDER_CODES = {"M": 0, "F": 1}


def age_group(run_date: date, band_starts: Sequence[int] = AGE_BAND_STARTS) -> Column:
    """Bucket calendar age into bands such as ``25-39``. Null ages fall in the oldest band."""

    def is_younger_than(years: int) -> Column:
        return F.col("dob") > F.add_months(F.lit(run_date), -12 * years)

    band = F.when(is_younger_than(band_starts[0]), f"Under {band_starts[0]}")
    for start, end in pairwise(band_starts):
        band = band.when(is_younger_than(end), f"{start}-{end - 1}")
    return band.otherwise(f"{band_starts[-1]}+").alias("age_group")


def age_in_years(run_date: date) -> Column:
    """Return the age feature in whole 365-day years; it increments a few days before birthdays."""
    return F.floor(F.datediff(F.lit(run_date), "dob") / 365)


def gender_code() -> Column:
    """Encode gender by exact match against ``GENDER_CODES``; other values become null."""
    codes = (
        F.when(F.col("gender") == gender, code) for gender, code in GENDER_CODES.items()
    )
    return F.coalesce(*codes).cast("long")
