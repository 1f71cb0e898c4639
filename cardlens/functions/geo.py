"""Distances between coordinates in degrees. A null coordinate yields null, never 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3959


def great_circle_miles(start: tuple[str, str], end: tuple[str, str]) -> Column:
    """Return the great-circle distance in miles between two (latitude, longitude) column pairs.

    Uses the haversine formula, which unlike the law of cosines is exactly 0 for identical points.
    """
    start_lat, start_long, end_lat, end_long = (
        F.radians(name) for name in (*start, *end)
    )
    longitude_term = (
        F.cos(start_lat) * F.cos(end_lat) * _haversine(end_long - start_long)
    )
    central_haversine = _haversine(end_lat - start_lat) + longitude_term
    # Clamp rounding errors to [0, 1]. ``least`` and ``greatest`` skip nulls, hence the null check.
    clamped = F.least(F.greatest(central_haversine, F.lit(0.0)), F.lit(1.0))
    has_coordinates = (start_lat + start_long + end_lat + end_long).isNotNull()
    return F.when(has_coordinates, F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_MILES))


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)


def miles_from_home() -> Column:
    """Return the distance in miles from the cardholder's home to the merchant."""
    return great_circle_miles(("lat", "long"), ("merch_lat", "merch_long"))


def degrees_from_home() -> Column:
    """Return the exact Manhattan distance in degrees, without wrapping at the antimeridian."""
    return F.abs(F.col("lat") - F.col("merch_lat")) + F.abs(
        F.col("long") - F.col("merch_long")
    )
