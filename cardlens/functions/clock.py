"""Date and time expressions for timezone-naive timestamps.

Payment timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` would
interpret them in the session time zone, shifting any that fall in a daylight saving gap. These
expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.schema import PAID_AT

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 4


def wall_clock(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_of_day(time_col: str = PAID_AT) -> Column:
    """Extract the hour of the day (0 to 23)."""
    return F.hour(time_col).cast("long").alias("hour_of_day")


def is_night(time_col: str = PAID_AT) -> Column:
    """Check whether the timestamp falls in the night hours, when fraud is concentrated."""
    return (F.hour(time_col) >= NIGHT_START_HOUR) | (F.hour(time_col) < NIGHT_END_HOUR)


def hour_start(time_col: str = PAID_AT) -> Column:
    """Truncate the timestamp to the hour."""
    return day_of(time_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def day_of(time_col: str = PAID_AT) -> Column:
    """Extract the calendar date."""
    return F.col(time_col).cast("date").alias("day")


def week_start(time_col: str = PAID_AT) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day_of(time_col), "week").alias("week_start")


def month_start(time_col: str = PAID_AT) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time_col), "month").alias("month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("long")


def period_number(duration: timedelta, time_col: str = PAID_AT) -> Column:
    """Return the index of the timestamp's tumbling window of ``duration``, counted from year 1."""
    elapsed = seconds_between(wall_clock(datetime.min), F.col(time_col))
    return F.floor(elapsed / int(duration.total_seconds()))
