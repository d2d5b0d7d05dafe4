"""Date parts of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(d)


def iso_week(d: Column) -> Column:
    """ISO-8601 week of the year, 1 to 53 (2021-01-03 is in week 53)."""
    return F.weekofyear(d)


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def is_weekend_night(d: Column) -> Column:
    """Friday and Saturday nights."""
    return F.dayofweek(d).isin(6, 7)
