"""The four dimensions of the star schema.

Members are compared exactly as stored (case, outer spaces and Unicode normal form
matter) and numbered densely in ascending binary order with NULL last, so the keys
depend only on the input and a rebuild repeats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.config import PRICE_BANDS
from staymart.functions.dates import day_of_week, iso_week
from staymart.operators.keys import with_dense_key


def room_types(listings: DataFrame) -> DataFrame:
    """Every distinct room type, NULL included, keyed 1..n."""
    members = listings.select("room_type").distinct()
    keyed = with_dense_key(members, "room_type_id", [F.col("room_type").asc_nulls_last()])
    return keyed.select("room_type_id", "room_type")


def neighbourhoods(listings: DataFrame) -> DataFrame:
    """Distinct (city, neighbourhood, group) members, keyed 1..n across all cities.

    The same name in two cities gives two members, so a lookup by city, name and
    group (NULL groups equal) never duplicates facts.
    """
    members = listings.select("neighbourhood", "neighbourhood_group", "city").distinct()
    order = [
        F.col("city").asc_nulls_last(),
        F.col("neighbourhood").asc_nulls_last(),
        F.col("neighbourhood_group").asc_nulls_last(),
    ]
    keyed = with_dense_key(members, "neighbourhood_id", order)
    return keyed.select("neighbourhood_id", "neighbourhood", "neighbourhood_group", "city")


def times(calendar: DataFrame) -> DataFrame:
    """Every distinct non-NULL calendar date with its date parts, keyed 1..n by date.

    Gaps between observed dates are not filled. ``year`` is the calendar year, while
    ``week`` is the ISO week, so the first days of January can be in week 52 or 53.
    """
    dates = calendar.select("date").where(F.col("date").isNotNull()).distinct()
    keyed = with_dense_key(dates, "date_id", [F.col("date").asc()])
    return keyed.select(
        "date_id",
        "date",
        day_of_week(F.col("date")).alias("day_of_week"),
        iso_week(F.col("date")).alias("week"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
    )


def validate_bands(bands) -> list[tuple[int, int]]:
    """Check that bands are well formed and do not overlap; return them in order."""
    ordered = sorted((int(lo), int(hi)) for lo, hi in bands)
    for lo, hi in ordered:
        if lo > hi:
            raise ValueError(f"price band [{lo}, {hi}] is empty")
    for (lo1, hi1), (lo2, hi2) in zip(ordered, ordered[1:]):
        if lo2 <= hi1:
            raise ValueError(f"price bands [{lo1}, {hi1}] and [{lo2}, {hi2}] overlap")
    return ordered


def price_ranges(spark: SparkSession, bands=PRICE_BANDS) -> DataFrame:
    """The price band dimension from literal bounds, keyed 1..n by lower bound."""
    ordered = validate_bands(bands)
    rows = [(i + 1, lo, hi) for i, (lo, hi) in enumerate(ordered)]
    return spark.createDataFrame(rows, "price_range_id long, lower_bound int, upper_bound int")


def band_of(price, bands=PRICE_BANDS):
    """Column expression: the key of the band whose inclusive bounds contain ``price``.

    The bands are a handful of literals, so the range lookup compiles into one CASE
    expression inside the scan's generated code: no join and no shuffle. A price in
    no band (between two integer bands, negative, or NULL) gives NULL.
    """
    ordered = validate_bands(bands)
    expr = None
    for i, (lo, hi) in enumerate(ordered):
        cond = (price >= F.lit(lo)) & (price <= F.lit(hi))
        expr = F.when(cond, F.lit(i + 1).cast("long")) if expr is None else expr.when(cond, F.lit(i + 1).cast("long"))
    return expr
