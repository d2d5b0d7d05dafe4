"""Listing-days, per-listing review polarity and the aggregated fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.config import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, PRICE_BANDS
from staymart.functions.money import effective_price, parse_money
from staymart.operators.joins import bounded_broadcast
from staymart.plans.dimensions import band_of

FACT_COLUMNS = [
    "count",
    "availability",
    "price_sum",
    "positive_review_count",
    "negative_review_count",
    "room_type_id",
    "date_id",
    "neighbourhood_id",
    "price_range_id",
]
FACT_KEYS = ["room_type_id", "date_id", "neighbourhood_id", "price_range_id"]


def listing_sentiment(scores: DataFrame, positive: float = POSITIVE_THRESHOLD, negative: float = NEGATIVE_THRESHOLD) -> DataFrame:
    """Positive and negative review counts per listing with at least one non-neutral score.

    One aggregate with two conditional counts: Spark combines partial counts on each
    map task, so a listing holding a large share of all reviews costs one row per task
    in the shuffle. Rows with a NULL listing or NULL score are ignored; copies count.
    """
    s = F.col("sentiment")
    counts = (
        scores.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.count_if(s >= F.lit(positive)).alias("sentiment_positive"),
            F.count_if(s <= F.lit(negative)).alias("sentiment_negative"),
        )
    )
    # Filtering after the aggregate keeps a computed score from being re-evaluated
    # in a pushed-down filter; neutral-only listings drop out here.
    return counts.where((F.col("sentiment_positive") > 0) | (F.col("sentiment_negative") > 0))


def calendar_prices(calendar: DataFrame) -> DataFrame:
    """Calendar rows reduced to listing, day and parsed price (0 when missing)."""
    return calendar.select("listing_id", "date", parse_money(F.col("price")).alias("calendar_price"))


def listing_days(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every listings row paired with each calendar row of its id, or once with no date.

    Calendar rows of listings absent from ``listings`` are dropped. ``price`` is the
    non-zero calendar price, else the listing's advertised price (possibly NULL).
    """
    lst = listings.select("id", "city", F.col("price").alias("listing_price"), "availability_365")
    cal = calendar_prices(calendar)
    joined = lst.join(cal, lst["id"] == cal["listing_id"], "left")
    return joined.select(
        "id",
        "city",
        "date",
        "calendar_price",
        effective_price(F.col("calendar_price"), F.col("listing_price")).alias("price"),
        "availability_365",
    )


def keyed_listings(listings: DataFrame, room_types: DataFrame, neighbourhoods: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Resolve the listing-level keys and review counts before the calendar join.

    Room type and neighbourhood depend only on the listing, so they are looked up on
    the listings rows (one per snapshot) rather than on the far larger listing-days.
    The two dimensions are broadcast after a size check; the review counts grow with
    the number of listings and join through a shuffle.
    """
    rt = bounded_broadcast(room_types.select(F.col("room_type").alias("_rt"), "room_type_id"))
    nb = bounded_broadcast(
        neighbourhoods.select(
            F.col("city").alias("_nb_city"),
            F.col("neighbourhood").alias("_nb_name"),
            F.col("neighbourhood_group").alias("_nb_group"),
            "neighbourhood_id",
        )
    )
    lst = listings.select(
        "id", "city", "neighbourhood", "neighbourhood_group", "room_type",
        F.col("price").alias("listing_price"), "availability_365",
    )
    lst = lst.join(rt, lst["room_type"] == rt["_rt"], "left")
    lst = lst.join(
        nb,
        (lst["city"] == nb["_nb_city"])
        & (lst["neighbourhood"] == nb["_nb_name"])
        & lst["neighbourhood_group"].eqNullSafe(nb["_nb_group"]),
        "left",
    )
    snt = sentiment.select(F.col("listing_id").alias("_sid"), "sentiment_positive", "sentiment_negative")
    lst = lst.join(snt, lst["id"] == snt["_sid"], "left")
    return lst.select(
        "id", "listing_price", "availability_365", "room_type_id", "neighbourhood_id",
        F.coalesce("sentiment_positive", F.lit(0)).alias("positive"),
        F.coalesce("sentiment_negative", F.lit(0)).alias("negative"),
    )


def keyed_days(
    listings: DataFrame,
    calendar: DataFrame,
    sentiment: DataFrame,
    room_types: DataFrame,
    neighbourhoods: DataFrame,
    times: DataFrame,
    bands=PRICE_BANDS,
) -> DataFrame:
    """Every listing-day with the four fact keys, its price and the measures of its listing."""
    lst = keyed_listings(listings, room_types, neighbourhoods, sentiment)
    cal = calendar_prices(calendar)
    days = lst.join(cal, lst["id"] == cal["listing_id"], "left")
    tm = bounded_broadcast(times.select(F.col("date").alias("_date"), "date_id"))
    days = days.join(tm, days["date"] == tm["_date"], "left")
    price = effective_price(F.col("calendar_price"), F.col("listing_price"))
    return days.select(
        "room_type_id", "date_id", "neighbourhood_id",
        band_of(price, bands).alias("price_range_id"),
        price.alias("price"), "availability_365", "positive", "negative",
    )


def facts(
    listings: DataFrame,
    calendar: DataFrame,
    sentiment: DataFrame,
    room_types: DataFrame,
    neighbourhoods: DataFrame,
    times: DataFrame,
    bands=PRICE_BANDS,
) -> DataFrame:
    """The fact table: listing-days grouped by room type, date, neighbourhood and band.

    Measures: ``count`` listing-days, ``availability`` the mean ``availability_365``,
    ``price_sum`` the total effective price, and the listing's positive and negative
    review counts summed over its listing-days. NULL keys form their own groups.

    Plan: listing-level keys first (small side), one shuffle join of listings to the
    calendar on the listing id, a broadcast date lookup, the price band as a CASE
    expression, then a two-phase aggregate whose partial step collapses the
    listing-days to at most one row per key combination per task.
    """
    days = keyed_days(listings, calendar, sentiment, room_types, neighbourhoods, times, bands)
    out = days.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("availability_365").alias("availability"),
        F.sum("price").alias("price_sum"),
        F.sum("positive").cast("long").alias("positive_review_count"),
        F.sum("negative").cast("long").alias("negative_review_count"),
    )
    return out.select(*FACT_COLUMNS)
