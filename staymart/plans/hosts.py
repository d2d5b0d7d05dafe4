"""Host analytics: what superhost status and years of hosting go along with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.config import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD
from staymart.plans.calendar import latest_calendar
from staymart.plans.facts import listing_sentiment
from staymart.plans.listings import latest_listings
from staymart.plans.reviews import parse_and_score
from staymart.sources.tables import Inputs


def cohort_performance(hosts: DataFrame, listings_now: DataFrame, calendar_now: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Occupancy and review polarity by city, year of joining and current superhost status.

    Calendar and reviews are reduced to one row per listing before they meet the listings.
    Listings whose host has no profile form a group of their own, with NULLs.
    """
    profile = hosts.groupBy("host_id").agg(F.max(F.struct("assessed_on", "host_since", "superhost")).alias("p"))
    nights = calendar_now.groupBy(F.col("listing_id").alias("id")).agg(
        F.count("*").alias("days"), F.count_if(F.col("available") == "f").alias("booked_days")
    )
    listings = listings_now.select("id", "host_id", "city").join(nights, "id", "left")
    listings = listings.join(sentiment.withColumnRenamed("listing_id", "id"), "id", "left").join(profile, "host_id", "left")

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0))

    return (
        listings.groupBy("city", F.year("p.host_since").alias("joined_year"), F.col("p.superhost").alias("superhost"))
        .agg(
            F.countDistinct("host_id").alias("hosts"), F.count("*").alias("listings"),
            total("days").alias("days"), total("booked_days").alias("booked_days"),
            total("sentiment_positive").alias("positive"), total("sentiment_negative").alias("negative"),
        )
        .select(
            "city", "joined_year", "superhost", "hosts", "listings", "days", "booked_days",
            F.try_divide("booked_days", "days").alias("occupancy"), "positive", "negative",
            F.try_divide("positive", F.col("positive") + F.col("negative")).alias("positive_share"),
        )
    )


def superhost_effect(hosts: DataFrame, listings_now: DataFrame, scored: DataFrame) -> DataFrame:
    """Review polarity by city and the host's superhost status on the day of the review.

    Reviews are first summed per listing and day, so a listing with a large share of all
    reviews stays small. Each host's assessments, one a quarter, travel as one array.
    """
    s = F.col("sentiment")
    daily = scored.where("listing_id is not null and review_date is not null").groupBy("listing_id", "review_date").agg(
        F.count("*").alias("n"), F.sum("sentiment").alias("total"),
        F.count_if(s >= POSITIVE_THRESHOLD).alias("positive"), F.count_if(s <= NEGATIVE_THRESHOLD).alias("negative"),
    )
    history = hosts.groupBy("host_id").agg(F.collect_set(F.struct("assessed_on", "superhost")).alias("history"))
    owners = listings_now.select(F.col("id").alias("listing_id"), "host_id", "city").join(history, "host_id", "left")
    past = F.filter("history", lambda a: a["assessed_on"] <= F.col("review_date"))
    dated = daily.join(owners, "listing_id").withColumn("superhost", F.array_max(past)["superhost"])
    return dated.groupBy("city", "superhost").agg(
        F.sum("n").alias("reviews"), F.countDistinct("host_id").alias("hosts"),
        (F.sum("total") / F.sum("n")).alias("avg_sentiment"),
        (F.sum("positive") / F.sum("n")).alias("positive_share"), (F.sum("negative") / F.sum("n")).alias("negative_share"),
    )


def host_cohort_performance(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return cohort_performance(
        i.hosts(), latest_listings(i.listings()), latest_calendar(i.calendar()), listing_sentiment(i.review_scores())
    )


def superhost_review_effect(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    scored = parse_and_score(i.review_lines(), i.lexicon())
    return superhost_effect(i.hosts(), latest_listings(i.listings()), scored)
