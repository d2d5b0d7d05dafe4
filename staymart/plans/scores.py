"""Jobs over delivered review scores: ingest, export and per-listing polarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.config import PRICE_BANDS
from staymart.plans.dimensions import band_of
from staymart.plans.facts import listing_sentiment
from staymart.plans.listings import latest_listings
from staymart.session import run_folder
from staymart.sources import csv_files
from staymart.sources.tables import Inputs


def valid_score(sentiment) -> F.Column:
    return sentiment.isNotNull() & (sentiment >= -1) & (sentiment <= 1)


def ingest_scores(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a delivered score file into clean (listing_id, sentiment) rows and a quarantine.

    The unnamed index column written by the scoring tool is dropped; rows whose score
    is missing or outside [-1, 1] go to the quarantine with their values.
    """
    rows = delivered.select("listing_id", "sentiment")
    ok = valid_score(F.col("sentiment"))
    return rows.where(ok), rows.where(~ok | F.col("sentiment").isNull())


def listing_average_sentiment(scores: DataFrame) -> DataFrame:
    """Score count, mean, minimum and maximum per listing."""
    return scores.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
    )


def negative_only(sentiment: DataFrame) -> DataFrame:
    """Listings with negative reviews and no positive one."""
    return sentiment.where((F.col("sentiment_positive") == 0) & (F.col("sentiment_negative") > 0)).select(
        "listing_id", "sentiment_negative"
    )


def sentiment_by_neighbourhood(sentiment: DataFrame, listings_now: DataFrame) -> DataFrame:
    """Positive and negative review counts and positive share per neighbourhood."""
    lst = listings_now.select("id", "city", "neighbourhood")
    j = sentiment.join(lst, sentiment["listing_id"] == lst["id"], "inner")
    out = j.groupBy("city", "neighbourhood").agg(
        F.sum("sentiment_positive").cast("long").alias("positive"),
        F.sum("sentiment_negative").cast("long").alias("negative"),
    )
    return out.withColumn("positive_share", F.col("positive") / (F.col("positive") + F.col("negative")))


def sentiment_by_price_band(scores: DataFrame, listings_now: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Mean review score per price band and room type of the reviewed listing."""
    lst = listings_now.select("id", "room_type", band_of(F.col("price"), bands).alias("price_range_id"))
    s = scores.where(F.col("listing_id").isNotNull()).select("listing_id", "sentiment")
    j = s.join(lst, s["listing_id"] == lst["id"], "inner")
    return j.groupBy("price_range_id", "room_type").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("sentiment").alias("avg_sentiment")
    )


# Jobs over a source folder --------------------------------------------------------


def listing_average_sentiment_job(spark: SparkSession, source: str) -> DataFrame:
    return listing_average_sentiment(Inputs(spark, source).review_scores())


def negative_only_listings(spark: SparkSession, source: str) -> DataFrame:
    return negative_only(listing_sentiment(Inputs(spark, source).review_scores()))


def sentiment_by_neighbourhood_job(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return sentiment_by_neighbourhood(listing_sentiment(i.review_scores()), latest_listings(i.listings()))


def sentiment_by_price_band_job(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return sentiment_by_price_band(i.review_scores(), latest_listings(i.listings()))


def review_scores_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Clean the delivered scores; write rejected rows to a quarantine folder."""
    clean, rejected = ingest_scores(Inputs(spark, source).review_scores())
    rejected.write.mode("errorifexists").parquet(run_folder(spark, "score-quarantine"))
    return clean


def scores_csv_export(spark: SparkSession, source: str) -> DataFrame:
    """Write listing ids and scores as a header CSV folder and read it back."""
    folder = run_folder(spark, "scores-csv")
    csv_files.write_scores(Inputs(spark, source).review_scores(), folder)
    return csv_files.read_scores(spark, folder)
