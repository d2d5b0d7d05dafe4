"""Words that set the reviews of one neighbourhood apart from those of its city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.review_text import tokens
from staymart.plans.listings import latest_listings
from staymart.plans.reviews import parse_dumps
from staymart.session import cut_lineage
from staymart.sources.tables import Inputs


def _exact(column: str) -> Column:
    """A count as a decimal whose products with other counts can't overflow."""
    return F.col(column).cast("decimal(18,0)")


def keywords(reviews: DataFrame, current: DataFrame, top: int = 10) -> DataFrame:
    """The `top` words of each neighbourhood by log-likelihood against the rest of its city.

    `reviews` has listing_id and review, `current` one row per listing. Only words more
    frequent in the neighbourhood than in the rest qualify, so a city's only neighbourhood
    has none. Words are counted per listing before they meet the listings, so a listing
    with a large share of all reviews sends one row per distinct word.
    """
    words = reviews.where("listing_id is not null").select("listing_id", F.explode(tokens(F.col("review"))).alias("token"))
    words = words.groupBy("listing_id", "token").agg(F.count("*").alias("n"))
    places = current.select(F.col("id").alias("listing_id"), "city", "neighbourhood")
    here = words.join(places, "listing_id").groupBy("city", "neighbourhood", "token").agg(F.sum("n").alias("a"))
    here = cut_lineage(here)
    in_place = here.groupBy("city", "neighbourhood").agg(F.sum("a").alias("c"))
    in_city = in_place.groupBy("city").agg(F.sum("c").alias("all"))
    totals = in_place.alias("p").join(in_city.alias("t"), F.col("p.city").eqNullSafe(F.col("t.city")))
    totals = totals.select(F.col("p.city").alias("_city"), F.col("p.neighbourhood").alias("_place"), "c", (F.col("all") - F.col("c")).alias("d"))
    counts = here.withColumn("b", F.sum("a").over(Window.partitionBy("city", "token")) - F.col("a"))
    counts = counts.join(totals, F.col("city").eqNullSafe(F.col("_city")) & F.col("neighbourhood").eqNullSafe(F.col("_place")))
    counts = counts.where((F.col("d") > 0) & (_exact("a") * _exact("d") > _exact("b") * _exact("c")))

    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    share = (a + b) / (c + d)
    keyness = 2 * (a * F.log(a / (c * share)) + F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0))
    best = Window.partitionBy("city", "neighbourhood").orderBy(F.round("keyness", 6).desc(), "token")
    ranked = counts.select("city", "neighbourhood", "token", F.col("a").alias("occurrences"), keyness.alias("keyness"))
    ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("city", "neighbourhood", "rank", "token", "occurrences", "keyness")


def neighbourhood_review_keywords(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return keywords(parse_dumps(i.review_lines()), latest_listings(i.listings()))
