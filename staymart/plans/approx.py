"""Approximate aggregates for dashboards over very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions import review_text as rt
from staymart.plans.calendar import latest_calendar, positive_price
from staymart.plans.reviews import headers, parse_dumps, with_city
from staymart.sources.tables import Inputs

QUANTILES = [0.25, 0.5, 0.75, 0.9]


def price_quantiles(calendar_now: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Nightly price quartiles and 90th percentile per city from a mergeable quantile summary.

    ``percentile_approx`` returns values of the population whose rank is within
    n / ``accuracy`` of the exact rank, and merges per-task summaries, so no task
    ever holds a city's prices.
    """
    priced = positive_price(calendar_now)
    q = priced.groupBy("city").agg(
        F.count(F.lit(1)).alias("days"), F.percentile_approx("p", QUANTILES, accuracy).alias("_q")
    )
    return q.select(
        "city", "days",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def distinct_reviewed_listings(review_lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Headers and approximately distinct listings per city and review year (HyperLogLog++)."""
    h = headers(review_lines).where(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull())
    return h.groupBy("city", F.year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"), F.approx_count_distinct("listing_id", rsd).alias("listings")
    )


def top_tokens(parsed: DataFrame, k: int = 50, support: float = 0.005) -> DataFrame:
    """Heavy-hitter tokens per city: the ``k`` most frequent, plus every token above ``support``.

    A token whose occurrences exceed ``support`` of its city's tokens is always
    returned, even when more than ``k`` tokens do. One aggregation pass over the
    exploded tokens with map-side combining gives exact counts (never under, never
    over the true count); the per-city total comes from the same counts.
    """
    toks = with_city(parsed).select("city", F.explode(rt.tokens(F.col("review"))).alias("token"))
    counts = toks.groupBy("city", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    # Top k per city: the rank filter is applied per task before the shuffle.
    w = Window.partitionBy("city").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("city", "token", "occurrences")
    # Tokens above the support: compared with the city's total (one row per city,
    # broadcast by adaptive execution once its size is known).
    totals = counts.groupBy("city").agg(F.sum("occurrences").alias("_total"))
    heavy = counts.join(totals, "city").where(F.col("occurrences") > F.col("_total") * F.lit(support))
    return top.unionByName(heavy.select("city", "token", "occurrences")).distinct()


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return price_quantiles(latest_calendar(Inputs(spark, source).calendar()))


def approx_distinct_reviewed_listings(spark: SparkSession, source: str) -> DataFrame:
    return distinct_reviewed_listings(Inputs(spark, source).review_lines())


def approx_top_review_tokens(spark: SparkSession, source: str) -> DataFrame:
    return top_tokens(parse_dumps(Inputs(spark, source).review_lines()))
