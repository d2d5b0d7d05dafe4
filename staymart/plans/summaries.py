"""Facts that carry mergeable summaries, so roll-ups need no listing-days.

Distinct listings can't be added up over facts, nor can quantiles. Each fact therefore
stores a HyperLogLog sketch of its listing ids and a KLL sketch of its prices, and a
roll-up merges those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.dates import month_start
from staymart.functions.money import effective_price
from staymart.plans.dimensions import band_of
from staymart.plans.facts import calendar_prices
from staymart.session import run_folder
from staymart.sources.tables import Inputs

#: Sketches of 2^14 registers: a standard error of 0.8 percent of the distinct listings.
REGISTERS_LOG2 = 14
#: Items kept a level: ranks are off by about 0.4 percent of the prices.
PRICE_ITEMS = 800
MEMBERS = ["city", "neighbourhood", "neighbourhood_group", "room_type", "date", "price_range_id"]


def summarised_facts(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per combination of fact members: listing-days and the two sketches."""
    cal = calendar_prices(calendar)
    days = listings.withColumnRenamed("price", "_listed").join(cal.withColumnRenamed("listing_id", "_id"), F.col("id") == F.col("_id"), "left")
    days = days.withColumn("price", effective_price(F.col("calendar_price"), F.col("_listed")))
    days = days.withColumn("price_range_id", band_of(F.col("price")))
    return days.groupBy(*MEMBERS).agg(
        F.count("*").alias("listing_days"),
        F.hll_sketch_agg("id", REGISTERS_LOG2).alias("listings"),
        F.kll_sketch_agg_double(F.col("price").cast("double"), PRICE_ITEMS).alias("prices"),
    )


def merged(summaries: DataFrame, *by) -> DataFrame:
    """The summaries of each group put together, in the same three columns."""
    return summaries.groupBy(*by).agg(
        F.sum("listing_days").alias("listing_days"),
        F.hll_union_agg("listings").alias("listings"),
        F.kll_merge_agg_double("prices", PRICE_ITEMS).alias("prices"),
    )


def rollups(facts: DataFrame) -> DataFrame:
    """Listing-days, distinct listings, median and 90th percentile price at three levels.

    Levels: city_month, city and all. Coarser levels merge the summaries of the finer ones.
    """
    months = merged(facts, "city", month_start(F.col("date")).alias("month"))
    cities = merged(months, "city")
    everything = merged(cities).where("listing_days is not null")

    def report(level: str, summaries: DataFrame, city, month) -> DataFrame:
        priced = F.kll_sketch_get_n_double("prices") > 0
        return summaries.select(
            F.lit(level).alias("level"), city.alias("city"), month.alias("month"), "listing_days",
            F.hll_sketch_estimate("listings").alias("listings"),
            *[F.when(priced, F.kll_sketch_get_quantile_double("prices", F.lit(p))).alias(name) for p, name in ((0.5, "p50"), (0.9, "p90"))],
        )

    none = F.lit(None)
    out = report("city_month", months, F.col("city"), F.col("month"))
    out = out.unionByName(report("city", cities, F.col("city"), none.cast("date")))
    return out.unionByName(report("all", everything, none.cast("string"), none.cast("date")))


def fact_sketch_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Stores the summarised facts in the shared folder and answers all roll-ups from them."""
    i = Inputs(spark, source)
    folder = run_folder(spark, "summarised-facts")
    summarised_facts(i.listings(), i.calendar()).write.parquet(folder)
    return rollups(spark.read.parquet(folder))
