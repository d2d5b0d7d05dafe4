"""Analytics over the calendar feeds: current state, changes, occupancy and prices.

Most jobs start from the current calendar: for each listing and day, the most
recently scraped row, so late copies of an older scrape never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.config import PRICE_BANDS
from staymart.functions.dates import is_weekend_night, month_start
from staymart.functions.money import effective_price, money_or_null, parse_money
from staymart.operators.snapshots import consecutive_pairs, latest_per_key
from staymart.plans.dimensions import band_of
from staymart.plans.facts import listing_days
from staymart.plans.listings import latest_listings
from staymart.session import run_folder
from staymart.sources.tables import Inputs

SHARED_CALENDAR_COLUMNS = ["listing_id", "date", "available", "price", "city"]


def latest_calendar(calendar: DataFrame) -> DataFrame:
    """One row per (listing, day): the row with the greatest ``scraped_at``."""
    return latest_per_key(calendar, ["listing_id", "date"], "scraped_at")


def merge_latest_calendar(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert calendar rows into a current-state relation keyed by listing and day."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_calendar(rows)


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Stack calendar feeds whose columns differ, keeping the columns all of them share.

    Columns are matched by name; feed-specific columns are dropped.
    """
    shared = [c for c in feeds[0].columns if all(c in f.columns for f in feeds[1:])]
    out = feeds[0].select(*shared)
    for f in feeds[1:]:
        out = out.unionByName(f.select(*shared))
    return out


def positive_price(calendar: DataFrame) -> DataFrame:
    """Calendar rows with a positive parsed price in column ``p`` (as double, for means)."""
    return calendar.withColumn("p", money_or_null(F.col("price")).cast("double")).where(F.col("p") > 0)


def unreadable_prices(calendar: DataFrame) -> DataFrame:
    """Rows whose price text is present but is no decimal(12,2) amount after removing $ and ,."""
    return calendar.where(F.col("price").isNotNull() & money_or_null(F.col("price")).isNull()).select(
        "listing_id", "date", "scraped_at", "price"
    )


def snapshot_changes(calendar: DataFrame) -> DataFrame:
    """Consecutive scrapes of a listing-day whose availability or price text differ."""
    pairs = consecutive_pairs(calendar, ["listing_id", "date"], "scraped_at", ["available", "price"])
    return pairs.select(
        "listing_id", "date", "old_scraped_at", "new_scraped_at",
        "old_available", "new_available", "old_price", "new_price",
    )


def daily_supply(current: DataFrame) -> DataFrame:
    """Per city and day: listings offered, listings bookable, mean positive price."""
    p = money_or_null(F.col("price")).cast("double")
    return current.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("available") == "t").alias("bookable"),
        F.avg(F.when(p > 0, p)).alias("avg_price"),
    )


def availability_heatmap(current: DataFrame) -> DataFrame:
    """Share of bookable listing-days per city, month of year and weekday."""
    return current.groupBy(
        "city", F.month("date").alias("month"), F.dayofweek("date").alias("day_of_week")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.when(F.col("available") == "t", 1.0).otherwise(0.0)).alias("available_share"),
    )


def _joined_current(calendar_now: DataFrame, listings_now: DataFrame) -> DataFrame:
    lst = listings_now.select(
        F.col("id"), F.col("city").alias("l_city"), "neighbourhood", F.col("price").alias("listing_price")
    )
    return calendar_now.join(lst, calendar_now["listing_id"] == lst["id"], "inner")


def occupancy_by_neighbourhood_month(calendar_now: DataFrame, listings_now: DataFrame) -> DataFrame:
    """Booked share of listing-days per neighbourhood and month."""
    j = _joined_current(calendar_now, listings_now)
    out = j.groupBy(F.col("l_city").alias("city"), "neighbourhood", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("available") == "f").alias("booked_days"),
    )
    return out.withColumn("occupancy", F.col("booked_days") / F.col("days"))


def estimated_revenue(calendar_now: DataFrame, listings_now: DataFrame) -> DataFrame:
    """Booked nights and their effective-price revenue per neighbourhood and month."""
    j = _joined_current(calendar_now, listings_now).where(F.col("available") == "f")
    price = effective_price(parse_money(F.col("price")), F.col("listing_price"))
    out = j.groupBy(F.col("l_city").alias("city"), "neighbourhood", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("booked_nights"),
        F.sum(price).alias("revenue"),
    )
    return out.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)")))


def weekend_premium(calendar_now: DataFrame, listings_now: DataFrame) -> DataFrame:
    """Mean weekend (Friday, Saturday) and weekday price per neighbourhood and the premium."""
    j = positive_price(_joined_current(calendar_now, listings_now))
    weekend = is_weekend_night(F.col("date"))
    out = j.groupBy(F.col("l_city").alias("city"), "neighbourhood").agg(
        F.avg(F.when(weekend, F.col("p"))).alias("weekend_avg"),
        F.avg(F.when(~weekend, F.col("p"))).alias("weekday_avg"),
    )
    out = out.where(F.col("weekend_avg").isNotNull() & F.col("weekday_avg").isNotNull())
    return out.withColumn("premium", F.col("weekend_avg") / F.col("weekday_avg") - 1)


def seasonal_price_index(calendar_now: DataFrame) -> DataFrame:
    """Mean price per city and month relative to the city's mean over all its rows."""
    priced = positive_price(calendar_now)
    per_month = priced.groupBy("city", month_start(F.col("date")).alias("month")).agg(
        F.sum("p").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("city")
    city_mean = F.sum("_s").over(w) / F.sum("_n").over(w)
    return per_month.select(
        "city", "month",
        (F.col("_s") / F.col("_n")).cast("double").alias("avg_price"),
        ((F.col("_s") / F.col("_n")) / city_mean).cast("double").alias("index"),
    )


def longest_booked_streak(calendar_now: DataFrame) -> DataFrame:
    """Per listing, its longest run of consecutive booked days (earliest on ties).

    Gaps and islands: among booked days, date minus the row number within the
    listing is constant along a run of consecutive dates. Windows are per listing,
    whose days are bounded by the calendar horizon.
    """
    booked = calendar_now.where(F.col("available") == "f").select("listing_id", "date")
    w = Window.partitionBy("listing_id").orderBy("date")
    runs = booked.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("listing_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("date").alias("streak_start")
    )
    best = per_run.groupBy("listing_id").agg(
        F.max(F.struct(F.col("streak_days"), (-F.unix_date("streak_start")).alias("_neg"))).alias("_b")
    )
    return best.select(
        "listing_id",
        F.col("_b.streak_days").alias("streak_days"),
        F.date_from_unix_date(-F.col("_b._neg")).alias("streak_start"),
    )


def listing_price_vs_calendar(calendar_now: DataFrame, listings_now: DataFrame) -> DataFrame:
    """Advertised price against the median positive calendar price per listing."""
    med = positive_price(calendar_now).groupBy("listing_id").agg(
        F.percentile(F.col("p"), 0.5).alias("median_calendar_price")
    )
    lst = listings_now.select("id", F.col("price").alias("list_price"))
    j = lst.join(med, lst["id"] == med["listing_id"], "inner")
    ratio = F.when(F.col("list_price").isNull() | (F.col("list_price") == 0), F.lit(None)).otherwise(
        F.col("median_calendar_price") / F.col("list_price").cast("double")
    )
    return j.select("id", "list_price", "median_calendar_price", ratio.cast("double").alias("ratio"))


def listing_day_price_bands(listings: DataFrame, calendar: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Listing-days and their price total per city and price band (NULL band included)."""
    days = listing_days(listings, calendar)
    return days.groupBy("city", band_of(F.col("price"), bands).alias("price_range_id")).agg(
        F.count(F.lit(1)).alias("listing_days"), F.sum("price").alias("price_sum")
    )


def sample_listing_days(listings: DataFrame, calendar: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of listing-days.

    A listing-day is kept when a hash of its values, its number among exact copies and
    the seed falls below ``fraction``. So every listing-day, copies included, is kept
    independently of the others, and the same rows give the same sample however the
    files are split.
    """

    def numbered(rows: DataFrame, copy: str) -> DataFrame:
        counted = rows.groupBy(*rows.columns).agg(F.count("*").cast("int").alias("_n"))
        return counted.withColumn(copy, F.explode(F.sequence(F.lit(1), "_n"))).drop("_n")

    lst = numbered(listings.select("id", "city", F.col("price").alias("listing_price"), "availability_365"), "_ul")
    cal = numbered(calendar.select("listing_id", "date", parse_money(F.col("price")).alias("calendar_price")), "_uc")
    j = lst.join(cal, lst["id"] == cal["listing_id"], "left")
    u = F.xxhash64(F.lit(seed), *[j[c] for c in j.columns]).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    kept = j.where(u < F.lit(fraction))
    return kept.select(
        "id", "city", "date", "calendar_price",
        effective_price(F.col("calendar_price"), F.col("listing_price")).alias("price"),
        "availability_365",
    )


# Jobs over a source folder --------------------------------------------------------


def _now(spark: SparkSession, source: str):
    i = Inputs(spark, source)
    return latest_calendar(i.calendar()), latest_listings(i.listings())


def calendar_latest_snapshot(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Upsert all calendar rows into a current-calendar table and return it.

    The table lies in `warehouse`, or in a new one if none is given.
    """
    from staymart.plans.warehouse import fresh_warehouse

    wh = warehouse or fresh_warehouse(spark, "current")
    incoming = Inputs(spark, source).calendar()
    existing = wh.table("current_calendar") if wh.exists("current_calendar") else None
    return wh.replace("current_calendar", merge_latest_calendar(existing, incoming))


def calendar_feed_union(spark: SparkSession, source: str) -> DataFrame:
    """Split the calendar into its city feeds as delivered and align them by column name.

    The Madrid feed carries three extra columns; the other feeds do not.
    """
    cal = Inputs(spark, source).calendar()
    madrid = cal.where(F.col("city") == "Madrid")
    others = cal.where(F.col("city") != "Madrid").drop("adjusted_price", "minimum_nights", "maximum_nights")
    return union_feeds([others, madrid]).select(*SHARED_CALENDAR_COLUMNS)


def calendar_price_validation(spark: SparkSession, source: str) -> DataFrame:
    """Write calendar rows with unreadable prices to a quarantine folder and return them."""
    folder = run_folder(spark, "calendar-quarantine")
    unreadable_prices(Inputs(spark, source).calendar()).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def calendar_snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    return snapshot_changes(Inputs(spark, source).calendar())


def daily_supply_by_city(spark: SparkSession, source: str) -> DataFrame:
    return daily_supply(latest_calendar(Inputs(spark, source).calendar()))


def availability_heatmap_job(spark: SparkSession, source: str) -> DataFrame:
    return availability_heatmap(latest_calendar(Inputs(spark, source).calendar()))


def occupancy_by_neighbourhood_month_job(spark: SparkSession, source: str) -> DataFrame:
    return occupancy_by_neighbourhood_month(*_now(spark, source))


def estimated_revenue_by_neighbourhood(spark: SparkSession, source: str) -> DataFrame:
    return estimated_revenue(*_now(spark, source))


def weekend_price_premium(spark: SparkSession, source: str) -> DataFrame:
    return weekend_premium(*_now(spark, source))


def seasonal_price_index_job(spark: SparkSession, source: str) -> DataFrame:
    return seasonal_price_index(latest_calendar(Inputs(spark, source).calendar()))


def longest_booked_streak_job(spark: SparkSession, source: str) -> DataFrame:
    return longest_booked_streak(latest_calendar(Inputs(spark, source).calendar()))


def listing_price_vs_calendar_job(spark: SparkSession, source: str) -> DataFrame:
    return listing_price_vs_calendar(*_now(spark, source))


def listing_day_price_bands_job(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return listing_day_price_bands(i.listings(), i.calendar())


def sampled_listing_days(spark: SparkSession, source: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    i = Inputs(spark, source)
    return sample_listing_days(i.listings(), i.calendar(), fraction, seed)


def orphan_calendar_listings(spark: SparkSession, source: str) -> DataFrame:
    """Calendar listing ids absent from the listings feed, with their row count and date span."""
    i = Inputs(spark, source)
    cal = i.calendar()
    ids = i.listings().select(F.col("id").alias("_id"))
    orphans = cal.join(ids, cal["listing_id"] == ids["_id"], "left_anti")
    return orphans.groupBy("listing_id").agg(
        F.min("city").alias("city"),
        F.count(F.lit(1)).alias("calendar_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def host_city_rollup(calendar_now: DataFrame, listings_now: DataFrame) -> DataFrame:
    """Per host and city: current listings, booked nights and their estimated revenue.

    Booked nights are aggregated per listing first (one row per listing), then joined
    to the listings and rolled up, so a host holding many listings is combined on each
    task before the final shuffle. Listings without booked nights count with 0.
    """
    lst = listings_now.select("id", "host_id", "city", F.col("price").alias("listing_price"))
    booked = calendar_now.where(F.col("available") == "f").select("listing_id", "price")
    priced = booked.join(lst.select("id", "listing_price"), booked["listing_id"] == lst["id"], "inner")
    per_listing = priced.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("_nights"),
        F.sum(effective_price(parse_money(F.col("price")), F.col("listing_price"))).alias("_revenue"),
    )
    j = lst.join(per_listing, lst["id"] == per_listing["listing_id"], "left")
    return j.groupBy("host_id", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("_nights"), F.lit(0)).cast("long").alias("booked_nights"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(32,2)").alias("revenue"),
    )


def host_city_rollup_job(spark: SparkSession, source: str) -> DataFrame:
    return host_city_rollup(*_now(spark, source))


def booking_pace(calendar: DataFrame) -> DataFrame:
    """How fast free nights get booked, by city and the weeks they lie ahead.

    Each pair of consecutive scrapes of a night that was free at the first of them is one
    observation. One shuffle by listing serves both the removal of copies and the pairing.
    """
    scrapes = calendar.select("listing_id", "date", "scraped_at", "available", "city").repartition("listing_id").distinct()
    order = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    pairs = scrapes.withColumns({"_later": F.lead("available").over(order), "_later_at": F.lead("scraped_at").over(order)})
    ahead = F.date_diff("date", F.to_date("scraped_at"))
    free = pairs.where((F.col("available") == "t") & F.col("_later_at").isNotNull() & (ahead >= 0))
    return (
        free.groupBy("city", F.floor(ahead / 7).cast("int").alias("lead_weeks"))
        .agg(
            F.count("*").alias("free_nights"), F.count_if(F.col("_later") == "f").alias("booked_nights"),
            F.sum(F.date_diff(F.to_date("_later_at"), F.to_date("scraped_at"))).alias("observed_days"),
        )
        .withColumn("daily_rate", F.try_divide("booked_nights", "observed_days"))
    )


def booking_curve(spark: SparkSession, source: str) -> DataFrame:
    return booking_pace(Inputs(spark, source).calendar())
