"""Analytics over the listings feed: current state, history, hosts, prices and quality.

Most jobs start from the current state of each listing (its latest snapshot), so a
listing scraped several times counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.operators.snapshots import change_versions, latest_per_key
from staymart.sources.tables import Inputs

HISTORY_ATTRIBUTES = ["price", "availability_365", "room_type", "name", "neighbourhood", "host_id"]
ENTIRE_HOME = "Entire home/apt"


def latest_listings(listings: DataFrame) -> DataFrame:
    """One row per listing id: its most recently scraped row."""
    return latest_per_key(listings, ["id"], "last_scraped")


def merge_latest_listings(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` snapshot rows into a current-state relation keyed by id."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_listings(rows)


HISTORY_COLUMNS = ["id", "valid_from", "valid_to", "is_current", *HISTORY_ATTRIBUTES]


def listing_history(listings: DataFrame) -> DataFrame:
    """Type-2 history: one version per change of the tracked attributes per listing.

    Besides the history columns, each version keeps ``snapshots``, the sorted scrape
    dates it covers, so that later merges can split a version exactly.
    """
    rows = listings.select("id", "last_scraped", *HISTORY_ATTRIBUTES).distinct()
    versions = change_versions(rows, "id", "last_scraped", HISTORY_ATTRIBUTES)
    covered = rows.alias("r").join(
        versions.alias("v"),
        (F.col("r.id") == F.col("v.id"))
        & (F.col("r.last_scraped") >= F.col("v.valid_from"))
        & (F.col("v.valid_to").isNull() | (F.col("r.last_scraped") < F.col("v.valid_to"))),
    )
    dates = covered.groupBy(F.col("v.id").alias("id"), F.col("v.valid_from").alias("valid_from")).agg(
        F.array_sort(F.collect_set(F.col("r.last_scraped"))).alias("snapshots")
    )
    return versions.join(dates, ["id", "valid_from"]).select(*HISTORY_COLUMNS, "snapshots")


def merge_listing_history(history: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new snapshot rows into a history, closing or splitting the versions they touch.

    Every stored version stands for the snapshots it covers (all with its attribute
    values); those rows plus the incoming ones are versioned again. The result equals
    the history built from all snapshots at once, whatever order they arrive in.
    """
    rows = incoming.select("id", "last_scraped", *HISTORY_ATTRIBUTES)
    if history is not None:
        known = history.select("id", F.explode("snapshots").alias("last_scraped"), *HISTORY_ATTRIBUTES)
        rows = known.unionByName(rows)
    return listing_history(rows)


def host_portfolio(current: DataFrame) -> DataFrame:
    """Per host: listings, distinct cities, entire homes and the name on its lowest id."""
    return current.groupBy("host_id").agg(
        F.min_by("host_name", "id").alias("host_name"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("city").alias("cities"),
        F.count_if(F.col("room_type") == ENTIRE_HOME).alias("entire_homes"),
    ).select("host_id", "host_name", "listings", "cities", "entire_homes")


def multi_city(current: DataFrame) -> DataFrame:
    """Hosts with listings in at least two cities, with the sorted list of cities."""
    return (
        current.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("city").alias("cities"),
            F.array_sort(F.collect_set("city")).alias("city_list"),
        )
        .where(F.col("cities") >= 2)
    )


def top_hosts(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most listings per city; ties go to the smaller host id.

    The rank filter lets Spark keep only the top ``k`` rows per city on each task
    before the shuffle, so a city with millions of hosts never lands whole on one task.
    """
    per_host = current.groupBy("city", "host_id").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("city").orderBy(F.col("listings").desc(), F.col("host_id").asc())
    ranked = per_host.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "host_id", "listings")


def host_concentration(current: DataFrame) -> DataFrame:
    """Per city: listings, hosts, share held by multi-listing hosts, Herfindahl index."""
    per_host = current.groupBy("city", "host_id").agg(F.count(F.lit(1)).alias("n"))
    per_city = per_host.groupBy("city").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("_multi"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"),
    )
    return per_city.select(
        "city",
        F.col("listings").cast("long").alias("listings"),
        F.col("hosts").cast("long").alias("hosts"),
        (F.col("_multi") / F.col("listings")).alias("multi_listing_share"),
        (F.col("_sq") / (F.col("listings").cast("double") * F.col("listings"))).alias("hhi"),
    )


def neighbourhood_price_rank(current: DataFrame) -> DataFrame:
    """Neighbourhoods per city ranked by median price of their priced listings."""
    priced = current.where(F.col("price") > 0)
    per_nb = priced.groupBy("city", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile(F.col("price").cast("double"), 0.5).alias("median_price"),
    )
    w = Window.partitionBy("city").orderBy(F.col("median_price").desc())
    return per_nb.withColumn("price_rank", F.dense_rank().over(w).cast("int"))


def price_by_city_room_type(current: DataFrame) -> DataFrame:
    """Listings and price statistics per city and room type over positive prices."""
    positive = F.when(F.col("price") > 0, F.col("price"))
    return current.groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(positive).alias("avg_price"),
        F.min(positive).alias("min_price"),
        F.max(positive).alias("max_price"),
    )


def price_outliers(current: DataFrame, fence: float = 3.0) -> DataFrame:
    """Listings priced beyond ``fence`` interquartile ranges outside their group's quartiles.

    Quartiles are computed per (city, room type) with linear interpolation; the small
    quartile table then joins back to the listings of its group.
    """
    priced = current.where(F.col("price") > 0).select("id", "city", "room_type", "price")
    quart = priced.groupBy("city", "room_type").agg(
        F.percentile(F.col("price").cast("double"), [0.25, 0.75]).alias("_q")
    ).select(
        F.col("city").alias("_city"), F.col("room_type").alias("_rt"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
    )
    joined = priced.join(
        quart, (priced["city"] == quart["_city"]) & priced["room_type"].eqNullSafe(quart["_rt"]), "inner"
    )
    iqr = F.col("q3") - F.col("q1")
    p = F.col("price").cast("double")
    return joined.where((p < F.col("q1") - fence * iqr) | (p > F.col("q3") + fence * iqr)).select(
        "id", "city", "room_type", "price", "q1", "q3"
    )


def stay_class(minimum_nights):
    return (
        F.when(minimum_nights <= 6, "short")
        .when(minimum_nights <= 29, "week")
        .when(minimum_nights <= 364, "month")
        .otherwise("year")
    )


def minimum_stay_mix(current: DataFrame) -> DataFrame:
    """Share of each city's listings per minimum-stay class."""
    per = current.groupBy("city", stay_class(F.col("minimum_nights")).alias("stay_class")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    w = Window.partitionBy("city")
    return per.withColumn("share", F.col("listings") / F.sum("listings").over(w))


def geo_grid_density(current: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Listings and median positive price per grid cell of ``cell_degrees`` per city."""
    scale = 1.0 / cell_degrees
    located = current.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    cells = located.select(
        "city",
        F.floor(F.col("latitude") * scale).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * scale).cast("int").alias("lon_cell"),
        F.when(F.col("price") > 0, F.col("price").cast("double")).alias("p"),
    )
    return cells.groupBy("city", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile("p", 0.5).alias("median_price"),
    )


def neighbourhood_name_collisions(listings: DataFrame) -> DataFrame:
    """Neighbourhood names (as stored) used in at least two cities."""
    pairs = listings.select("neighbourhood", "city").distinct()
    return (
        pairs.groupBy("neighbourhood")
        .agg(F.count(F.lit(1)).alias("cities"), F.array_sort(F.collect_list("city")).alias("city_list"))
        .where(F.col("cities") >= 2)
    )


def validation_reason(df: DataFrame):
    """The first failed rule of a listings row, or NULL when it is accepted."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_position = ((lat == 0) & (lon == 0)) | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    return (
        F.when(F.col("price") < 0, "price")
        .when((F.col("availability_365") < 0) | (F.col("availability_365") > 365), "availability")
        .when(bad_position, "position")
        .when(F.col("room_type").isNull(), "room_type")
    )


def validate_listings(listings: DataFrame) -> DataFrame:
    """Every listings row with its rejection reason (NULL when accepted)."""
    return listings.withColumn("reason", validation_reason(listings))


def listings_without_calendar(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Listings with no calendar row at all, with the city of their latest row."""
    current = latest_listings(listings.select("id", "city", "last_scraped"))
    cal_ids = calendar.select(F.col("listing_id").alias("_lid"))
    return current.join(cal_ids, current["id"] == cal_ids["_lid"], "left_anti").select("id", "city")


# Jobs over a source folder --------------------------------------------------------


def _current(spark: SparkSession, source: str) -> DataFrame:
    return latest_listings(Inputs(spark, source).listings())


def listings_latest_snapshot(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Upsert all listing snapshots into a current-listings table and return it.

    The table lies in `warehouse`, or in a new one if none is given.
    """
    from staymart.plans.warehouse import fresh_warehouse

    wh = warehouse or fresh_warehouse(spark, "current")
    incoming = Inputs(spark, source).listings()
    existing = wh.table("current_listings") if wh.exists("current_listings") else None
    return wh.replace("current_listings", merge_latest_listings(existing, incoming))


def listings_history_scd2(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Merge all snapshots into a listing history table and return it.

    The table lies in `warehouse`, or in a new one if none is given.
    """
    from staymart.plans.warehouse import fresh_warehouse

    wh = warehouse or fresh_warehouse(spark, "history")
    incoming = Inputs(spark, source).listings()
    existing = wh.table("listing_history") if wh.exists("listing_history") else None
    return wh.replace("listing_history", merge_listing_history(existing, incoming)).select(*HISTORY_COLUMNS)


def host_portfolio_summary(spark: SparkSession, source: str) -> DataFrame:
    return host_portfolio(_current(spark, source))


def multi_city_hosts(spark: SparkSession, source: str) -> DataFrame:
    return multi_city(_current(spark, source))


def top_hosts_per_city(spark: SparkSession, source: str) -> DataFrame:
    return top_hosts(_current(spark, source))


def host_concentration_job(spark: SparkSession, source: str) -> DataFrame:
    return host_concentration(_current(spark, source))


def neighbourhood_price_rank_job(spark: SparkSession, source: str) -> DataFrame:
    return neighbourhood_price_rank(_current(spark, source))


def price_by_city_room_type_job(spark: SparkSession, source: str) -> DataFrame:
    return price_by_city_room_type(_current(spark, source))


def price_outliers_job(spark: SparkSession, source: str) -> DataFrame:
    return price_outliers(_current(spark, source))


def minimum_stay_mix_job(spark: SparkSession, source: str) -> DataFrame:
    return minimum_stay_mix(_current(spark, source))


def geo_grid_density_job(spark: SparkSession, source: str) -> DataFrame:
    return geo_grid_density(_current(spark, source))


def neighbourhood_name_collisions_job(spark: SparkSession, source: str) -> DataFrame:
    return neighbourhood_name_collisions(Inputs(spark, source).listings())


def listings_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate every listings row; write accepted rows and a quarantine with reasons."""
    from staymart.session import run_folder

    checked = validate_listings(Inputs(spark, source).listings())
    folder = run_folder(spark, "listings-validation")
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull())
    accepted.write.mode("errorifexists").parquet(f"{folder}/accepted")
    quarantined.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    back = spark.read.parquet(f"{folder}/accepted").withColumn("reason", F.lit(None).cast("string"))
    back = back.unionByName(spark.read.parquet(f"{folder}/quarantine"))
    return back.select("id", "last_scraped", "city", "reason")


def listings_without_calendar_job(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return listings_without_calendar(i.listings(), i.calendar())


def listings_csv_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Write one listings CSV per city and read all of them back by header name."""
    from staymart.session import run_folder
    from staymart.sources import csv_files

    folder = run_folder(spark, "listings-csv")
    csv_files.write_listings_by_city(Inputs(spark, source).listings(), folder)
    return csv_files.read_listings(spark, folder)
