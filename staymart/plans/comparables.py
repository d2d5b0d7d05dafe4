"""Each listing's price against those of its nearest similar listings.

The search is exact. Positions are points on the unit sphere, which a grid of cubes divides.
A listing looks at its own cube and those around it, which hold everything within an edge's
length. If the nearest found lie within that length, none can be missing; otherwise the
search is repeated for that listing with larger cubes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.plans.listings import latest_listings
from staymart.session import cut_lineage
from staymart.sources.tables import Inputs

EARTH_M = 6_371_000
#: Edge of the first cubes in metres, and how much larger the next ones are.
FIRST_M, GROWTH = 50, 4


def _metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in whole metres."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.round(2 * EARTH_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))).cast("long")


def nearest_comparables(current: DataFrame, count: int = 5) -> DataFrame:
    """(id, other, other_price, metres): the `count` nearest comparables of every listing that has any.

    Comparables are other listings of the same city and room type with a positive price.
    Listings without room type or with an impossible position, (0, 0) included, take no part.
    Ties go to the smaller id.
    """
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    group = ["city", "room_type"]
    points = current.where(placed & F.col("room_type").isNotNull()).select(
        "id", *group, "latitude", "longitude", "price",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    points = cut_lineage(points)
    # Of many listings at one place, only the first can be among the nearest of any.
    spot = Window.partitionBy(*group, "latitude", "longitude").orderBy("id")
    offers = cut_lineage(points.where("price > 0").withColumn("_n", F.row_number().over(spot)).where(F.col("_n") <= count + 1).drop("_n"))

    found, open_, edge = [], points, FIRST_M / EARTH_M
    while True:
        last = edge >= 2
        cube = [F.floor(F.col(c) / edge).alias(f"c{c}") for c in "xyz"]
        around = [F.explode(F.sequence(F.floor(F.col(c) / edge) - 1, F.floor(F.col(c) / edge) + 1)).alias(f"c{c}") for c in "xyz"]
        near = open_
        for column in around:
            near = near.select("*", column)
        near = near.select("id", *group, "latitude", "longitude", "cx", "cy", "cz")
        other = offers.select(F.col("id").alias("other"), *group, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("price").alias("other_price"), *cube)
        pairs = near.join(other, [*group, "cx", "cy", "cz"]).where("id != other")
        pairs = pairs.select("id", "other", "other_price", _metres(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("metres"))
        pairs = pairs.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("metres", "other"))).where(F.col("place") <= count)
        # A comparable outside the cubes is at least this far away.
        reach = math.floor(2 * EARTH_M * math.asin(min(1.0, edge / 2)))
        sure = F.count_if(F.col("metres") < reach).over(Window.partitionBy("id")) >= count
        pairs = cut_lineage(pairs.withColumn("sure", F.lit(True) if last else sure).where("sure").select("id", "other", "other_price", "metres"))
        found.append(pairs)
        if last:
            break
        open_ = cut_lineage(open_.join(pairs.select("id").distinct(), "id", "left_anti"))
        if open_.isEmpty():
            break
        edge *= GROWTH
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def price_comparison(current: DataFrame) -> DataFrame:
    """One row per listing: how its price compares with the median of its nearest comparables."""
    near = nearest_comparables(current).groupBy(F.col("id").alias("_id")).agg(
        F.count("*").cast("int").alias("n"), F.median(F.col("other_price").cast("double")).alias("median_price"), F.max("metres").alias("farthest_m")
    )
    price = F.when(F.col("price") > 0, F.col("price").cast("double"))
    return current.select("id", "price").join(near, F.col("id") == F.col("_id"), "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("comparables"), "median_price", "farthest_m", (price / F.col("median_price")).alias("ratio")
    )


def comparable_listing_prices(spark: SparkSession, source: str) -> DataFrame:
    return price_comparison(cut_lineage(latest_listings(Inputs(spark, source).listings()).select("id", "city", "room_type", "price", "latitude", "longitude")))
