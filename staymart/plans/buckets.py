"""Listings and calendar stored in buckets by listing, so that joining them moves no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.facts import listing_days
from staymart.plans.warehouse import Warehouse, fresh_warehouse
from staymart.sources.tables import Inputs

#: Both tables need the same number. Choose it so that a bucket of the calendar fits a task.
BUCKETS = 64


def store_in_buckets(wh: Warehouse, table: str, rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Stores `rows` as a new table of the warehouse, one sorted file for each bucket of `key`."""
    path = f"{wh.root}/{table}"
    writer = rows.repartition(buckets, key).write.format(wh.fmt).bucketBy(buckets, key).sortBy(key)
    writer.option("path", path).saveAsTable(f"{wh.database}.{table}")
    return wh.table(table)


def co_located_listing_days(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Listing-days of two bucketed tables: each task joins one bucket of both.

    The hint keeps Spark from sending one side to all tasks, which would be no gain here.
    """
    return listing_days(listings, calendar.hint("merge"))


def bucketed_listing_days(spark: SparkSession, source: str) -> DataFrame:
    """Stores both tables in buckets once and pairs listings with their calendar days."""
    i, wh = Inputs(spark, source), fresh_warehouse(spark, "bucketed")
    listings = store_in_buckets(wh, "listings", i.listings(), "id")
    return co_located_listing_days(listings, store_in_buckets(wh, "calendar", i.calendar(), "listing_id"))
