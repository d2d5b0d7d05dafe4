"""Current-state and history merges give the batch result whatever order rows arrive in."""

import os

import pytest
from pyspark.sql import functions as F

from staymart.plans.calendar import latest_calendar, merge_latest_calendar
from staymart.plans.listings import HISTORY_COLUMNS, latest_listings, listing_history, merge_latest_listings, merge_listing_history


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_listing_merges_in_any_order(spark, request, tables):
    listings = spark.read.parquet(os.path.join(request.getfixturevalue(tables), "listings.parquet"))
    cut = listings.agg(F.percentile_approx("last_scraped", 0.5)).first()[0]
    newer, older = listings.where(F.col("last_scraped") > cut), listings.where(F.col("last_scraped") <= cut)
    # Newer snapshots first, older ones arriving late, then everything again.
    state = merge_latest_listings(merge_latest_listings(None, newer), older)
    assert rows(state) == rows(latest_listings(listings))
    assert rows(merge_latest_listings(state, listings)) == rows(latest_listings(listings))
    history = merge_listing_history(merge_listing_history(None, newer), older)
    batch = listing_history(listings)
    assert rows(history.select(*HISTORY_COLUMNS)) == rows(batch.select(*HISTORY_COLUMNS))
    assert rows(merge_listing_history(history, listings).select(*HISTORY_COLUMNS)) == rows(batch.select(*HISTORY_COLUMNS))


def test_late_snapshot_splits_a_version(spark):
    # Made-up snapshots of one listing: price 50 on days 1 and 3, then a late day-2 row at 80.
    schema = ("id long, last_scraped date, price decimal(12,2), availability_365 int, room_type string, "
              "name string, neighbourhood string, host_id long")
    first = spark.createDataFrame([(1, "2021-01-01", 50, 1, "r", "n", "x", 9), (1, "2021-01-03", 50, 1, "r", "n", "x", 9)],
                                  "id long, last_scraped string, price int, availability_365 int, room_type string, name string, neighbourhood string, host_id long")
    late = spark.createDataFrame([(1, "2021-01-02", 80, 1, "r", "n", "x", 9)],
                                 "id long, last_scraped string, price int, availability_365 int, room_type string, name string, neighbourhood string, host_id long")

    def typed(df):
        return df.select(*[F.col(c).cast(t) for c, t in (f.split(" ") for f in schema.split(", "))])

    h = merge_listing_history(merge_listing_history(None, typed(first)), typed(late))
    got = [(str(r["valid_from"]), str(r["valid_to"]), int(r["price"])) for r in h.orderBy("valid_from").collect()]
    assert got == [("2021-01-01", "2021-01-02", 50), ("2021-01-02", "2021-01-03", 80), ("2021-01-03", "None", 50)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_calendar_merge_in_any_order(spark, request, tables):
    cal = spark.read.parquet(os.path.join(request.getfixturevalue(tables), "calendar.parquet"))
    cut = cal.agg(F.percentile_approx("scraped_at", 0.5)).first()[0]
    newer, older = cal.where(F.col("scraped_at") > cut), cal.where(F.col("scraped_at") <= cut)
    state = merge_latest_calendar(merge_latest_calendar(None, newer), older)
    assert rows(state) == rows(latest_calendar(cal))
