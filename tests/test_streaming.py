"""Streams end in the same state as the batch jobs, whatever the arrival order and restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staymart.catalog import JOBS
from staymart.functions import review_text as rt
from staymart.plans.facts import listing_sentiment
from staymart.plans.reviews import parse_dumps


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land_in_pieces(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` files, newest rows first, so older rows arrive late."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(F.col(order_col).desc())))
    for i in range(1, pieces + 1):
        part = ranked.where(F.col("_piece") == i).drop("_piece")
        part.coalesce(1).write.parquet(f"{folder}/piece={i:03d}")
    return [f"{folder}/piece={i:03d}" for i in range(1, pieces + 1)]


def scrapes(spark, *days_and_prices):
    rows = ", ".join(f"(1L, DATE'2024-05-01', TIMESTAMP_NTZ'2024-01-{day} 00:00:00', '${price}')" for day, price in days_and_prices)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(listing_id, date, scraped_at, price)")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_listing_sentiment_counts(spark, request, tables):
    source = request.getfixturevalue(tables)
    got = JOBS["stream_listing_sentiment_counts"](spark, source)
    expected = listing_sentiment(spark.read.parquet(os.path.join(source, "review_scores.parquet")))
    assert rows(got.select("listing_id", "sentiment_positive", "sentiment_negative")) == rows(expected)


@pytest.mark.parametrize("parts", [1, 5])
def test_review_volume_counts_every_review(spark, sf001, tmp_path, parts):
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    source = str(tmp_path)
    # A table may be a folder of part files; whole dumps lie in one of them.
    lines.repartition(parts, "file").write.parquet(f"{source}/review_lines.parquet")
    got = {(r["city"], r["week_start"]): r["reviews"] for r in JOBS["stream_review_volume_windows"](spark, source).collect()}
    text = rt.decode_latin1(F.col("line"))
    heads = lines.where(rt.is_header(text) & rt.header_listing_id(text).isNotNull() & rt.header_date(text).isNotNull())
    days = heads.groupBy(rt.city_of_file(F.col("file")).alias("city"), F.date_trunc("week", rt.header_date(text)).cast("date").alias("week"))
    assert got == {(r["city"], r["week"]): r["count"] for r in days.count().collect()}
