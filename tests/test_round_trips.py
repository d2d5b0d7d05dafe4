"""File round trips give back exactly the rows that were written."""

import os

import pytest
from pyspark.sql import functions as F

from staymart.catalog import JOBS
from staymart.functions.review_text import decode_latin1


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_listings_csv(spark, request, tables):
    source = request.getfixturevalue(tables)
    original = spark.read.parquet(os.path.join(source, "listings.parquet"))
    back = JOBS["listings_csv_roundtrip"](spark, source)
    assert back.columns == original.columns
    assert rows(back) == rows(original)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_review_dump_text(spark, request, tables):
    source = request.getfixturevalue(tables)
    original = spark.read.parquet(os.path.join(source, "review_lines.parquet"))
    back = JOBS["review_dump_text_roundtrip"](spark, source)
    expected = original.select("file", "line_no", decode_latin1(F.col("line")).alias("line"))
    assert rows(back) == rows(expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scores_csv(spark, request, tables):
    source = request.getfixturevalue(tables)
    original = spark.read.parquet(os.path.join(source, "review_scores.parquet")).select("listing_id", "sentiment")
    assert rows(JOBS["scores_csv_export"](spark, source)) == rows(original)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_review_csv_export(spark, request, tables):
    source = request.getfixturevalue(tables)
    parsed = JOBS["parse_review_dumps"](spark, source)
    back = JOBS["review_csv_export"](spark, source)
    # Characters outside ISO-8859-1 come back as '?'.
    expected = parsed.select("listing_id", F.decode(F.encode("review", "ISO-8859-1"), "ISO-8859-1").alias("review"))
    assert rows(back) == rows(expected)
