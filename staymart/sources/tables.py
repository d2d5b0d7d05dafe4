"""Raw input tables of the mart, one Parquet dataset per table under a source folder.

| table         | grain                                                   |
| ------------- | ------------------------------------------------------- |
| listings      | one row per listing per snapshot, all cities            |
| calendar      | one row per listing, day and scrape, all cities         |
| review_lines  | one row per line of the guest-review dump files         |
| review_scores | one row per review scored by an earlier scoring run     |
| hosts         | one row per host and quarterly assessment               |
| lexicon       | the sentiment lexicon, one row per token                |

Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listings", "calendar", "review_lines", "review_scores", "hosts", "lexicon")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


class Inputs:
    """The raw tables of one source folder, read on demand."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def listings(self) -> DataFrame:
        return read_table(self.spark, self.source, "listings")

    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.source, "calendar")

    def review_lines(self) -> DataFrame:
        return read_table(self.spark, self.source, "review_lines")

    def review_scores(self) -> DataFrame:
        return read_table(self.spark, self.source, "review_scores")

    def lexicon(self) -> DataFrame:
        return read_table(self.spark, self.source, "lexicon")

    def hosts(self) -> DataFrame:
        return read_table(self.spark, self.source, "hosts")
