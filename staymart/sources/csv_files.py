"""CSV files exchanged with other tools: listings feeds, parsed reviews and score files.

Dialect of every file: a header row, comma separator, double quote as both quote and
escape character (a quote inside a value is doubled), and fields that may span lines.
Spark binds an explicit CSV schema by position, so readers take the header's column
names and then select and cast each column by name.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTINGS_SCHEMA = [
    ("id", "bigint"), ("name", "string"), ("host_id", "bigint"), ("host_name", "string"),
    ("neighbourhood_group", "string"), ("neighbourhood", "string"), ("latitude", "double"),
    ("longitude", "double"), ("room_type", "string"), ("price", "decimal(12,2)"),
    ("minimum_nights", "int"), ("availability_365", "int"), ("last_scraped", "date"),
]

# Writer and reader options shared by all files: keep outer spaces of values, write
# NULL as an empty unquoted field and an empty string as "".
DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Reading with a NUL character as the null marker makes an empty unquoted field NULL
# while a quoted empty field ("") stays an empty string, as written.
READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", multiline: bool = True) -> DataFrame:
    """All columns as text, named by the header row.

    ``multiline`` allows quoted line breaks but makes every file a single split; turn
    it off for feeds known to hold none (calendars, scores) so large files split.
    """
    return (
        spark.read.options(**DIALECT)
        .option("nullValue", READ_NULL)
        .option("multiLine", str(multiline).lower())
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def bind_by_name(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select the declared columns by header name and cast them to their declared types."""
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in schema])


def write_listings_by_city(listings: DataFrame, folder: str) -> None:
    """One CSV file per city under ``folder/city=<name>/``; the city is not a column in the file.

    A city's rows go to one writer task so that each city is one file, as feeds are delivered.
    """
    cols = [name for name, _ in LISTINGS_SCHEMA]
    (
        listings.select(*cols, "city")
        .repartition("city")
        .write.options(**DIALECT)
        .option("encoding", "UTF-8")
        .partitionBy("city")
        .mode("errorifexists")
        .csv(folder)
    )


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-city listings CSV files back, binding columns by header name; city from the folder."""
    raw = (
        spark.read.options(**DIALECT)
        .option("nullValue", READ_NULL)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .option("basePath", folder)
        .option("recursiveFileLookup", "false")
        .csv(f"{folder}/city=*")
    )
    return bind_by_name(raw, LISTINGS_SCHEMA + [("city", "string")])


CALENDAR_SCHEMA = [
    ("listing_id", "bigint"), ("date", "date"), ("available", "string"), ("price", "string"), ("adjusted_price", "string"),
    ("minimum_nights", "int"), ("maximum_nights", "int"), ("scraped_at", "timestamp_ntz"),
]


def read_city_files(spark: SparkSession, folder: str, suffix: str, schema: list[tuple[str, str]], multiline: bool) -> DataFrame:
    """Feeds that lie side by side as `<City><suffix>`, the city standing only in the file name.

    Every file may have its own columns in its own order; those it lacks are NULL and those
    the schema lacks are dropped. Without ``multiline`` large files are split.
    """
    # One path per city.
    found = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder).select("path").orderBy("path").collect()
    if not found:
        raise FileNotFoundError(f"no file *{suffix} in {folder}")
    feeds = []
    for (path,) in found:
        raw = read_csv(spark, path, multiline=multiline)
        columns = [F.col(f"`{c}`").cast(t).alias(c) if c in raw.columns else F.lit(None).cast(t).alias(c) for c, t in schema]
        feeds.append(raw.select(*columns, F.lit(unquote(path.rsplit("/", 1)[-1].removesuffix(suffix))).alias("city")))
    return reduce(DataFrame.unionByName, feeds)


def read_listings_files(spark: SparkSession, folder: str) -> DataFrame:
    """All cities' listings from files named `<City>Listings.csv`; names may hold line breaks."""
    return read_city_files(spark, folder, "Listings.csv", LISTINGS_SCHEMA, multiline=True)


def read_calendar_files(spark: SparkSession, folder: str) -> DataFrame:
    """All cities' calendars from files named `<City>Calendar.csv`, which hold no free text."""
    return read_city_files(spark, folder, "Calendar.csv", CALENDAR_SCHEMA, multiline=False)


def write_reviews(reviews: DataFrame, folder: str) -> None:
    """Parsed reviews as an ISO-8859-1 CSV folder with every value quoted.

    Characters outside ISO-8859-1 are written as '?'.
    """
    (
        reviews.select("listing_id", "review")
        .write.options(**DIALECT)
        .option("quoteAll", "true")
        .option("encoding", "ISO-8859-1")
        .mode("errorifexists")
        .csv(folder)
    )


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read a parsed-review CSV; a missing listing id (written as a quoted empty value) is NULL."""
    raw = read_csv(spark, folder, encoding="ISO-8859-1", multiline=True)
    return raw.select(F.col("listing_id").try_cast("bigint").alias("listing_id"), F.col("review"))


def write_scores(scores: DataFrame, folder: str) -> None:
    """Listing ids and scores only, with a header; no index column."""
    scores.select("listing_id", "sentiment").write.options(**DIALECT).mode("errorifexists").csv(folder)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read a score file, tolerating an unnamed leading index column."""
    raw = read_csv(spark, folder, multiline=False)
    return bind_by_name(raw, [("listing_id", "bigint"), ("sentiment", "double")])


def read_delivered_reviews(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Reviews of a delivered ISO-8859-1 CSV whose rows may be damaged: listing_id, review.

    Missing fields are NULL. Rows with more than two fields, whose text cannot be told from
    the surplus, are written to the new folder `quarantine` as far as their third field.
    Blank lines give no row. Values hold no line breaks, so large files are split.
    """
    rows = (
        spark.read.options(**DIALECT)
        .options(nullValue=READ_NULL, encoding="ISO-8859-1", lineSep="\n", mode="PERMISSIVE")
        .schema("listing_id string, review string, surplus string")
        .csv(path)
    )
    rows.where("surplus is not null").write.mode("errorifexists").parquet(quarantine)
    return rows.where("surplus is null").select(F.col("listing_id").try_cast("bigint").alias("listing_id"), "review")
