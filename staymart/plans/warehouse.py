"""The warehouse: five catalog tables loaded from the raw feeds.

Each table write goes to a new folder of its own, and the catalog entry is pointed
at that folder only after the write has committed. A reader therefore sees either
the previous complete version or the new complete version of a table, never a
partial one, and a load that stops midway can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.config import PRICE_BANDS
from staymart.operators.joins import bounded_broadcast
from staymart.plans import dimensions as dims
from staymart.plans.facts import FACT_KEYS, facts, listing_days, listing_sentiment
from staymart.session import run_folder
from staymart.sources.tables import Inputs

TABLES = ("room_types", "neighbourhoods", "times", "price_ranges", "facts")

# Column layout of the legacy table definitions: 32-bit measures, the date and
# weekday held as text, and the ISO week stored in a column named week_of_month.
LEGACY_FACTS_DDL = (
    "count int, availability int, price_sum int, positive_review_count int, "
    "negative_review_count int, room_type_id bigint, date_id bigint, "
    "neighbourhood_id bigint, price_range_id bigint"
)
LEGACY_TIMES_DDL = (
    "date_id bigint, date string, day_of_week string, week_of_month int, "
    "month int, quarter int, year int"
)


class Warehouse:
    """Catalog tables of one warehouse, stored as ORC folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "staymart", fmt: str = "orc"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.fmt = fmt
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def reset(self, tables=TABLES) -> None:
        """Drop the catalog entries of ``tables``; their stored versions stay untouched."""
        for t in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def write(self, df: DataFrame, table: str) -> tuple[str, DataFrame]:
        """Write ``df`` as a new version of ``table``, which readers do not see yet: its path and rows."""
        path = f"{self.root}/{table}/version={uuid.uuid4().hex}"
        df.write.format(self.fmt).mode("errorifexists").save(path)
        return path, self.spark.read.format(self.fmt).schema(df.schema).load(path)

    def switch(self, table: str, path: str, version: DataFrame) -> DataFrame:
        """Point ``table`` at the version that ``write`` returned.

        A table that keeps its columns changes its location in one catalog update, so it
        exists at every moment.
        """
        if self.exists(table) and self.table(table).dtypes == version.dtypes:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.catalog.createTable(f"{self.database}.{table}", path=path, source=self.fmt, schema=version.schema)
        return self.table(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of ``table`` and switch the table to it."""
        return self.switch(table, *self.write(df, table))

    def create_empty(self, table: str, ddl: str) -> DataFrame:
        """Create ``table`` with the given column layout and no rows (replacing it)."""
        path = f"{self.root}/{table}/version={uuid.uuid4().hex}"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({ddl}) USING {self.fmt} LOCATION '{path}'")
        return self.table(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` by column position, as an INSERT INTO does."""
        df.write.insertInto(self.name(table))
        return self.table(table)


def fresh_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """A warehouse in a new folder under the session's shared folder."""
    root = run_folder(spark, purpose)
    return Warehouse(spark, root, database=f"staymart_{uuid.uuid4().hex[:12]}")


def load_dimensions(wh: Warehouse, listings: DataFrame, calendar: DataFrame, bands=PRICE_BANDS) -> dict[str, DataFrame]:
    """Write the four dimension tables and return them as read back from storage."""
    return {
        "room_types": wh.replace("room_types", dims.room_types(listings)),
        "neighbourhoods": wh.replace("neighbourhoods", dims.neighbourhoods(listings)),
        "times": wh.replace("times", dims.times(calendar)),
        "price_ranges": wh.replace("price_ranges", dims.price_ranges(wh.spark, bands)),
    }


def rebuild(
    wh: Warehouse,
    listings: DataFrame,
    calendar: DataFrame,
    scores: DataFrame | None = None,
    sentiment: DataFrame | None = None,
    bands=PRICE_BANDS,
    after_table: Callable[[str], None] | None = None,
) -> DataFrame:
    """Reload all five tables from the raw feeds; return the facts table.

    Review polarity comes either from delivered ``scores`` or from per-listing
    ``sentiment`` counts computed elsewhere. The facts are keyed against the
    dimension rows written in this same run, read back from storage. Every table is
    recomputed from the input, so a second run, or a run after a stopped one,
    leaves the same five tables. All new versions are written before the first table is
    switched, so a load that stops while writing leaves the old tables readable.
    ``after_table`` is called with each table name once its new version is written.
    """
    if sentiment is None:
        if scores is None:
            raise ValueError("either scores or sentiment is needed")
        sentiment = listing_sentiment(scores)
    notify = after_table or (lambda _name: None)
    paths, written = {}, {}
    for name, build in (
        ("room_types", lambda: dims.room_types(listings)),
        ("neighbourhoods", lambda: dims.neighbourhoods(listings)),
        ("times", lambda: dims.times(calendar)),
        ("price_ranges", lambda: dims.price_ranges(wh.spark, bands)),
    ):
        paths[name], written[name] = wh.write(build(), name)
        notify(name)
    fact_rows = facts(
        listings, calendar, sentiment,
        written["room_types"], written["neighbourhoods"], written["times"], bands,
    )
    paths["facts"], written["facts"] = wh.write(fact_rows, "facts")
    notify("facts")
    for name, version in written.items():
        wh.switch(name, paths[name], version)
    return wh.table("facts")


def stored_facts_layout(fact_rows: DataFrame) -> DataFrame:
    """Facts converted to the legacy 32-bit layout.

    Mean availability and price total are truncated toward zero; a value beyond the
    int range fails the job (ANSI cast) instead of wrapping around.
    """
    return fact_rows.select(
        F.col("count").cast("int").alias("count"),
        F.col("availability").cast("int").alias("availability"),
        F.col("price_sum").cast("int").alias("price_sum"),
        F.col("positive_review_count").cast("int").alias("positive_review_count"),
        F.col("negative_review_count").cast("int").alias("negative_review_count"),
        "room_type_id", "date_id", "neighbourhood_id", "price_range_id",
    )


def stored_times_layout(times: DataFrame) -> DataFrame:
    """The date dimension in the legacy layout: text date and weekday, ISO week as week_of_month."""
    return times.select(
        "date_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("day_of_week").cast("string").alias("day_of_week"),
        F.col("week").alias("week_of_month"),
        "month", "quarter", "year",
    )


def integrity_checks(wh: Warehouse, listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Invariants of a loaded warehouse, one row per check with its offending count.

    fact_keys_resolve: non-NULL fact keys absent from their dimension.
    dimension_keys_dense: dimension ids that break the sequence 1..n.
    count_matches_listing_days: |sum(count) - number of listing-days|.
    price_sum_matches: 1 when the facts' price total differs from the listing-days'.
    fact_keys_unique: key combinations that occur more than once.
    """
    spark = wh.spark
    f = wh.table("facts")
    dim_keys = {
        "room_types": "room_type_id",
        "neighbourhoods": "neighbourhood_id",
        "times": "date_id",
        "price_ranges": "price_range_id",
    }
    unresolved = None
    dense = None
    for table, key in dim_keys.items():
        d = wh.table(table).select(F.col(key).alias("_k"))
        missing = f.where(F.col(key).isNotNull()).join(d, f[key] == d["_k"], "left_anti").agg(F.count(F.lit(1)).alias("n"))
        unresolved = missing if unresolved is None else unresolved.union(missing)
        stats = wh.table(table).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct"),
            F.min(key).alias("lo"),
            F.max(key).alias("hi"),
            F.count_if(F.col(key).isNull()).alias("nulls"),
        )
        # Offending ids: duplicates and NULLs, plus ids missing from or beyond 1..n.
        bad = stats.select(
            (
                (F.col("rows") - F.col("distinct") - F.col("nulls"))
                + F.col("nulls")
                + F.when(F.col("rows") == 0, F.lit(0)).otherwise(
                    F.abs(F.coalesce(F.col("hi"), F.lit(0)) - F.col("rows"))
                    + F.abs(F.coalesce(F.col("lo"), F.lit(1)) - F.lit(1))
                )
            ).cast("long").alias("n")
        )
        dense = bad if dense is None else dense.union(bad)
    # Both totals in one two-row relation, folded into one row without a join.
    totals = (
        listing_days(listings, calendar)
        .select(F.lit(1).alias("n"), F.col("price").alias("dp"), F.lit(0).alias("c"), F.lit(None).cast("decimal(22,2)").alias("fp"))
        .unionByName(f.select(F.lit(0).alias("n"), F.lit(None).cast("decimal(12,2)").alias("dp"), F.col("count").alias("c"), F.col("price_sum").alias("fp")))
        .agg(F.sum("n").alias("n"), F.sum("dp").alias("dp"), F.sum("c").alias("c"), F.sum("fp").alias("fp"))
    )
    count_diff = totals.select(F.abs(F.coalesce(F.col("c"), F.lit(0)) - F.col("n")).cast("long").alias("n"))
    price_diff = totals.select(
        F.when(F.coalesce(F.col("dp"), F.lit(0)) == F.coalesce(F.col("fp"), F.lit(0)), 0).otherwise(1).cast("long").alias("n")
    )
    dup = f.groupBy(*FACT_KEYS).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).cast("long").alias("n"))
    parts = [
        ("fact_keys_resolve", unresolved.agg(F.sum("n").cast("long").alias("n"))),
        ("dimension_keys_dense", dense.agg(F.sum("n").cast("long").alias("n"))),
        ("count_matches_listing_days", count_diff),
        ("price_sum_matches", price_diff),
        ("fact_keys_unique", dup),
    ]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("offending"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("offending") == 0)


# Jobs over a source folder --------------------------------------------------------


def _inputs(spark: SparkSession, source: str) -> Inputs:
    return Inputs(spark, source)


def dim_room_types(spark: SparkSession, source: str) -> DataFrame:
    """Build and store the room type dimension."""
    wh = fresh_warehouse(spark)
    return wh.replace("room_types", dims.room_types(_inputs(spark, source).listings()))


def dim_neighbourhoods(spark: SparkSession, source: str) -> DataFrame:
    """Build and store the neighbourhood dimension."""
    wh = fresh_warehouse(spark)
    return wh.replace("neighbourhoods", dims.neighbourhoods(_inputs(spark, source).listings()))


def dim_times(spark: SparkSession, source: str) -> DataFrame:
    """Build and store the date dimension."""
    wh = fresh_warehouse(spark)
    return wh.replace("times", dims.times(_inputs(spark, source).calendar()))


def dim_price_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Build and store the price band dimension."""
    wh = fresh_warehouse(spark)
    return wh.replace("price_ranges", dims.price_ranges(spark))


def listing_sentiment_job(spark: SparkSession, source: str) -> DataFrame:
    """Per-listing positive and negative counts from the delivered scores."""
    return listing_sentiment(_inputs(spark, source).review_scores())


def listing_days_job(spark: SparkSession, source: str) -> DataFrame:
    """Listing-days with their effective nightly price."""
    i = _inputs(spark, source)
    return listing_days(i.listings(), i.calendar())


def build_facts(spark: SparkSession, source: str) -> DataFrame:
    """Load the four dimensions, then build and store the facts; returns the facts table."""
    i = _inputs(spark, source)
    wh = fresh_warehouse(spark)
    return rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores())


def warehouse_full_rebuild(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild all five tables twice in the same warehouse and return the facts.

    The second run proves the load is repeatable: it resets and rewrites every table
    from the same input and must leave the same rows.
    """
    i = _inputs(spark, source)
    wh = fresh_warehouse(spark)
    rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores())
    return rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores())


class LoadStopped(RuntimeError):
    """Raised to stop a load between two table writes."""


def warehouse_restart_after_failure(spark: SparkSession, source: str, stop_after: str = "times") -> DataFrame:
    """Stop a rebuild after ``stop_after`` is written, then run it again to completion.

    Tables are replaced atomically, so the stopped run leaves only complete tables
    behind, and the rerun recomputes every table from the input.
    """
    i = _inputs(spark, source)
    wh = fresh_warehouse(spark)

    def stop(name: str) -> None:
        if name == stop_after:
            raise LoadStopped(name)

    try:
        rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores(), after_table=stop)
    except LoadStopped:
        pass
    return rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores())


def facts_append_load(spark: SparkSession, source: str) -> DataFrame:
    """Append freshly built facts to an empty facts table by column position."""
    i = _inputs(spark, source)
    wh = fresh_warehouse(spark)
    written = load_dimensions(wh, i.listings(), i.calendar())
    rows = facts(
        i.listings(), i.calendar(), listing_sentiment(i.review_scores()),
        written["room_types"], written["neighbourhoods"], written["times"],
    )
    wh.create_empty("facts", ", ".join(f"`{c}` {t}" for c, t in _fact_types()))
    return wh.append("facts", rows)


def _fact_types():
    return [
        ("count", "bigint"), ("availability", "double"), ("price_sum", "decimal(22,2)"),
        ("positive_review_count", "bigint"), ("negative_review_count", "bigint"),
        ("room_type_id", "bigint"), ("date_id", "bigint"), ("neighbourhood_id", "bigint"),
        ("price_range_id", "bigint"),
    ]


def facts_stored_layout(spark: SparkSession, source: str) -> DataFrame:
    """Build the facts and insert them into a table with the legacy 32-bit layout."""
    f = build_facts(spark, source)
    wh = fresh_warehouse(spark, "legacy")
    wh.create_empty("facts", LEGACY_FACTS_DDL)
    return wh.append("facts", stored_facts_layout(f))


def times_stored_layout(spark: SparkSession, source: str) -> DataFrame:
    """Build the date dimension and insert it into the legacy times table."""
    t = dims.times(_inputs(spark, source).calendar())
    wh = fresh_warehouse(spark, "legacy")
    wh.create_empty("times", LEGACY_TIMES_DDL)
    return wh.append("times", stored_times_layout(t))


def warehouse_integrity_checks(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the warehouse, then report its invariants."""
    i = _inputs(spark, source)
    wh = fresh_warehouse(spark)
    rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores())
    return integrity_checks(wh, i.listings(), i.calendar())


def rollup_city_month(fact_rows: DataFrame, neighbourhoods: DataFrame, times: DataFrame) -> DataFrame:
    """Facts rolled up to city and month.

    ``count`` and ``price_sum`` add up; ``availability`` is a mean per fact row, so it
    is weighted by the row's ``count``; review counts are per-listing totals repeated
    on every date and are not summed across dates.
    """
    nb = bounded_broadcast(neighbourhoods.select(F.col("neighbourhood_id").alias("_nid"), "city"))
    tm = bounded_broadcast(times.select(F.col("date_id").alias("_did"), "year", "month"))
    j = fact_rows.join(nb, fact_rows["neighbourhood_id"] == nb["_nid"], "left").join(
        tm, fact_rows["date_id"] == tm["_did"], "left"
    )
    has = F.col("availability").isNotNull()
    out = j.groupBy("city", "year", "month").agg(
        F.sum("count").alias("listing_days"),
        F.sum(F.when(has, F.col("availability") * F.col("count"))).alias("_w"),
        F.sum(F.when(has, F.col("count"))).alias("_n"),
        F.sum("price_sum").cast("decimal(32,2)").alias("price_sum"),
    )
    return out.select("city", "year", "month", "listing_days", (F.col("_w") / F.col("_n")).alias("availability"), "price_sum")


def cube_city_room_band(fact_rows: DataFrame, neighbourhoods: DataFrame, room_types: DataFrame) -> DataFrame:
    """Listing-days and revenue for every combination of city, room type and price band.

    ``grouping_id`` bit 2 marks city rolled up, bit 1 room type, bit 0 price band, so a
    subtotal row is told apart from a group whose member is NULL.
    """
    nb = bounded_broadcast(neighbourhoods.select(F.col("neighbourhood_id").alias("_nid"), "city"))
    rt = bounded_broadcast(room_types.select(F.col("room_type_id").alias("_rid"), "room_type"))
    j = fact_rows.join(nb, fact_rows["neighbourhood_id"] == nb["_nid"], "left").join(
        rt, fact_rows["room_type_id"] == rt["_rid"], "left"
    )
    return j.cube("city", "room_type", "price_range_id").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("count").alias("listing_days"),
        F.sum("price_sum").cast("decimal(32,2)").alias("price_sum"),
    ).select("city", "room_type", "price_range_id", "grouping_id", "listing_days", "price_sum")


def facts_rollup_city_month(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the warehouse, then roll the facts up to city and month."""
    i = _inputs(spark, source)
    wh = fresh_warehouse(spark)
    f = rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores())
    return rollup_city_month(f, wh.table("neighbourhoods"), wh.table("times"))


def facts_cube_city_room_band(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the warehouse, then cube the facts over city, room type and price band."""
    i = _inputs(spark, source)
    wh = fresh_warehouse(spark)
    f = rebuild(wh, i.listings(), i.calendar(), scores=i.review_scores())
    return cube_city_room_band(f, wh.table("neighbourhoods"), wh.table("room_types"))
