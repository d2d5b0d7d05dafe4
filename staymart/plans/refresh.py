"""Bringing an existing warehouse up to date with new deliveries.

A delivery holds new rows of listings, calendar and review scores. Only listings that it
touches are priced and counted again: their old share of the facts is taken away and their
new one added, on sums that are kept beside the facts. Dimension members keep their ids, and
new ones get the next.

The table `deliveries` is the ledger. Each row names the delivery and the versions of all
tables that held after it. Writing that row is the one step that applies a delivery: a load
that stops before it leaves the warehouse as it was, and one that stops after it only has to
point the tables at the versions named there, which applying the delivery again does.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.plans import dimensions as dims
from staymart.plans.facts import FACT_COLUMNS, FACT_KEYS, keyed_days, listing_sentiment
from staymart.plans.warehouse import TABLES, Warehouse, fresh_warehouse
from staymart.sources.tables import Inputs

#: Sums from which the facts' measures follow.
SUMS = ["days", "available", "known", "price", "priced", "positive", "negative"]
#: Rows as delivered, from which a listing's share of the facts is computed.
LANDED = ("listings", "calendar", "review_scores")


def extended(known: DataFrame | None, rows: DataFrame, build: Callable[[DataFrame], DataFrame], key: str, members: list[str]) -> DataFrame:
    """`known` with the members of `rows` that it lacks; these get the next ids in the order of `build`."""
    if known is None:
        return build(rows)
    same = reduce(lambda a, b: a & b, [F.col(f"new.{m}").eqNullSafe(F.col(f"old.{m}")) for m in members])
    new = build(rows.alias("new").join(known.alias("old"), same, "left_anti"))
    last = known.agg(F.coalesce(F.max(key), F.lit(0)).alias("_last"))
    return known.unionByName(new.join(F.broadcast(last)).withColumn(key, F.col(key) + F.col("_last")).drop("_last"))


def _sums(rows: dict[str, DataFrame], tables: dict[str, DataFrame], sign: int) -> DataFrame:
    """What the given rows add to the facts' sums, or take from them."""
    days = keyed_days(
        rows["listings"], rows["calendar"], listing_sentiment(rows["review_scores"]),
        tables["room_types"], tables["neighbourhoods"], tables["times"],
    )
    return days.groupBy(*FACT_KEYS).agg(
        (sign * F.count("*")).alias("days"),
        (sign * F.coalesce(F.sum("availability_365"), F.lit(0))).alias("available"), (sign * F.count("availability_365")).alias("known"),
        (sign * F.coalesce(F.sum("price"), F.lit(0))).cast("decimal(22,2)").alias("price"), (sign * F.count("price")).alias("priced"),
        (sign * F.sum("positive")).cast("long").alias("positive"), (sign * F.sum("negative")).cast("long").alias("negative"),
    )


def _facts(sums: DataFrame) -> DataFrame:
    return sums.select(
        F.col("days").alias("count"),
        F.when(F.col("known") > 0, F.col("available") / F.col("known")).alias("availability"),
        F.when(F.col("priced") > 0, F.col("price")).alias("price_sum"),
        F.col("positive").alias("positive_review_count"), F.col("negative").alias("negative_review_count"),
        *FACT_KEYS,
    ).select(*FACT_COLUMNS)


def apply_delivery(wh: Warehouse, name: str, delivery: dict[str, DataFrame]) -> DataFrame:
    """Applies new rows of listings, calendar and review_scores to the warehouse; returns the facts.

    The first delivery fills an empty warehouse. A delivery whose name the ledger holds changes
    nothing. Copies count each time, within a delivery and across deliveries.
    """
    ledger = wh.table("deliveries") if wh.exists("deliveries") else None
    # One row per delivery, with one path per table and delivery at most.
    entries = sorted(ledger.collect(), key=lambda r: r["number"]) if ledger is not None else []
    current = dict(entries[-1]["versions"]) if entries else {}
    if name in [e["name"] for e in entries]:
        return _point(wh, current)

    def stored(table: str) -> DataFrame | None:
        return wh.spark.read.format(wh.fmt).load(current[table]) if table in current else None

    paths, landed = {}, {}
    for table in LANDED:
        paths[f"landed_{table}"], landed[table] = wh.write(delivery[table], f"landed_{table}")
    tables = {}
    for table, rows, build, key, members in (
        ("room_types", "listings", dims.room_types, "room_type_id", ["room_type"]),
        ("neighbourhoods", "listings", dims.neighbourhoods, "neighbourhood_id", ["city", "neighbourhood", "neighbourhood_group"]),
        ("times", "calendar", dims.times, "date_id", ["date"]),
    ):
        paths[table], tables[table] = wh.write(extended(stored(table), landed[rows], build, key, members), table)
    paths["price_ranges"] = current.get("price_ranges") or wh.write(dims.price_ranges(wh.spark), "price_ranges")[0]

    if not entries:
        sums = _sums(landed, tables, 1)
    else:
        key_of = {"listings": "id", "calendar": "listing_id", "review_scores": "listing_id"}
        touched = reduce(DataFrame.unionByName, [landed[t].select(F.col(k).alias("touched")) for t, k in key_of.items()]).distinct()
        before = {
            t: wh.spark.read.format(wh.fmt).schema(landed[t].schema).load([e["versions"][f"landed_{t}"] for e in entries]).join(touched, F.col(k) == F.col("touched"), "left_semi")
            for t, k in key_of.items()
        }
        after = {t: before[t].unionByName(landed[t]) for t in LANDED}
        changed = stored("fact_sums").unionByName(_sums(before, tables, -1)).unionByName(_sums(after, tables, 1))
        sums = changed.groupBy(*FACT_KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("days > 0").withColumn("price", F.col("price").cast("decimal(22,2)"))
    paths["fact_sums"], sums = wh.write(sums, "fact_sums")
    paths["facts"], _ = wh.write(_facts(sums), "facts")

    row = wh.spark.createDataFrame([(len(entries) + 1, name, paths)], "number int, name string, versions map<string, string>")
    wh.replace("deliveries", row if ledger is None else ledger.unionByName(row))
    return _point(wh, paths)


def _point(wh: Warehouse, versions: dict[str, str]) -> DataFrame:
    for table in TABLES:
        wh.switch(table, versions[table], wh.spark.read.format(wh.fmt).load(versions[table]))
    return wh.table("facts")


def warehouse_incremental_refresh(spark: SparkSession, source: str, since: datetime.date = datetime.date(2020, 12, 30)) -> DataFrame:
    """Fills a warehouse with what was scraped before `since`, then applies the rest twice; returns the facts."""
    i = Inputs(spark, source)
    old = {"listings": F.col("last_scraped") < F.lit(since), "calendar": F.col("scraped_at") < F.lit(since).cast("timestamp_ntz")}
    first = {"listings": i.listings().where(old["listings"]), "calendar": i.calendar().where(old["calendar"]), "review_scores": i.review_scores()}
    second = {"listings": i.listings().where(~old["listings"]), "calendar": i.calendar().where(~old["calendar"]), "review_scores": i.review_scores().limit(0)}
    wh = fresh_warehouse(spark)
    apply_delivery(wh, "first", first)
    apply_delivery(wh, "second", second)
    return apply_delivery(wh, "second", second)
