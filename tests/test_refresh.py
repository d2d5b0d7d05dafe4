"""Deliveries applied one by one give the facts of a load in one go, with the first ids kept."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from staymart.plans import refresh
from staymart.plans.warehouse import fresh_warehouse, rebuild

DIMENSIONS = {
    "room_types": ("room_type_id", ["room_type"]),
    "neighbourhoods": ("neighbourhood_id", ["city", "neighbourhood", "neighbourhood_group"]),
    "times": ("date_id", ["date"]),
}


def named_facts(wh):
    """Facts with their members' values in place of ids."""
    ids = {t: {r[key]: tuple(r[m] for m in members) for r in wh.table(t).collect()} for t, (key, members) in DIMENSIONS.items()}
    key = [(DIMENSIONS[t][0], ids[t]) for t in DIMENSIONS]
    return sorted((tuple(of.get(r[k]) for k, of in key) + (r["price_range_id"], *r[:5]) for r in wh.table("facts").collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_deliveries_add_up_to_a_full_load(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = {t: spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in refresh.LANDED}
    part = {
        "listings": F.pmod(F.xxhash64("id", "last_scraped"), F.lit(3)), "calendar": F.pmod(F.xxhash64("listing_id", "date", "scraped_at"), F.lit(3)),
        "review_scores": F.pmod(F.xxhash64("_c0"), F.lit(3)),
    }
    wh, known = fresh_warehouse(spark), {}
    for k in range(3):
        delivery = {t: df.where(part[t] == k) for t, df in rows.items()}
        refresh.apply_delivery(wh, f"day {k}", delivery)
        for t, (key, members) in DIMENSIONS.items():
            now = {tuple(r[m] for m in members): r[key] for r in wh.table(t).collect()}
            assert sorted(now.values()) == list(range(1, len(now) + 1))
            assert known.get(t, {}).items() <= now.items()
            known[t] = now
    facts = sorted(wh.table("facts").collect(), key=repr)
    assert sorted(refresh.apply_delivery(wh, "day 1", {}).collect(), key=repr) == facts
    full = fresh_warehouse(spark)
    rebuild(full, rows["listings"], rows["calendar"], scores=rows["review_scores"])
    assert named_facts(wh) == named_facts(full)


def test_job_splits_by_date(spark, sf001):
    got = refresh.warehouse_incremental_refresh(spark, sf001, datetime.date(2020, 12, 30))
    assert got.agg(F.sum("count")).first()[0] > 0
