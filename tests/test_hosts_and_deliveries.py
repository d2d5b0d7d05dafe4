"""Host status on the day of a review, merges into a kept warehouse, damaged review files."""

from datetime import date

import pytest

from staymart.plans import hosts, listings
from staymart.plans.warehouse import TABLES, LoadStopped, fresh_warehouse, rebuild
from staymart.session import run_folder
from staymart.sources.csv_files import read_delivered_reviews
from staymart.sources.tables import Inputs


def test_status_on_the_day_of_the_review(spark):
    # Made-up hosts and scores: host 1 gains the badge in April; host 2 has no profile.
    status = spark.createDataFrame(
        [(1, "f", date(2020, 1, 1)), (1, "f", date(2020, 1, 1)), (1, "t", date(2020, 4, 1)), (1, None, date(2020, 7, 1))],
        "host_id long, superhost string, assessed_on date",
    )
    owned = spark.createDataFrame([(10, 1, "Berlin"), (20, 2, "Berlin")], "id long, host_id long, city string")
    scored = spark.createDataFrame(
        [(10, date(2020, 3, 31), -0.5), (10, date(2020, 4, 1), 0.5), (10, date(2020, 4, 1), 0.0), (10, date(2020, 8, 1), 0.2),
         (20, date(2020, 4, 1), 0.4), (10, None, 0.9), (99, date(2020, 4, 1), 0.9)],
        "listing_id long, review_date date, sentiment double",
    )
    got = {r["superhost"]: tuple(r)[2:] for r in hosts.superhost_effect(status, owned, scored).collect()}
    assert got["f"] == (1, 1, -0.5, 0.0, 1.0)
    assert got["t"] == (2, 1, 0.25, 0.5, 0.0)
    assert got[None][:2] == (2, 2) and abs(got[None][2] - 0.3) < 1e-9


def test_second_merge_keeps_the_first(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/listings.parquet")
    half = str(tmp_path / "half")
    for part in (0, 1):
        table.where(f"pmod(hash(id, last_scraped), 2) = {part}").write.parquet(f"{half}{part}/listings.parquet")
    warehouse = fresh_warehouse(spark, "kept")
    for part in (0, 1):
        merged = listings.listings_latest_snapshot(spark, f"{half}{part}", warehouse)
    whole = listings.latest_listings(table)
    assert merged.count() == whole.count() and merged.exceptAll(whole).count() == 0


def test_damaged_review_file(spark, tmp_path):
    # A deliberately damaged file, made up for this test.
    lines = ["listing_id,review", '1,"fine, été "', "2", ',"no id"', '3,"too","long"', '4,"a",""', "", '5,"x","y","z"', '1,"fine, été "']
    (tmp_path / "reviews.csv").write_bytes("\n".join(lines).encode("latin-1"))
    quarantine = run_folder(spark, "damaged")
    got = read_delivered_reviews(spark, str(tmp_path / "reviews.csv"), quarantine)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "fine, été ")] * 2 + [(2, None), (None, "no id")], key=str)
    assert sorted(r["listing_id"] for r in spark.read.parquet(quarantine).collect()) == ["3", "4", "5"]


def test_stopped_rebuild_leaves_the_old_tables(spark, sf001, odd):
    wh, old, new = fresh_warehouse(spark, "stopped"), Inputs(spark, odd), Inputs(spark, sf001)
    rebuild(wh, old.listings(), old.calendar(), scores=old.review_scores())
    before = {t: wh.table(t).count() for t in TABLES}

    def stop(name):
        if name == "facts":
            raise LoadStopped(name)

    with pytest.raises(LoadStopped):
        rebuild(wh, new.listings(), new.calendar(), scores=new.review_scores(), after_table=stop)
    assert {t: wh.table(t).count() for t in TABLES} == before
    facts = rebuild(wh, new.listings(), new.calendar(), scores=new.review_scores())
    assert facts.count() == wh.table("facts").count() != before["facts"]
