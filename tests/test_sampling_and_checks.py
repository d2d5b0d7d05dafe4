"""Sampling, integrity checks, restarts and appends of the warehouse."""

import math
import os
from collections import Counter

import pytest

from staymart.catalog import JOBS
from staymart.plans.calendar import sample_listing_days
from staymart.plans.facts import listing_days


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_sample_is_reproducible_sub_multiset(spark, sf001):
    listings = spark.read.parquet(os.path.join(sf001, "listings.parquet"))
    calendar = spark.read.parquet(os.path.join(sf001, "calendar.parquet"))
    population = as_counter(listing_days(listings, calendar))
    n = sum(population.values())
    a = as_counter(sample_listing_days(listings, calendar, 0.01, 42))
    b = as_counter(JOBS["sampled_listing_days"](spark, sf001))
    assert a == b
    assert not (a - population)
    expected, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
    assert abs(sum(a.values()) - expected) <= 5 * sd
    other = as_counter(sample_listing_days(listings, calendar, 0.01, 7))
    assert other != a


def test_integrity_checks_pass(spark, sf001):
    got = {r["check"]: (r["offending"], r["passed"]) for r in JOBS["warehouse_integrity_checks"](spark, sf001).collect()}
    assert got == {
        "fact_keys_resolve": (0, True),
        "dimension_keys_dense": (0, True),
        "count_matches_listing_days": (0, True),
        "price_sum_matches": (0, True),
        "fact_keys_unique": (0, True),
    }


@pytest.mark.parametrize("stop_after", ["room_types", "times", "price_ranges", "facts"])
def test_restart_after_stop_gives_same_tables(spark, sf001, stop_after):
    from staymart.plans.warehouse import warehouse_restart_after_failure

    restarted = as_counter(warehouse_restart_after_failure(spark, sf001, stop_after=stop_after))
    assert restarted == as_counter(JOBS["build_facts"](spark, sf001))


def test_append_twice_doubles_rows(spark, sf001):
    from staymart.plans.facts import facts
    from staymart.plans.warehouse import fresh_warehouse, load_dimensions
    from staymart.plans.facts import listing_sentiment

    once = JOBS["facts_append_load"](spark, sf001)
    base = as_counter(once)
    assert base == as_counter(JOBS["build_facts"](spark, sf001))
    listings = spark.read.parquet(os.path.join(sf001, "listings.parquet"))
    calendar = spark.read.parquet(os.path.join(sf001, "calendar.parquet"))
    scores = spark.read.parquet(os.path.join(sf001, "review_scores.parquet"))
    wh = fresh_warehouse(spark)
    dims = load_dimensions(wh, listings, calendar)
    rows = facts(listings, calendar, listing_sentiment(scores), dims["room_types"], dims["neighbourhoods"], dims["times"])
    wh.create_empty("facts", ", ".join(f"`{c}` {t}" for c, t in [(f.name, f.dataType.simpleString()) for f in rows.schema]))
    wh.append("facts", rows)
    twice = as_counter(wh.append("facts", rows))
    assert twice == Counter({k: 2 * v for k, v in base.items()})


def test_second_rebuild_changes_nothing(spark, sf001):
    from staymart.plans.warehouse import TABLES, fresh_warehouse, rebuild

    listings = spark.read.parquet(os.path.join(sf001, "listings.parquet"))
    calendar = spark.read.parquet(os.path.join(sf001, "calendar.parquet"))
    scores = spark.read.parquet(os.path.join(sf001, "review_scores.parquet"))
    wh = fresh_warehouse(spark)
    rebuild(wh, listings, calendar, scores=scores)
    first = {t: as_counter(wh.table(t)) for t in TABLES}
    rebuild(wh, listings, calendar, scores=scores)
    assert {t: as_counter(wh.table(t)) for t in TABLES} == first
