"""Hand-computed warehouse on a handful of rows, and plan shape of the core jobs."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest

from staymart.catalog import JOBS
from staymart.plans import dimensions as dims
from staymart.plans.facts import facts, listing_sentiment

# Made-up listings: two Berlin flats in one neighbourhood, a Madrid room, a Paris
# "Centro" sharing its name with the Madrid one, and a Paris listing without room type.
LISTINGS = [
    (1, "Berlin", "Moabit", "Mitte", "Entire home/apt", Decimal("60"), 100),
    (2, "Berlin", "Moabit", "Mitte", "Entire home/apt", Decimal("55"), 201),
    (3, "Madrid", "Centro", "Centro", "Private room", Decimal("40"), 0),
    (4, "Paris", "Centro", None, "Private room", Decimal("200"), 365),
    (5, "Paris", "Louvre", None, None, Decimal("80"), 10),
]
CALENDAR = [
    (1, dt.date(2021, 1, 3), "$65.50"),
    (2, dt.date(2021, 1, 3), None),
    (1, dt.date(2021, 1, 4), "$1,250.00"),
    (3, dt.date(2021, 1, 3), "$50.50"),
    (4, dt.date(2021, 1, 3), "$0.00"),
    (99, dt.date(2021, 1, 5), "$10.00"),
]
SCORES = [(1, 0.05), (1, 0.9), (1, -0.05), (2, 0.6), (2, 0.0499), (3, -0.7), (4, 0.0), (99, 0.8)]


@pytest.fixture()
def inputs(spark):
    listings = spark.createDataFrame(
        LISTINGS,
        "id long, city string, neighbourhood string, neighbourhood_group string, room_type string, "
        "price decimal(12,2), availability_365 int",
    )
    calendar = spark.createDataFrame(CALENDAR, "listing_id long, date date, price string")
    scores = spark.createDataFrame(SCORES, "listing_id long, sentiment double")
    return listings, calendar, scores


def test_golden_dimensions(spark, inputs):
    listings, calendar, _ = inputs
    assert [tuple(r) for r in dims.room_types(listings).orderBy("room_type_id").collect()] == [
        (1, "Entire home/apt"), (2, "Private room"), (3, None),
    ]
    assert [tuple(r) for r in dims.neighbourhoods(listings).orderBy("neighbourhood_id").collect()] == [
        (1, "Moabit", "Mitte", "Berlin"), (2, "Centro", "Centro", "Madrid"),
        (3, "Centro", None, "Paris"), (4, "Louvre", None, "Paris"),
    ]
    assert [tuple(r) for r in dims.times(calendar).orderBy("date_id").collect()] == [
        (1, dt.date(2021, 1, 3), 1, 53, 1, 1, 2021),
        (2, dt.date(2021, 1, 4), 2, 1, 1, 1, 2021),
        (3, dt.date(2021, 1, 5), 3, 1, 1, 1, 2021),
    ]
    assert [tuple(r) for r in dims.price_ranges(spark).collect()] == [
        (1, 0, 50), (2, 51, 70), (3, 71, 100), (4, 101, 150), (5, 151, 2147483647),
    ]


def test_golden_facts(spark, inputs):
    listings, calendar, scores = inputs
    got = facts(
        listings, calendar, listing_sentiment(scores),
        dims.room_types(listings), dims.neighbourhoods(listings), dims.times(calendar),
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted([
        (2, 150.5, Decimal("120.50"), 3, 1, 1, 1, 1, 2),
        (1, 100.0, Decimal("1250.00"), 2, 1, 1, 2, 1, 5),
        (1, 0.0, Decimal("50.50"), 0, 1, 2, 1, 2, None),
        (1, 365.0, Decimal("200.00"), 0, 0, 2, 1, 3, 5),
        (1, 10.0, Decimal("80.00"), 0, 0, None, None, 4, 3),
    ], key=repr)


def test_overlapping_bands_are_rejected(spark):
    with pytest.raises(ValueError):
        dims.price_ranges(spark, [(0, 50), (50, 70)])


PYTHON_OR_CROSS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name", ["parse_review_dumps", "score_reviews", "listing_sentiment", "build_facts", "reviews_to_listing_sentiment"]
)
def test_core_plans_stay_in_the_jvm(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "Scan" in plan
    assert not any(op in plan for op in PYTHON_OR_CROSS), plan
