"""Roll-ups from summaries, neighbourhood keywords, price intervals and spellings against plain Python."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from staymart.plans.keywords import keywords, neighbourhood_review_keywords
from staymart.plans.listings import latest_listings
from staymart.plans.spellings import linked_spellings
from staymart.plans.summaries import fact_sketch_rollup
from staymart.plans.warehouse import listing_days_job

from .reference_python import parse, tokens


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rollups_stay_within_their_error(spark, request, tables):
    source = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for r in listing_days_job(spark, source).collect():
        month = r["date"] and r["date"].replace(day=1)
        for key in (("city_month", r["city"], month), ("city", r["city"], None), ("all", None, None)):
            groups[key].append((r["id"], r["price"]))
    got = {(r["level"], r["city"], r["month"]): r for r in fact_sketch_rollup(spark, source).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r, exact = got[key], len({i for i, _ in rows})
        prices = sorted(float(p) for _, p in rows if p is not None)
        assert r["listing_days"] == len(rows) and abs(r["listings"] - exact) <= 0.05 * exact
        for share, found in ((0.5, r["p50"]), (0.9, r["p90"])):
            if not prices:
                assert found is None
                continue
            low, high = bisect_left(prices, found) + 1, bisect_right(prices, found)
            want, slack = math.ceil(share * len(prices)), max(1, 0.02 * len(prices))
            assert low <= high and low - slack <= want <= high + slack


def expected_keywords(reviews, places):
    counts = defaultdict(Counter)
    for listing, text in reviews:
        if listing in places:
            counts[places[listing]].update(t.lower() for t in tokens(text))
    out = {}
    for (city, place), words in counts.items():
        rest = sum((w for (k, p), w in counts.items() if k == city and p != place), Counter())
        c, d, found = sum(words.values()), sum(rest.values()), []
        for token, a in words.items():
            b = rest[token]
            if d and a * d > b * c:
                e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
                found.append((2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), token, a))
        for rank, (score, token, a) in enumerate(sorted(found, key=lambda x: (-round(x[0], 6), x[1].encode()))[:10], 1):
            out[city, place, rank] = (token, a, score)
    return out


def same_keywords(df, want):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}
    assert set(got) == set(want)
    for key, (token, a, score) in want.items():
        assert got[key][:2] == (token, a) and math.isclose(got[key][2], score, rel_tol=1e-9), (key, got[key], want[key])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_keywords_of_stored_reviews(spark, request, tables):
    source = request.getfixturevalue(tables)
    lines = [tuple(r) for r in spark.read.parquet(f"{source}/review_lines.parquet").select("file", "line_no", "line").collect()]
    now = latest_listings(spark.read.parquet(f"{source}/listings.parquet")).collect()
    want = expected_keywords([(i, text) for _, _, i, text in parse(lines)], {r["id"]: (r["city"], r["neighbourhood"]) for r in now})
    same_keywords(neighbourhood_review_keywords(spark, source), want)


def test_keywords_of_small_cities(spark):
    # Invented reviews: city B has one neighbourhood, and words tie.
    places = {1: ("A", "x"), 2: ("A", "y"), 3: ("A", None), 4: ("B", "x")}
    reviews = [(1, "quiet park quiet lake"), (1, None), (2, "loud bar, loud street park"), (3, "far far away"), (4, "only place"), (9, "unknown"), (None, "lost")]
    now = spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, city string, neighbourhood string")
    found = keywords(spark.createDataFrame(reviews, "listing_id long, review string"), now)
    want = expected_keywords(reviews, places)
    assert {k[:2] for k in want} == {("A", "x"), ("A", "y"), ("A", None)}
    same_keywords(found, want)


def test_spellings(spark):
    # Invented members: accents composed and apart, outer spaces of several kinds, groups.
    names = [("A", "Château", None), ("A", "Château ", None), ("A", " Château\n", None), ("A", "Chateau", None), ("A", "château", None), ("A", "Château", "g"), ("A", "Château", "g "), ("B", "Château", None), ("B", None, None), ("B", " ", None)]
    rows = [(i, n, g, c) for i, (c, n, g) in enumerate(names, 1)]
    got = linked_spellings(spark.createDataFrame(rows, "neighbourhood_id long, neighbourhood string, neighbourhood_group string, city string"))
    got = {r["neighbourhood_id"]: (r["main_id"], r["clean_name"]) for r in got.collect()}
    assert [got[i][0] for i in range(1, 11)] == [1, 1, 1, 4, 5, 6, 6, 8, 9, 10]
    assert got[2][1] == "Château" and got[9][1] is None and got[10][1] == ""
