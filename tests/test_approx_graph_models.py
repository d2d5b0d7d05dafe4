"""Approximate, similarity, graph and model jobs checked against exact or brute-force results."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from staymart.catalog import JOBS
from staymart.functions.money import money_or_null
from staymart.operators.graph import connected_components
from staymart.plans import models
from staymart.plans.calendar import latest_calendar
from staymart.plans.reviews import headers, parse_and_score, parse_dumps
from staymart.functions import review_text as rt


def test_price_quantiles_rank_bounds(spark, sf001):
    got = {r["city"]: r for r in JOBS["approx_price_quantiles"](spark, sf001).collect()}
    cur = latest_calendar(spark.read.parquet(os.path.join(sf001, "calendar.parquet")))
    prices = cur.select("city", money_or_null(F.col("price")).cast("double").alias("p")).where("p > 0")
    by_city = {}
    for r in prices.collect():
        by_city.setdefault(r["city"], []).append(r["p"])
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        values.sort()
        n = len(values)
        assert got[city]["days"] == n
        for q, col in zip([0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]):
            v = got[city][col]
            assert v in values
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_distinct_listings_within_bound(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    h = headers(lines).where("listing_id IS NOT NULL AND review_date IS NOT NULL")
    exact = {(r["city"], r["y"]): (r["n"], r["d"]) for r in h.groupBy("city", F.year("review_date").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("listing_id").alias("d")).collect()}
    got = {(r["city"], r["year"]): (r["reviews"], r["listings"]) for r in JOBS["approx_distinct_reviewed_listings"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.02 * d


def test_top_tokens_heavy_hitters(spark, sf001):
    parsed = parse_dumps(spark.read.parquet(os.path.join(sf001, "review_lines.parquet")))
    counts = {}
    for r in parsed.select(rt.city_of_file(F.col("file")).alias("city"), rt.tokens(F.col("review")).alias("t")).collect():
        c = counts.setdefault(r["city"], {})
        for t in r["t"]:
            c[t] = c.get(t, 0) + 1
    got = {}
    for r in JOBS["approx_top_review_tokens"](spark, sf001).collect():
        got.setdefault(r["city"], {})[r["token"]] = r["occurrences"]
    for city, c in counts.items():
        total = sum(c.values())
        heavy = sum(1 for n in c.values() if n > 0.005 * total)
        assert len(got[city]) <= max(50, heavy)
        for t, n in c.items():
            if n > 0.005 * total:
                assert t in got[city]
        for t, n in got[city].items():
            assert c[t] <= n <= c[t] + 0.001 * total


def test_connected_components_brute_force(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 4), (12, 11), (20, 30), (30, 40), (40, 20)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 10, 20: 20, 30: 20, 40: 20}


def test_recycled_text_components(spark, sf001):
    parsed = parse_dumps(spark.read.parquet(os.path.join(sf001, "review_lines.parquet")))
    groups = {}
    for r in parsed.where("listing_id IS NOT NULL AND review != ''").collect():
        groups.setdefault(r["review"], set()).add(r["listing_id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ids in groups.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = {x: min(m) for m in members.values() if len(m) >= 2 for x in m}
    got = {r["listing_id"]: r["component"] for r in JOBS["review_similarity_components"](spark, sf001).collect()}
    assert got == want


def test_occupancy_forecast_beats_nothing_and_stays_in_range(spark, sf001):
    got = JOBS["occupancy_forecast"](spark, sf001)
    assert got.count() > 0
    assert got.where("forecast_occupancy < 0 OR forecast_occupancy > 1").count() == 0


def test_occupancy_trend_recovers_a_line(spark):
    rows = [("X", "a", f"2021-{m:02d}-01", 0.1 + 0.05 * m) for m in range(1, 7)]
    df = spark.createDataFrame(rows, "city string, neighbourhood string, month string, occupancy double")
    df = df.withColumn("month", F.to_date("month"))
    r = models.occupancy_forecast(df).first()
    assert str(r["month"]) == "2021-07-01"
    assert r["forecast_occupancy"] == pytest.approx(0.45, abs=1e-9)


def test_polarity_rows_parse_reviews_once(spark, capsys):
    # Invented reviews: one with a word of the lexicon, one with a booster only, one without either.
    texts = ["a Lovely flat", "very close", "near a station"]
    lines = [("BerlinReviews_0.txt", k + 1, f"Review {k} of listing {k} on 2020-01-01 : {t}".encode()) for k, t in enumerate(texts)]
    lexicon = spark.createDataFrame([("lovely", 2.5, "word"), ("very", None, "booster")], "token string, valence double, kind string")
    lines = spark.createDataFrame(lines, "file string, line_no int, line binary")
    rows, scans = models.polarity_rows(lines, lexicon), []
    for frame in (rows, parse_and_score(lines, lexicon)):
        frame.explain()
        scans.append(capsys.readouterr().out.count("Scan ExistingRDD[file"))
    assert scans[0] == scans[1] > 0
    assert {r["line_no"]: (r["covered"], r["label"]) for r in rows.collect()} == {1: (True, 2.0), 2: (False, 1.0), 3: (False, 1.0)}


def test_polarity_classifier_held_out_accuracy(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    lexicon = spark.read.parquet(os.path.join(sf001, "lexicon.parquet"))
    rows = models.polarity_rows(lines, lexicon).cache()
    _model, accuracy = models.train_polarity_classifier(rows)
    majority = rows.where("covered").groupBy("label").count().agg(F.max("count")).first()[0] / rows.where("covered").count()
    assert accuracy > majority
    out = JOBS["review_polarity_classifier"](spark, sf001)
    assert set(r["polarity"] for r in out.collect()) <= {"negative", "neutral", "positive"}


def test_price_model_reports_both_splits(spark, sf001):
    got = {r["split"]: r for r in JOBS["price_model_training"](spark, sf001).collect()}
    assert set(got) == {"train", "test"}
    assert got["train"]["rows"] > 0 and got["train"]["rmse"] < got["train"]["baseline_rmse"]


def test_location_clusters_cover_located_listings(spark, sf001):
    out = JOBS["listing_location_clusters"](spark, sf001)
    cur = spark.read.parquet(os.path.join(sf001, "listings.parquet")).groupBy("id").agg(F.max_by("latitude", "last_scraped").alias("la"), F.max_by("longitude", "last_scraped").alias("lo"))
    located = cur.where("NOT (la = 0 AND lo = 0)").count()
    assert out.count() == located
    assert out.groupBy("id").count().where("count > 1").count() == 0
