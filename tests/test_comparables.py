"""The nearest comparables against all pairs."""

import math
import os
import random
import statistics

from staymart.plans.comparables import comparable_listing_prices, price_comparison
from staymart.plans.listings import latest_listings


def metres(a, b):
    p, q = math.radians(a["latitude"]), math.radians(b["latitude"])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))


def takes_part(r):
    placed = -90 <= r["latitude"] <= 90 and -180 <= r["longitude"] <= 180 and (r["latitude"], r["longitude"]) != (0, 0)
    return placed and r["room_type"] is not None


def expected(rows):
    out = {}
    for r in rows:
        near = []
        if takes_part(r):
            same = [o for o in rows if o["id"] != r["id"] and takes_part(o) and (o["city"], o["room_type"]) == (r["city"], r["room_type"]) and (o["price"] or 0) > 0]
            near = sorted((metres(r, o), o["id"], float(o["price"])) for o in same)[:5]
        middle = statistics.median(p for *_, p in near) if near else None
        ratio = float(r["price"]) / middle if near and (r["price"] or 0) > 0 else None
        out[r["id"]] = (len(near), middle, near[-1][0] if near else None, ratio)
    return out


def check(df, rows):
    got = {r["id"]: tuple(r)[1:] for r in df.collect()}
    want = expected(rows)
    assert set(got) == set(want)
    for i, w in want.items():
        assert all(a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(got[i], w, strict=True)), (i, got[i], w)


def test_stored_listings(spark, sf001):
    current = latest_listings(spark.read.parquet(os.path.join(sf001, "listings.parquet"))).collect()
    check(comparable_listing_prices(spark, sf001), [r.asDict() for r in current])


def test_remote_tied_and_unplaced_listings(spark):
    rng = random.Random(8)
    places = [(52.5, 13.4)] * 12 + [(52.5 + rng.random() / 50, 13.4 + rng.random() / 50) for _ in range(150)]
    places += [(-89.99, 10.0), (89.0, -170.0), (0.0, 179.999), (0.0, -179.999), (0.0, 0.0), (95.0, 1.0)]
    rows = [
        {"id": i, "city": "X" if i % 7 else "Y", "room_type": rng.choice(["a", "a", "a", "b", None]), "price": rng.choice([None, 0, 10, 20, 35, 80]), "latitude": p, "longitude": q}
        for i, (p, q) in enumerate(places)
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "id long, city string, room_type string, price int, latitude double, longitude double")
    check(price_comparison(df), rows)
