"""Runs of repeated words against plain Python, on invented texts."""

import random

import pytest

from staymart.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def expected(words, least):
    """Every stretch with each period, of which the smallest period of a stretch counts."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(least, 2 * period):
                best.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in best.items())


def invented(rng):
    kinds, n = rng.choice([1, 2, 3, 5, 30]), rng.randint(0, 120)
    words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
    if n and rng.random() < 0.5:
        start = rng.randrange(n)
        period = rng.randint(1, (n - start) // 2 + 1)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("least", [12, 5, 2])
def test_runs_equal_brute_force(spark, least):
    rng = random.Random(least)
    texts = [invented(rng) for _ in range(600)]
    rows = [(i, rng.choice([" ", "\n", "  "]).join(t), "clash", 1) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(4), least).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(texts):
        want = expected(words, least)
        assert [tuple(r) for r in got[i]["runs"]] == want
        again = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i]["n_words"] == len(words)
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in again)


def test_odd_rows(spark):
    very_long = "ring " * 300_000
    rows = [(1, None, "", 1), (2, "", "", 1), (3, " \n ", "", 1), (4, very_long, "", 1), (5, "é ß " * 6, "", 1), (5, "é ß " * 6, "", 1), (None, "x", "", 1)]
    got = sorted(((r["doc_id"] or 0), r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [
        (0, 1, [], "x"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 300_000, [(0, 300_000, 1)], "ring"),
        (5, 12, [(0, 12, 2)], "é ß"), (5, 12, [(0, 12, 2)], "é ß"),
    ]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
