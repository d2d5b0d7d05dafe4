"""Edge cases of review tokens, and components of long chains."""

import time

from pyspark.sql import functions as F

from staymart.functions.review_text import raw_tokens
from staymart.operators.graph import connected_components


def test_outer_punctuation_never_counts_as_a_letter(spark):
    # Made-up texts; the last is one long run of dashes.
    texts = ["(a #1 -a- not (ok) a.b 'tis", "-" * 30_000 + " end"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    start = time.perf_counter()
    got = [r[0] for r in df.select(raw_tokens(F.col("t"))).collect()]
    assert got == [["not", "ok", "a.b", "tis"], ["end"]]
    assert time.perf_counter() - start < 10


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(None, 3)], "src long, dst long")
    got = connected_components(edges).collect()
    assert len(got) == 301 and {r["component"] for r in got} == {0}
