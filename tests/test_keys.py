"""Dense keys do not depend on how the members are partitioned."""

import pytest
from pyspark.sql import functions as F

from staymart.operators.keys import with_dense_key


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_dense_keys_follow_order(spark, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        # Made-up members: mixed case, outer spaces, accents and a NULL.
        values = ["b", "a", None, "B", " a", "é", "z", "ab", "a "] + [f"m{i:03d}" for i in range(200)]
        df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
        expected = sorted((v for v in values if v is not None), key=lambda s: s.encode("utf-8")) + [None]
        got = [(r["k"], r["v"]) for r in with_dense_key(df, "k", [F.col("v").asc_nulls_last()]).orderBy("k").collect()]
        assert [k for k, _ in got] == list(range(1, len(values) + 1))
        assert [v for _, v in got] == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
