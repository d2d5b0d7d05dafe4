"""Dense surrogate keys for dimension members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.session import cut_lineage


def with_dense_key(members: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Number the rows of ``members`` 1, 2, ... in ``order`` without a single-task step.

    Distributed numbering: a global sort range-partitions the members, each row takes
    its position inside its sorted partition, and a per-partition count (one row per
    partition) gives each partition its offset. The sorted rows are checkpointed first
    so that positions are fixed before they are counted. Keys depend only on the
    member values, so a rebuild on the same input repeats them.
    """
    ranked = cut_lineage(members.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    sizes = ranked.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per sorted partition: bounded by the partition count.
    numbered = ranked.join(F.broadcast(offsets), part == F.col("_p"))
    position = F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    return numbered.withColumn(key, position.cast("long")).drop("_mid", "_p", "_first", "_offset")
