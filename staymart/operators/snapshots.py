"""Current state, change history and change lists over snapshot feeds.

Each operator partitions by the entity key, so the work splits across executors
by key; one key holds only its own snapshots (bounded by the number of scrapes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Rows equal in keys and version are copies of each other in these feeds, so any of them
    may be kept. Applying this to its own output, or to a union with older rows, changes
    nothing, which makes it an upsert. Rows are spread by the first key alone, so that a
    later join or aggregation by it needs no second shuffle; unused columns are not read.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    ranked = df.repartition(keys[0]).withColumn("_place", F.row_number().over(newest))
    return ranked.where("_place = 1").drop("_place")


def _changed(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def consecutive_pairs(df: DataFrame, keys: list[str], order: str, compare: list[str]) -> DataFrame:
    """Pairs of consecutive distinct rows per key (by ``order``) differing in ``compare``.

    Output columns: the keys, ``old_<order>``, ``new_<order>``, and ``old_``/``new_``
    for each compared column. NULLs compare equal to each other.
    """
    distinct = df.select(*keys, order, *compare).distinct()
    w = Window.partitionBy(*keys).orderBy(order)
    prev = distinct.select(
        *keys,
        F.lag(order).over(w).alias(f"old_{order}"),
        F.col(order).alias(f"new_{order}"),
        *[F.lag(c).over(w).alias(f"old_{c}") for c in compare],
        *[F.col(c).alias(f"new_{c}") for c in compare],
    ).filter(F.col(f"old_{order}").isNotNull())
    diff = None
    for c in compare:
        d = _changed(F.col(f"old_{c}"), F.col(f"new_{c}"))
        diff = d if diff is None else (diff | d)
    return prev.filter(diff)


def change_versions(df: DataFrame, key: str, order: str, attributes: list[str]) -> DataFrame:
    """Type-2 versions: per ``key``, rows where ``attributes`` differ from the previous row.

    Rows are the distinct (key, order, attributes) rows ordered by ``order``. Output has
    the key, ``valid_from`` (the version's ``order``), ``valid_to`` (next version's
    ``order`` or NULL), ``is_current`` and the attributes.
    """
    rows = df.select(key, order, *attributes).distinct()
    w = Window.partitionBy(key).orderBy(order)
    starts = None
    for c in attributes:
        d = _changed(F.lag(c).over(w), F.col(c))
        starts = d if starts is None else (starts | d)
    flagged = rows.withColumn("_first", F.row_number().over(w) == 1).withColumn("_starts", starts)
    versions = flagged.filter(F.col("_first") | F.col("_starts"))
    wv = Window.partitionBy(key).orderBy(order)
    return versions.select(
        key,
        F.col(order).alias("valid_from"),
        F.lead(order).over(wv).alias("valid_to"),
        F.lead(order).over(wv).isNull().alias("is_current"),
        *attributes,
    )
