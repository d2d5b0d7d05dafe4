"""Reading the text tables and small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words, as a Java regular expression.
GAPS = r"[ \t\n\x0B\f\r]+"


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """A table of the source folder, whatever store the folder lies in."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text, split at white space; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS, -1), "")


def window_steps(size: int) -> list[int]:
    """Offsets at which to pair hashes, again and again, until each covers `size` words."""
    steps, reach = [], 1
    while reach < size:
        steps.append(min(reach, size - reach))
        reach += steps[-1]
    return steps


def pair_hashes(hashes: str, step: int) -> Column:
    """Hashes each element with the one `step` places on.

    At the end of the array that one is missing: such hashes cover fewer words, each
    another number of them, so they equal no other hash of the text.
    """
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once, however often the body refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(hashes: Column, size: int) -> Column:
    """For each element, the hash of the window of `size` elements that starts there.

    One expression that repeats no part of itself, so the optimizer may move it freely.
    """

    def pair(step: int) -> Callable[[Column], Column]:
        return lambda own: F.transform(own, lambda h, i: F.xxhash64(h, F.get(own, i + step)))

    for step in window_steps(size):
        hashes = bind(hashes, pair(step))
    return hashes
