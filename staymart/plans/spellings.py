"""Neighbourhoods whose names differ only in how they were typed or encoded."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staymart.plans.warehouse import dim_neighbourhoods


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def clean(name: Column) -> Column:
    """A name without outer white space and in Unicode normal form C; case and accents stay.

    Spark has no function for normal forms, so this runs in Python: use it on the members
    of a dimension, not on facts.
    """
    return _composed(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def linked_spellings(neighbourhoods: DataFrame) -> DataFrame:
    """For each dimension member, the smallest id among those that read the same, and the clean name.

    Members are compared within their city, by clean name and clean group; NULL groups
    equal only each other.
    """
    members = neighbourhoods.select("neighbourhood_id", "city", clean(F.col("neighbourhood")).alias("clean_name"), clean(F.col("neighbourhood_group")).alias("_group"))
    same = Window.partitionBy("city", "clean_name", "_group")
    return members.select("neighbourhood_id", F.min("neighbourhood_id").over(same).alias("main_id"), "clean_name")


def neighbourhood_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Links the members of the stored dimension, which stays as it is."""
    return linked_spellings(dim_neighbourhoods(spark, source))
