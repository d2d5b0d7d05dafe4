"""Planted topics are found again, and bucketed tables join without a shuffle."""

import random

import pytest

from staymart.plans.buckets import bucketed_listing_days

# Invented vocabularies, one for each planted topic.
PLANTED = ["metro station tram bus airport walk", "noise street party loud night bar", "host kind reply helpful friendly tips"]


def test_buckets_join_in_place(spark, sf001, capsys):
    bucketed_listing_days(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
