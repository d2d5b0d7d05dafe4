"""Money parsing and the effective nightly price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"


def money_or_null(text: Column) -> Column:
    """Price text in US format (``$1,250.00``) as decimal(12,2).

    Every ``$`` and ``,`` is deleted first; what remains must be a decimal number
    that fits decimal(12,2), else the result is NULL. ``1.234,50`` reads as 1.23.
    """
    return F.regexp_replace(text, r"[$,]", "").try_cast(MONEY_TYPE)


def parse_money(text: Column) -> Column:
    """Like ``money_or_null`` but a NULL or unreadable price counts as 0."""
    return F.coalesce(money_or_null(text), F.lit(0).cast(MONEY_TYPE))


def effective_price(calendar_price: Column, listing_price: Column) -> Column:
    """The calendar price when it is non-zero, else the listing's advertised price."""
    return F.coalesce(F.nullif(calendar_price, F.lit(0).cast(MONEY_TYPE)), listing_price)
