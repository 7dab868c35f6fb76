"""Column builders for book-row quantities.

Book rows carry the top levels as four NaN-padded arrays. These helpers
turn them into scalar columns that stay inside whole-stage codegen: levels
are read with ``get`` (null past the end) and NaN padding is read as null,
so a missing level can never pass for a price or be summed as a quantity.
Any null input or zero divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level(array: str | Column, i: int) -> Column:
    """Level ``i`` (0-based) of a level array, NaN padding read as null."""
    x = F.get(_col(array), i)
    return F.when(~F.isnan(x), x)


def bid_price(i: int = 0) -> Column:
    return level("bid_prices", i)


def bid_qty(i: int = 0) -> Column:
    return level("bid_quantities", i)


def ask_price(i: int = 0) -> Column:
    return level("ask_prices", i)


def ask_qty(i: int = 0) -> Column:
    return level("ask_quantities", i)


def mid_price() -> Column:
    return (ask_price() + bid_price()) / 2


def microprice() -> Column:
    """Size-weighted mid: (ap*bq + bp*aq) / (bq + aq)."""
    return F.try_divide(ask_price() * bid_qty() + bid_price() * ask_qty(), bid_qty() + ask_qty())


def spread_bps() -> Column:
    """(ap - bp) / mid in basis points."""
    return F.try_divide((ask_price() - bid_price()) * 10000, mid_price())


def top_quantity(array: str | Column, k: int) -> Column:
    """Sum of the real (non-NaN) quantities among the first ``k`` levels.

    Unrolled over ``k`` so the sum stays a plain arithmetic expression.
    """
    total = F.lit(0.0)
    for i in range(k):
        total = total + F.coalesce(level(array, i), F.lit(0.0))
    return total


def book_imbalance(k: int = 1) -> Column:
    """(B - A) / (B + A) over the top ``k`` levels; null when both sides are empty."""
    b = top_quantity("bid_quantities", k)
    a = top_quantity("ask_quantities", k)
    return F.try_divide(b - a, b + a)


def quote_columns() -> dict[str, Column]:
    """Best quotes and the derived mid, microprice and spread of each book row."""
    return {
        "best_bid": bid_price(),
        "best_ask": ask_price(),
        "mid_price": mid_price(),
        "microprice": microprice(),
        "spread_bps": spread_bps(),
    }
