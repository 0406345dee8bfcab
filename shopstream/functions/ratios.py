"""Exact half-up rounding of ratios, done in integers so every engine agrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int, places: int) -> Column:
    """``round_half_up(scale * numerator / denominator, places)``; NULL on a zero divisor.

    Both inputs are non-negative counts.  With ``k = scale * 10^places`` the
    result is ``floor((2*k*n + d) / (2*d)) / 10^places``, computed in integers
    so that 199/200 gives exactly 1.0 and 1/8 gives 0.13.
    """
    unit = 10 ** places
    d = F.nullif(denominator.cast("bigint"), F.lit(0))
    n = numerator.cast("bigint")
    num = F.lit(2 * scale * unit) * n + d
    den = F.lit(2) * d
    quotient = (num - F.pmod(num, den)) / den
    return (quotient / F.lit(unit)).cast("double")


def purchase_rate(purchases: Column, sessions: Column) -> Column:
    """Purchasing sessions over sessions, two places, NULL when there are no sessions."""
    return rounded_ratio(purchases, sessions, 1, 2)


def cart_to_purchase_pct(purchases: Column, carts: Column) -> Column:
    """100 * purchases / carts, one place, 0 when there are no carts."""
    return F.coalesce(rounded_ratio(purchases, carts, 100, 1), F.lit(0.0))
