"""Exact arithmetic for money, rates and means.

Sums of doubles depend on the order rows arrive in, so totals are summed as
decimals, which are exact under any partitioning.  Means and ratios are then
rounded half to even on the exact quotient, as decimal ``bround`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for values stored with 2 places (money) and 4 places (rates).
MONEY = "decimal(22,2)"
RATE = "decimal(22,4)"
# Prices and rates enter sums with this many places, more than they are stored with, so that only results are rounded.
PRICE_PLACES, RATE_PLACES = 6, 8
# Exact sums are cast to this many integer digits before division, which
# leaves 18 fractional digits in the quotient: ample for an exact half-even.
_SUM_INT_DIGITS = 20


def nan_to_null(c: Column) -> Column:
    """NaN and infinities become null, so they are skipped like missing values."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_decimal(c: Column, places: int) -> Column:
    """A double with a stated number of places as an exact decimal; NaN becomes null."""
    return nan_to_null(c).cast(f"decimal({_SUM_INT_DIGITS + places},{places})")


def exact_sum(c: Column, places: int) -> Column:
    """Sum of a decimal column as decimal; null when every value is null."""
    return F.sum(c.cast(f"decimal({_SUM_INT_DIGITS + places},{places})"))


def half_even(c: Column, places: int) -> Column:
    """Round an exact decimal half to even and return a double."""
    return F.bround(c, places).cast("double") + F.lit(0.0)


def ratio_half_even(num: Column, den: Column, places: int, num_places: int = 0) -> Column:
    """num / den rounded half to even on the exact quotient; null when den is 0 or null."""
    n = num.cast(f"decimal({_SUM_INT_DIGITS + num_places},{num_places})")
    d = den.cast("decimal(19,0)")
    return F.when(d != 0, half_even(n / d, places))


def ratio_decimal_half_even(num: Column, den: Column, places: int, num_places: int) -> Column:
    """Ratio of two exact decimals rounded half to even; null when den is 0 or null."""
    n = num.cast(f"decimal({_SUM_INT_DIGITS + num_places},{num_places})")
    d = den.cast(f"decimal({_SUM_INT_DIGITS + num_places},{num_places})")
    return F.when(d != 0, F.bround(n / d, places).cast("double") + F.lit(0.0))


def fraction_half_even(num: Column, den: Column, places: int) -> Column:
    """Whole number num over whole number den, rounded half to even on the exact fraction; null unless den > 0.

    Works in the type of its arguments: bigint for small numbers, decimal(38,0) for products of large counts."""
    scaled = F.abs(num) * F.lit(10**places)
    quotient = F.call_function("div", scaled, den)
    rest = scaled - quotient * den
    up = (rest * 2 > den) | ((rest * 2 == den) & (quotient % 2 == 1))
    whole = (quotient + up.cast("int")).cast("double") * F.signum(num.cast("double"))
    return F.when(den > 0, whole / F.lit(float(10**places)) + F.lit(0.0))


def quotient_change(first: tuple[Column, Column], second: tuple[Column, Column], places: int) -> Column:
    """c / d - a / b for the (sum, count) pairs first = (a, b) and second = (c, d), rounded half to even."""
    (a, b), (c, d) = ([x.cast("decimal(38,0)") for x in pair] for pair in (first, second))
    return fraction_half_even(c * b - a * d, b * d, places)


def sum_to_double(c: Column) -> Column:
    """An exact decimal sum as a double, 0 when there were no values."""
    return F.coalesce(c, F.lit(0)).cast("double") + F.lit(0.0)
