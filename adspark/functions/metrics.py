"""Measures shared by reports, rollups and summaries.

Ratios are computed in decimal arithmetic and rounded there, so half-up and
half-even rounding are exact rather than subject to binary floating point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(20,0)"


def count_true(col: Column) -> Column:
    """Number of rows where the boolean column is true."""
    return F.count_if(col)


def money_sum(col: Column) -> Column:
    """Sum of a decimal(10,2) amount as decimal(20,2), nulls ignored, null when all are null."""
    return F.sum(col).cast("decimal(20,2)")


def ratio_half_up(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """factor * num / den rounded half up to `scale` places, as double; null when den is 0 or null.

    `num` is a decimal amount and `den` a count; the quotient keeps enough decimal
    places that rounding it once is exact.
    """
    scaled = num * F.lit(factor).cast("decimal(10,0)") if factor != 1 else num
    exact = F.try_divide(scaled, den.cast(_COUNT))
    return F.round(exact, scale).cast("double")


def ctr_percent_half_up(clicks: Column, impressions: Column) -> Column:
    """100 * clicks / impressions rounded half up to 2 places (1 in 32 gives 3.13)."""
    exact = F.try_divide(clicks.cast(_COUNT) * F.lit(100), impressions.cast(_COUNT))
    return F.round(exact, 2).cast("double")


def ctr_percent_raw(clicks: Column, impressions: Column) -> Column:
    """Unrounded clicks / impressions * 100 (1 in 32 gives 3.125)."""
    return F.try_divide(clicks.cast("double"), impressions.cast("double")) * F.lit(100.0)


def ctr_fraction_half_even(clicks: Column, impressions: Column) -> Column:
    """clicks / impressions rounded half to even at 4 places (1 in 32 gives 0.0312)."""
    exact = F.try_divide(clicks.cast(_COUNT), impressions.cast(_COUNT))
    return F.bround(exact, 4).cast("double")
