"""Exact money arithmetic.

Money is DECIMAL(12,2); sums are DECIMAL(22,2) and exact regardless of how
rows are partitioned. Averages are rounded once, from the exact quotient,
because dividing decimals first rounds to an intermediate scale and a
second rounding to cents can then go the wrong way.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY_SUM


def zero_if_null(total: Column | str) -> Column:
    """A money sum with no contributing amount reads as 0.00."""
    total = F.col(total) if isinstance(total, str) else total
    return F.coalesce(total.cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half away from zero to cents, as DECIMAL(22,2).

    Works in whole cents: q = (2*|cents| + n) div 2n is the half-up rounded
    quotient of the magnitude, so the result is exact for any count.
    Null when the count is zero or null.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    cents = (total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = (F.abs(cents) * 2 + n).cast("decimal(38,0)")
    rounded = F.call_function("div", magnitude, (n * 2).cast("decimal(38,0)"))  # whole division, no intermediate scale
    signed = F.when(cents < 0, -rounded).otherwise(rounded)
    value = (signed.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(MONEY_SUM)
    return F.when(count > 0, value)
