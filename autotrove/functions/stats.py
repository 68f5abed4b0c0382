"""Aggregate expressions with exact, engine-independent results.

Means are computed as an exact sum cast to double, divided by the count, so the
result does not depend on the intermediate decimal scale.  Percentiles are
taken over integer cents, which keeps the linear interpolation exact in double
arithmetic, and rounded to cents half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(c: Column) -> Column:
    """Exact arithmetic mean of the non-NULL values, as double; NULL when there are none."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part * F.lit(100), whole)


def relative_change(new: Column, base: Column) -> Column:
    """``(new - base) / base * 100``; NULL when ``base`` is 0 or NULL."""
    return F.try_divide(new - base, base) * F.lit(100)


def count_where(cond: Column) -> Column:
    """Conditional count; like ``SUM(CASE ...)`` it is NULL over no rows."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def cents(price: Column) -> Column:
    """A decimal(18,2) price as a whole number of cents (bigint)."""
    return (price * F.lit(100)).cast("bigint")


def cents_to_price(c: Column) -> Column:
    """Round a (possibly fractional) number of cents half up and return decimal(18,2)."""
    return (F.floor(c + F.lit(0.5)).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def weighted_percentiles(value: Column, weight: Column, probabilities: Sequence[float]) -> Column:
    """Exact linearly interpolated percentiles of ``value`` repeated ``weight`` times.

    Feeding pre-aggregated ``(value, count)`` pairs keeps the per-group buffer
    at one entry per distinct value and the shuffle at one row per pair.
    """
    return F.percentile(value, F.array(*[F.lit(p) for p in probabilities]), weight)
