"""Aggregate building blocks.

Means are computed from a decimal sum and a count. A decimal sum is exact, so the mean does not
depend on how rows are split across tasks or in what order partial sums merge; the result is
reproducible run to run and equal to the exact mean. ``scale`` is the number of decimals
kept from each input value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEAN_SCALE = 12
SQUARE_SCALE = 6  # squares have twice as many decimals, and 38 digits must hold their sum


def exact_sum(c: Column, scale: int = MEAN_SCALE) -> Column:
    return F.sum(c.cast(T.DecimalType(30, scale)))


def mean_from(total: Column, count: Column) -> Column:
    """``total / count`` as DOUBLE, NULL when the count is 0 or NULL."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def exact_mean(c: Column, scale: int = MEAN_SCALE) -> Column:
    return mean_from(exact_sum(c, scale), F.count(c))


def exact_sum_sq(c: Column, scale: int = SQUARE_SCALE) -> Column:
    d = c.cast(T.DecimalType(30, scale))
    return F.sum((d * d).cast(T.DecimalType(38, 2 * scale)))
