"""Numeric expressions and aggregates that safely handle empty, constant or very large input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName, *sentinels: float) -> Column:
    """Return `value`, or null if it is NaN, infinite or one of `sentinels`."""
    value = as_column(value)
    return F.when(~value.isin(math.nan, math.inf, -math.inf, *sentinels), value)


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast to decimal(38, 0) so that products of counts and sums stay exact."""
    return as_column(value).cast("decimal(38, 0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def hashed_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def varies(value: ColumnOrName) -> Column:
    """Aggregate function: return whether there are at least two distinct values.

    Checking the variance is unreliable: rounding can make it slightly positive for constant input.
    """
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation over rows where both values are non-null.

    Returns null if either column is constant, whereas Spark's `corr` raises a divide-by-zero error
    in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), clamp(correlation, -1.0, 1.0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of length `size`, using binary search."""

    def search_step(count: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_array, count + stride - 1) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    strides = [2**power for power in reversed(range(max(size.bit_length(), 1)))]
    return F.aggregate(F.lit(strides), F.lit(0), search_step)
