"""Exact quantiles, summary statistics and binning for a numeric column.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. These
operators count each distinct value and accumulate the counts in slices instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.numeric import clamp, integer_divide, to_wide_decimal
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    group_total,
    running_sum,
)
from tallyhouse.operators.ranking import ntile_end_position, ntile_for_position


def cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct non-null value.

    `n` counts the value's rows, `n_through` the group's rows up to and including that value, and
    `n_total` all rows of the group.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("n"))
    )
    return with_running_aggregates(
        counts, keys, [column], n_through=running_sum("n"), n_total=group_total("n")
    )


def _quantile(column: str, probability: float) -> Column:
    """Aggregate `cumulative_counts` rows to the value at zero-based position p * (n - 1)."""
    cum_count = F.col("n_through")
    position = (F.col("n_total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(F.when(index < cum_count, F.col(column))).cast("double")

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Return one row per group with a column for each named quantile, interpolated linearly."""
    quantiles = [_quantile(column, p).alias(name) for name, p in probabilities.items()]
    return cumulative_counts(df, keys, column).groupBy(*keys).agg(*quantiles)


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute `n_values`, `mean`, sample `sd`, `min`, exact `median` and `max` per group, plus
    population `skew` and `excess_kurtosis`, which are null when all values are equal.
    """
    value, n = F.col(column), F.col("n")
    counts = (
        df.filter(value.isNotNull()).groupBy(*keys, column).agg(F.count("*").alias("n"))
    )
    ranked = with_running_aggregates(
        counts,
        keys,
        [column],
        n_through=running_sum(n),
        n_total=group_total(n),
        _sum=group_total(n * value.cast("double")),
    )
    # Use deviations from the mean to avoid the catastrophic cancellation of raw moments.
    # The mean deviation `r1` is the rounding error in the mean; the central moments correct for it.
    deviation = F.col("_distance")
    powers = range(1, 5)
    stats = (
        ranked.withColumn("mean", F.col("_sum") / F.col("n_total"))
        .withColumn("_distance", value - F.col("mean"))
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            F.max("mean").alias("mean"),
            F.min(value).alias("min"),
            _quantile(column, 0.5).alias("median"),
            F.max(value).alias("max"),
            *[
                (F.sum(n * deviation**power) / F.sum(n)).alias(f"_r{power}")
                for power in powers
            ],
        )
    )
    n_values, (r1, r2, r3, r4) = F.col("n_values"), (
        F.col(f"_r{power}") for power in powers
    )
    m2 = F.when(F.col("min") < F.col("max"), r2 - r1**2).otherwise(0.0)
    m3 = r3 - 3 * r1 * r2 + 2 * r1**3
    m4 = r4 - 4 * r1 * r3 + 6 * r1**2 * r2 - 3 * r1**4
    return stats.select(
        *keys,
        n_values,
        "mean",
        F.sqrt(F.try_divide(m2 * n_values, n_values - 1)).alias("sd"),
        "min",
        "median",
        "max",
        F.try_divide(m3, m2**1.5).alias("skew"),
        (F.try_divide(m4, m2**2) - 3).alias("excess_kurtosis"),
    )


def compute_concentration(
    df: DataFrame, keys: Sequence[str], column: str, top: float
) -> DataFrame:
    """Measure the concentration of a positive amount across each group's rows.

    Returns `n_rows`, the `gini` coefficient, and the `top_share` of the total held by the largest
    `top` fraction of rows, interpolated along the Lorenz curve where necessary.
    """
    value = F.col(column).cast("double")
    n = F.col("n")
    cum_count = F.col("n_through")
    n_total = F.col("n_total")
    total_amount = F.sum(n * value)
    gini_weight = (2 * cum_count - n - n_total) / n_total
    n_in_top = clamp(cum_count - n_total * (1 - top), 0.0, n)
    return (
        cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_rows"),
            F.try_divide(F.sum(n * value * gini_weight), total_amount).alias("gini"),
            F.try_divide(F.sum(n_in_top * value), total_amount).alias("top_share"),
        )
    )


def equal_count_bins(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Split the sorted values into bins whose sizes differ by at most one, larger bins first.

    Returns one row per non-empty `bin_no` with its `n_rows`, `min`, `max` and `sum`. Ties may cross
    bin boundaries, so each distinct value's count is split across the bins it spans.
    """
    cum_count = F.col("n_through")
    n_total = F.col("n_total")
    bin_no = F.col("bin_no")
    n_before = cum_count - F.col("n")
    spanned_bins = F.sequence(
        ntile_for_position(n_before + 1, n_total, n_bins),
        ntile_for_position(cum_count, n_total, n_bins),
    )
    n_in_bin = F.least(
        cum_count, ntile_end_position(bin_no, n_total, n_bins)
    ) - F.greatest(n_before, ntile_end_position(bin_no - 1, n_total, n_bins))
    return (
        cumulative_counts(df, [], column)
        .withColumn("bin_no", F.explode(spanned_bins))
        .groupBy("bin_no")
        .agg(
            F.sum(n_in_bin).alias("n_rows"),
            F.min(column).alias("min"),
            F.max(column).alias("max"),
            F.sum(n_in_bin * F.col(column)).alias("sum"),
        )
    )


def equal_width_bins(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Build a histogram from the minimum to the maximum value, including empty bins.

    Returns one row per `bin_no` with `lower_edge`, `upper_edge` and `n_rows`. A value on an edge
    goes to the upper bin, using exact arithmetic for integers. The last bin includes both edges.
    """
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    value = to_wide_decimal(column) if is_integer else F.col(column).cast("double")
    values = df.filter(F.col(column).isNotNull())
    bounds = values.agg(
        F.struct(F.min(value).alias("low"), F.max(value).alias("high"))
    ).scalar()
    low, high = bounds["low"], bounds["high"]

    scaled = (value - low) * n_bins
    value_range = high - low
    bin_index = (
        integer_divide(scaled, value_range)
        if is_integer
        else F.floor(scaled / value_range)
    )
    bin_no = F.least(F.when(value < high, bin_index + 1), F.lit(n_bins)).cast("int")
    binned = values.select(bin_no.alias("bin_no"), F.lit(1).alias("n_rows"))
    all_bins = df.sparkSession.range(1, n_bins + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("bin_no"), F.lit(0).alias("n_rows")
    )

    def bin_edge(edge_index: Column) -> Column:
        return (low * n_bins + value_range * edge_index).cast("double") / n_bins

    return (
        binned.union(all_bins.filter(low.isNotNull()))
        .groupBy("bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            "bin_no",
            bin_edge(F.col("bin_no") - 1).alias("lower_edge"),
            bin_edge(F.col("bin_no")).alias("upper_edge"),
            "n_rows",
        )
    )
