"""Approximate aggregations with bounded error, computed from fixed-size sketches."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.timestamps import month_start
from tallyhouse.operators.joins import with_group_aggregates

# 2^16 registers: at most 64 KB per sketch, with a standard error of 0.4%.
SKETCH_LOG_SIZE = 16
# At most 256 KB per sketch, with a standard error of 0.8% for the cardinality of a single set.
THETA_LOG_SIZE = 14


def build_daily_hll_sketches(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Build one HyperLogLog `sketch` per `day` from the non-null values of `value_col`."""
    return (
        df.dropna(subset=[time_col, value_col])
        .groupBy(F.to_date(time_col).alias("day"))
        .agg(F.hll_sketch_agg(value_col, SKETCH_LOG_SIZE).alias("sketch"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up the output of `build_daily_hll_sketches` into a distinct count `estimate` per `grain`
    ('day', 'month' or 'all') and `period_start`, which is null for 'all'.
    """
    grains = {"day": F.isnotnull("day"), "month": F.isnotnull("month")}
    return (
        sketches.withColumn("month", month_start("day"))
        .rollup("month", "day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
        .select(
            first_matching_label(grains, "all").alias("grain"),
            F.coalesce("day", "month").alias("period_start"),
            "estimate",
        )
    )


def build_daily_theta_sketches(
    df: DataFrame, time_col: str, value_col: str, log_size: int = THETA_LOG_SIZE
) -> DataFrame:
    """Build one theta `sketch` per `day` from the non-null values of `value_col`.

    Each sketch retains at least the 2^`log_size` lowest hashes. Unlike HyperLogLog sketches, theta
    sketches support intersection.
    """
    return (
        df.dropna(subset=[time_col, value_col])
        .groupBy(F.to_date(time_col).alias("day"))
        .agg(F.theta_sketch_agg(value_col, log_size).alias("sketch"))
    )


def estimate_overlaps(
    sketches: DataFrame, max_lag: int, log_size: int = THETA_LOG_SIZE
) -> DataFrame:
    """Estimate the overlap between each `day` and the days 1 to `max_lag` later (`lag_days`).

    `sketches` is the output of `build_daily_theta_sketches`. `n_first` and `n_later` estimate the
    distinct count of each day, and `n_shared` the size of their intersection. `shared_error` is the
    standard error of `n_shared`, and is 0 while both sketches retain all their values.
    """
    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag_days")
    day_pairs = (
        sketches.select("day", "sketch", lags)
        .withColumn("later_day", F.date_add("day", "lag_days"))
        .join(sketches.select("day", "sketch").toDF("later_day", "later"), "later_day")
    )
    sketch_cols = (
        F.col("sketch"),
        F.col("later"),
        F.theta_intersection("sketch", "later"),
    )
    counts = day_pairs.select(
        "day", "lag_days", *map(F.theta_sketch_estimate, sketch_cols)
    )
    # The probability that both sketches retain a shared value is the larger day's sampling rate.
    inverse_sampling_rate = F.greatest(
        F.greatest("n_first", "n_later") / 2**log_size, F.lit(1.0)
    )
    std_error = F.sqrt(
        F.greatest("n_shared", inverse_sampling_rate) * (inverse_sampling_rate - 1)
    )
    counts = counts.toDF("day", "lag_days", "n_first", "n_later", "n_shared")
    return counts.withColumn("shared_error", std_error)


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return a percentile `estimate` and the exact `n_values` per group and `pct`.

    Each estimate is a value from its group, with a relative rank error of at most `rank_error`.
    """
    # Use a tighter bound than requested to allow for the error introduced by merging sketches.
    accuracy = int(10 / rank_error)
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percents], accuracy
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("estimates"),
        )
        .select(*keys, "n_values", F.explode("estimates").alias("pct", "estimate"))
    )


def find_heavy_hitters(df: DataFrame, value_col: str, min_share: Fraction) -> DataFrame:
    """Return the values in at least `min_share` of the non-null rows, with `n_rows` and `n_total`.

    A Misra-Gries summary yields at most 2 / `min_share` candidates with no false negatives. A
    second scan counts only these, so the counts are exact and the long tail is never shuffled.
    """
    value = F.col(value_col)
    values = df.select(value_col).filter(value.isNotNull())
    (candidates,) = values.freqItems([value_col], float(min_share / 2)).first()
    counts = values.groupBy(F.when(value.isin(candidates), value).alias(value_col)).agg(
        F.count("*").alias("n_rows")
    )
    is_frequent = (
        F.col("n_rows") * min_share.denominator
        >= F.col("n_total") * min_share.numerator
    )
    return with_group_aggregates(counts, [], n_total=F.sum("n_rows")).filter(
        value.isNotNull() & is_frequent
    )
