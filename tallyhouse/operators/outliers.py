"""Per-group outlier detection and removal."""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import clamp, varies
from tallyhouse.operators.distribution import exact_quantiles
from tallyhouse.operators.joins import (
    join_group_values,
    broadcast_if_small,
    with_group_aggregates,
)
from tallyhouse.sources.scratch import checkpointed

# Floating-point tolerance, so that a value exactly on the clipping threshold is kept.
CLIP_TOLERANCE = 1e-9
# Groups with more distinct values than this use distributed clipping instead of a single task.
MAX_VALUES_IN_TASK = 100_000


def find_iqr_outliers(
    df: DataFrame, keys: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with `low_fence` and `high_fence`."""
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col(column)
    fences = exact_quantiles(df, keys, column, q1=0.25, q3=0.75).select(
        *keys,
        (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
    )
    joined = join_group_values(df, broadcast_if_small(fences), keys)
    return joined.where(~value.between(F.col("low_fence"), F.col("high_fence")))


def winsorize(
    df: DataFrame, keys: Sequence[str], column: str, tail: float
) -> DataFrame:
    """Add `winsorized`: the value clamped to its group's `tail` and 1 - `tail` quantiles."""
    limits = exact_quantiles(df, keys, column, _low=tail, _high=1 - tail)
    clamped = clamp(F.col(column).cast("double"), F.col("_low"), F.col("_high"))
    joined = join_group_values(df, broadcast_if_small(limits), keys, "left")
    return joined.select(*df.columns, clamped.alias("winsorized"))


def with_z_scores(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add `z_score`, the distance from the group's mean in sample standard deviations.

    It is null in groups whose values are all equal.
    """
    stddev = F.when(varies(column), F.stddev_samp(column))
    with_stats = with_group_aggregates(df, keys, _mean=F.avg(column), _sd=stddev)
    z_score = F.try_divide(F.col(column) - F.col("_mean"), F.col("_sd"))
    return with_stats.select(*df.columns, z_score.alias("z_score"))


def sigma_clip(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively remove values more than `sigmas` standard deviations from their group's mean.

    Runs until convergence. Returns one row per group with `n_kept`, `n_removed`, `n_passes` (the
    iterations that removed values), and the `mean` and sample `sd` of the remaining values. Equal
    values are pre-aggregated into counts, so they are kept or removed together.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).cast("double").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    with_sizes = checkpointed(
        with_group_aggregates(counts, keys, n_values=F.count("*"), n_all=F.sum("n"))
    )
    fits_in_task = F.col("n_values") <= MAX_VALUES_IN_TASK
    results = [
        _clip_in_memory(with_sizes.where(fits_in_task), keys, sigmas),
        *_clip_distributed(with_sizes.where(~fits_in_task), keys, sigmas),
    ]
    n_removed = (F.col("n_all") - F.col("n_kept")).alias("n_removed")
    return reduce(DataFrame.unionByName, results).select(
        *keys, "n_kept", n_removed, "n_passes", "mean", "sd"
    )


def _clip_in_memory(counts: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Run all clipping iterations for each small group in memory, after a single shuffle."""

    def clip_group(values: np.ndarray, weights: np.ndarray) -> tuple:
        for n_passes in itertools.count():
            n_kept = weights.sum()
            mean = np.average(values, weights=weights)
            if n_kept == 1:
                return n_kept, n_passes, mean, None
            stddev = np.sqrt(weights @ (values - mean) ** 2 / (n_kept - 1))
            is_inlier = np.abs(values - mean) <= sigmas * stddev + CLIP_TOLERANCE
            if is_inlier.all():
                return n_kept, n_passes, mean, stddev
            values = values[is_inlier]
            weights = weights[is_inlier]

    @F.pandas_udf("n_kept long, n_passes int, mean double, sd double")
    def clip_groups(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_group, values, weights))

    return (
        counts.groupBy(*keys, "n_all")
        .agg(F.sort_array(F.collect_list(F.struct("value", "n"))).alias("counts"))
        .select(
            *keys, "n_all", clip_groups("counts.value", "counts.n").alias("clipped")
        )
        .select(*keys, "n_all", "clipped.*")
    )


def _clip_distributed(
    counts: DataFrame, keys: Sequence[str], sigmas: float
) -> list[DataFrame]:
    """Run clipping as Spark jobs, returning one DataFrame of converged groups per iteration."""
    n = F.col("n")
    distance = F.abs(F.col("value") - F.col("mean"))
    threshold = sigmas * F.coalesce("sd", F.lit(0.0)) + CLIP_TOLERANCE
    converged: list[DataFrame] = []
    remaining = counts.select(*keys, "n_all", "value", "n")
    while not remaining.isEmpty():
        with_mean = with_group_aggregates(
            remaining, keys, mean=F.sum(n * F.col("value")) / F.sum(n)
        )
        group_stats = checkpointed(
            with_mean.groupBy(*keys, "n_all").agg(
                F.sum(n).alias("n_kept"),
                F.lit(len(converged)).alias("n_passes"),
                F.max("mean").alias("mean"),
                F.sqrt(F.try_divide(F.sum(n * distance**2), F.sum(n) - 1)).alias("sd"),
                F.max(distance).alias("farthest"),
            )
        )
        has_outlier = F.col("farthest") > threshold
        converged.append(group_stats.where(~has_outlier).drop("farthest"))
        unconverged = group_stats.where(has_outlier).select(*keys, "mean", "sd")
        inliers = join_group_values(remaining, unconverged, keys).where(
            distance <= threshold
        )
        remaining = checkpointed(inliers.drop("mean", "sd"))
    return converged
