"""Deterministic sampling and bootstrap resampling.

Randomness comes from hashing the data rather than from `rand`, so results are reproducible across
file layouts and task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import integer_divide
from tallyhouse.operators.joins import join_group_values, broadcast_if_small

HASH_BUCKET_BITS = 12


def sample_strata(
    df: DataFrame, strata: Sequence[str], row_id: str, fraction: Fraction, seed: int = 0
) -> DataFrame:
    """Sample exactly `fraction` of each stratum, rounded up, without replacement.

    Adds `stratum_size` and `sample_weight`, the number of rows that each sampled row represents.

    The rows with the lowest hashes are selected. Counts per hash bucket determine how many rows to
    take from each, so only the lowest buckets are ranked, separately, and no stratum is fully sorted.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), row_id)).withColumn(
        "_bin", F.shiftright("_lot", 64 - HASH_BUCKET_BITS)
    )
    n = F.col("count")
    size = F.col("stratum_size")
    window = Window.partitionBy(*strata)
    sample_size = integer_divide(
        size * fraction.numerator + fraction.denominator - 1, fraction.denominator
    )
    candidate_buckets = (
        hashed.groupBy(*strata, "_bin")
        .count()
        .withColumn("stratum_size", F.sum(n).over(window))
        .withColumn(
            "_wanted", sample_size - (F.sum(n).over(window.orderBy("_bin")) - n)
        )
        .where(F.col("_wanted") > 0)
        .drop("count")
    )
    rank = F.row_number().over(
        Window.partitionBy(*strata, "_bin").orderBy("_lot", row_id)
    )
    return (
        join_group_values(
            hashed, broadcast_if_small(candidate_buckets), [*strata, "_bin"]
        )
        .withColumn("_place", rank)
        .where(F.col("_place") <= F.col("_wanted"))
        .select(*df.columns, size, (size / sample_size).alias("sample_weight"))
    )


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return `n_rows`, `mean` and its percentile bootstrap interval (`ci_low`, `ci_high`) by group.

    A Poisson bootstrap gives each row a Poisson(1) weight, so a value that occurs n times gets a
    Poisson(n) weight. Resampling therefore scales with the number of distinct values, not rows.
    """

    @F.pandas_udf("array<long>")
    def draw_poisson_weights(seeds: pd.Series, counts: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        return pd.Series(
            [rng.poisson(n, n_resamples) for rng, n in zip(generators, counts)]
        )

    value = F.col(column).cast("double")
    n = F.col("count")
    mean = F.try_divide(F.sum(n * value), F.sum(n)).alias("mean")
    counts = df.where(value.isNotNull()).groupBy(*keys, column).count()
    weights = draw_poisson_weights(F.xxhash64(F.lit(seed), *keys, column), n)
    tail_probability = (1 - confidence) / 2
    intervals = (
        counts.select(*keys, column, F.posexplode(weights).alias("_resample", "count"))
        .groupBy(*keys, "_resample")
        .agg(mean)
        .groupBy(*keys)
        .agg(
            F.percentile("mean", tail_probability).alias("ci_low"),
            F.percentile("mean", 1 - tail_probability).alias("ci_high"),
        )
    )
    return join_group_values(
        counts.groupBy(*keys).agg(F.sum(n).alias("n_rows"), mean), intervals, keys
    )
