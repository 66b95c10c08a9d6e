"""Fit a linear model on a bounded sample of examples inside Spark tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trains on one shard of examples and returns the fitted feature ids and their weights.
Learner = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def fit_weights(
    examples_df: DataFrame, train_fn: Learner, n_shards: int = 1
) -> DataFrame:
    """Fit a model on the examples with `train_fn` and return its `feature` and `weight` rows.

    Increase `n_shards` if the sample is too large for one task. One model is trained per shard and
    the weights are averaged, as in Mann et al., "Efficient Large-Scale Distributed Training of
    Conditional Maximum Entropy Models" (2009). Row hashes determine shard assignment and the order
    within each shard, so the result does not depend on the input's partitioning or order.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        features, weights = train_fn(shard.sort_by("draw"))
        return pa.table({"feature": features, "weight": weights.astype(np.float64)})

    return (
        examples_df.withColumn("draw", F.xxhash64(*examples_df.columns))
        .withColumn("shard", F.pmod("draw", n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        # Sum as decimals so the result does not depend on the order in which shards finish.
        .agg(
            (F.sum(F.col("weight").cast("decimal(28, 12)")) / n_shards).alias("weight")
        )
        .withColumn("weight", F.col("weight").cast("double"))
    )
