"""Change point detection: split series into constant-mean segments by pruned dynamic programming.

Uses the PELT algorithm of Killick, Fearnhead and Eckley, "Optimal Detection of Changepoints With a
Linear Computational Cost" (2012), which finds the exact optimum.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_partitions

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_level_segments(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_col: str,
    min_length: int,
    penalty_factor: float = 3.0,
) -> DataFrame:
    """Return `first_step`, `last_step`, `n_steps` and `mean` per key and 1-based `segment_no`.

    Segments have at least `min_length` values and minimise the squared deviations from their means
    plus a penalty per change point: `penalty_factor` * ln(n) * the variance of the key's n values.
    A series that is constant or too short to split is one segment. Gaps between steps are ignored.

    `df` must have one finite value per key and calendar step, which bounds memory use per task.
    """

    @F.arrow_udf("array<int>")
    def segment_ends_udf(batch: pa.Array) -> pa.Array:
        ends = [
            find_segment_ends(row.values.to_numpy(), min_length, penalty_factor)
            for row in batch
        ]
        return pa.array(ends, pa.list_(pa.int32()))

    point = F.struct(
        F.col(step_col).alias("step"), F.col(value_col).cast("double").alias("value")
    )
    series = (
        # Each series is small but CPU-intensive, so stop Spark from coalescing partitions.
        df.repartition(shuffle_partitions(df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(point)).alias("_points"))
        .withColumn("_ends", segment_ends_udf("_points.value"))
    )
    starts = F.slice(F.array_prepend("_ends", 0), 1, F.size("_ends"))
    segments = F.zip_with(
        starts, "_ends", lambda start, end: F.slice("_points", start + 1, end - start)
    )
    points = F.col("_points")
    n_steps = F.size("_points")
    return series.select(
        *keys, F.posexplode(segments).alias("_index", "_points")
    ).select(
        *keys,
        (F.col("_index") + 1).alias("segment_no"),
        points[0]["step"].alias("first_step"),
        points[n_steps - 1]["step"].alias("last_step"),
        n_steps.alias("n_steps"),
        (
            F.aggregate(points["value"], F.lit(0.0), lambda acc, x: acc + x) / n_steps
        ).alias("mean"),
    )


def find_segment_ends(
    values: np.ndarray, min_length: int, penalty_factor: float
) -> list[int]:
    """Return the exclusive end index of each segment in the optimal segmentation."""
    n = len(values)
    if n < 2 * min_length or values.min() == values.max():
        return [n]
    # Scaling by a power of two first is exact, and keeps the variance from overflowing.
    scaled = np.ldexp(values, -np.frexp(np.abs(values).max())[1])
    scaled -= scaled.mean()
    prefix_sums = np.cumsum(np.r_[0, scaled / scaled.std(ddof=1)])
    penalty = penalty_factor * math.log(n)

    # For each prefix: its minimum cost, omitting the sum of squares, and its last segment's start.
    min_cost = np.full(n + 1, np.inf)
    last_start = np.zeros(n + 1, int)
    min_cost[0], starts = 0.0, np.empty(0, int)
    # Ends less than `min_length` apart cannot depend on each other, so process them as a batch.
    for first_end in range(min_length, n + 1, min_length):
        starts = np.append(starts, np.arange(first_end - min_length, first_end))
        ends = np.arange(first_end, min(first_end + min_length, n + 1))
        lengths = ends[:, None] - starts
        costs = (
            min_cost[starts]
            - (prefix_sums[ends, None] - prefix_sums[starts]) ** 2 / lengths
        )
        valid_costs = np.where(lengths >= min_length, costs, np.inf)
        min_cost[ends] = valid_costs.min(axis=1) + penalty
        last_start[ends] = starts[valid_costs.argmin(axis=1)]
        # Prune: later segments can all start at `first_end`, so a costlier start is never optimal.
        starts = starts[costs[0] <= min_cost[first_end]]

    segment_ends = [n]
    while last_start[segment_ends[-1]]:
        segment_ends.append(int(last_start[segment_ends[-1]]))
    return segment_ends[::-1]
