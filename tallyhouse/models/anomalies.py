"""Multivariate anomaly detection with an isolation forest.

Random splits isolate an anomalous row in fewer steps than a normal one (Liu, Ting and Zhou,
"Isolation Forest", 2008). Each tree needs only a small sample, so the forest has a fixed size.
It is trained in Spark tasks, stored as a table, and broadcast to score all rows without a
shuffle.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.readings import METRICS, read_measurements
from tallyhouse.functions.numeric import hashed_uniform
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import checkpointed, resolve_output_dir

# With this many trees, a score's standard error is below 0.01.
N_TREES = 256
ROWS_PER_TREE = 256
MAX_DEPTH = 8
ANOMALY_THRESHOLD = 0.6

# The root is node 1. Rows below the threshold of node n go to child 2n, and the others to 2n + 1.
# A leaf stores only its path length, normalised by the expected path length of a normal row.
FOREST_SCHEMA = (
    "tree bigint, node bigint, feature string, threshold double, relative_path double"
)

# Pickle this module by value so the executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_isolation_forest(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    n_trees: int = N_TREES,
    seed: int = 0,
) -> DataFrame:
    """Fit a forest and return its nodes as `FOREST_SCHEMA`; empty if there are fewer than two rows.

    Rows must have unique ids and finite features. Each tree samples from a pool of at most
    `n_trees` * `ROWS_PER_TREE` rows, selected by hashing the ids so the forest is deterministic.
    """
    spark = df.sparkSession
    n_rows = df.count()
    pool_size = n_trees * ROWS_PER_TREE
    if n_rows < 2:
        return literal_frame(spark, [], FOREST_SCHEMA)
    sample_key = hashed_uniform(F.lit(seed), id_col)
    pool = (
        df.where(sample_key < 2 * pool_size / n_rows)
        .orderBy(sample_key, id_col)
        .limit(pool_size)
    )
    columns = pool.select(*features).toArrow().columns
    broadcast_pool = spark.sparkContext.broadcast(
        np.column_stack(columns).astype(np.float64)
    )
    schema = literal_frame(spark, [], FOREST_SCHEMA).toArrow().schema

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id in (
            tree_id for batch in batches for tree_id in batch["id"].to_pylist()
        ):
            nodes = _build_tree(
                broadcast_pool.value, features, np.random.default_rng([seed, tree_id])
            )
            yield pa.RecordBatch.from_pylist(
                [{"tree": tree_id, **node} for node in nodes], schema
            )

    return spark.range(n_trees).mapInArrow(build_trees, FOREST_SCHEMA)


def score_anomalies(
    df: DataFrame, forest: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `anomaly_score`: about 0.5 or less for normal rows, approaching 1 for anomalies.

    The score is null if the forest has no trees.
    """
    nodes = forest.toArrow().to_pandas()
    if nodes.empty:
        return df.withColumn("anomaly_score", F.lit(None).cast("double"))
    shape = nodes["tree"].max() + 1, 2 ** (MAX_DEPTH + 1)
    split_features = np.zeros(shape, int)
    thresholds = np.full(shape, np.inf)
    path_lengths = np.zeros(shape)
    splits = nodes.dropna(subset="feature")
    leaves = nodes.dropna(subset="relative_path")
    split_features[splits["tree"], splits["node"]] = list(
        map(list(features).index, splits["feature"])
    )
    thresholds[splits["tree"], splits["node"]] = splits["threshold"]
    # Traversal always takes MAX_DEPTH steps and keeps going left after a shallow leaf, so store
    # each leaf's path length at its leftmost descendant.
    remaining_depth = MAX_DEPTH - np.log2(leaves["node"]).astype(int)
    path_lengths[leaves["tree"], leaves["node"] * 2**remaining_depth] = leaves[
        "relative_path"
    ]
    broadcast_forest = df.sparkSession.sparkContext.broadcast(
        (split_features, thresholds, path_lengths)
    )

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy()
        total_path_length = np.zeros(len(rows))
        row_offsets = np.arange(len(rows)) * len(features)
        for feature, threshold, path_length in zip(*broadcast_forest.value):
            node = np.ones(len(rows), int)
            for _ in range(MAX_DEPTH):
                node += node + (
                    values.take(row_offsets + feature.take(node))
                    >= threshold.take(node)
                )
            total_path_length += path_length.take(node)
        return pa.array(2 ** (-total_path_length / shape[0]))

    return df.withColumn(
        "anomaly_score", score(F.array(*features).cast("array<double>"))
    )


def _build_tree(
    pool: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> Iterator[dict]:
    sample = rng.choice(pool, min(ROWS_PER_TREE, len(pool)), replace=False)
    # Element n - 1 is the average path length needed to isolate one row
    # out of n.
    average_path_lengths = 2 * np.cumsum(1 / np.arange(1, len(sample) + 1)) - 2
    stack = [(1, sample)]
    while stack:
        node, rows = stack.pop()
        depth = node.bit_length() - 1
        low = rows.min(axis=0)
        high = rows.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth == MAX_DEPTH or len(splittable) == 0:
            path_length = depth + average_path_lengths[len(rows) - 1]
            yield {
                "node": node,
                "relative_path": path_length / average_path_lengths[-1],
            }
            continue
        feature_idx = splittable[rng.integers(len(splittable))]
        fraction = rng.random()
        split_value = (1 - fraction) * low[feature_idx] + fraction * high[feature_idx]
        threshold = min(
            max(split_value, np.nextafter(low[feature_idx], np.inf)), high[feature_idx]
        )
        yield {"node": node, "feature": features[feature_idx], "threshold": threshold}
        is_below = rows[:, feature_idx] < threshold
        stack += [(2 * node, rows[is_below]), (2 * node + 1, rows[~is_below])]


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a multivariate anomaly score from the six metrics of every complete reading.

    The isolation forest is saved to the `forest` table and reloaded for scoring. Readings that
    score above 0.6 are saved with their metrics to `anomalies`.
    """
    output_dir = resolve_output_dir(spark, out_dir, "reading_anomaly_scores")
    readings = read_measurements(spark, data_dir, "station_id", "measured_ts", *METRICS)
    complete_df = checkpointed(readings.dropna(subset=METRICS))
    forest = save_table(
        fit_isolation_forest(complete_df, "reading_id", METRICS), f"{output_dir}/forest"
    )
    scored = checkpointed(score_anomalies(complete_df, forest, METRICS)).dropna(
        subset="anomaly_score"
    )
    scored = scored.withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)
    save_table(scored.where("is_anomaly").drop("is_anomaly"), f"{output_dir}/anomalies")
    return scored.select("reading_id", "station_id", "anomaly_score", "is_anomaly")
