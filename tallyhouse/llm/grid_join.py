"""Near-duplicate embedding detection using an exact epsilon grid order similarity join.

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other,
as do their projections onto any orthonormal axes. Following Boehm et al., "Epsilon Grid Order"
(2001), vectors are sorted by their cell in a grid of that width, here over the leading principal
axes. Two intervals of this order are joined by recursively splitting them and pruning pairs whose
bounding boxes are too far apart.

Spark runs the recursion down to block pairs, and a single task continues it for each pair. Pruning
depends on how much variance the leading axes capture, but the result does not. Exact deduplication
and sorting use only hashes and projections; the full vectors are read again to build the blocks.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import integer_divide
from tallyhouse.llm.forest import UnionFind
from tallyhouse.llm.vectors import (
    as_matrix,
    is_finite,
    max_dimension,
    deduplicate_by_id,
    rows_per_block,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.linking import connected_components
from tallyhouse.operators.ordered import with_running_aggregates, running_count
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals

FAN_OUT = 16
LEAF_ROWS = 256
# The choice of axes does not affect the result. Limiting PCA to this many leading dimensions caps
# the matrix collected to the driver at 32 MB.
MAX_AXIS_WIDTH = 2048

# Added to epsilon to cover float32 rounding error in the projections.
_ROUNDING_MARGIN = 1e-6


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float,
    id_col: str = "vec_id",
    vector: str = "embedding",
    n_grid_axes: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate vectors and return `n_links`, `component_id` and `kept` for each id.

    Two vectors are linked if their double-precision cosine similarity is at least `min_cosine`. The
    smallest id in each connected component is its `component_id` and is marked `kept`. Identical
    vectors are joined as one weighted point, and tasks emit only counts and a spanning forest, so
    a group is never expanded into all of its pairs. `block_rows` defaults to a size based on the
    data and cluster parallelism, and does not affect the result.

    Vectors that are null, zero or contain a null or non-finite element have no links. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Rows with a
    null id and all other columns are ignored. Empty input yields empty output.
    """
    is_valid = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    deduped = deduplicate_by_id(df, id_col, vector)
    vectors = deduped.filter(is_valid).withColumnRenamed("id", "point")
    (width,) = vectors.agg(F.max(F.size("vector"))).first()
    # Use a 128-bit hash in place of the vector for equality comparisons.
    digest = F.struct(*[F.xxhash64(F.lit(seed), "vector") for seed in (0, 1)])
    digests = checkpointed(
        deduped.select("id", F.when(is_valid, digest).alias("digest"))
    )
    points, (n_points,) = checkpointed_with_totals(
        digests.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("id").alias("point"), F.count("*").alias("weight")),
        F.count("*"),
    )

    # Target about two block pairs per core.
    n_blocks = math.ceil(2 * math.sqrt(df.sparkSession.sparkContext.defaultParallelism))
    block_rows = block_rows or rows_per_block(n_points, width, n_blocks)
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_MARGIN
    axes = _compute_principal_axes(vectors, min(width or 1, MAX_AXIS_WIDTH))[
        :, :n_grid_axes
    ]
    ordered = _assign_grid_order(vectors, points, axes, epsilon, block_rows)
    pairs = _find_candidate_block_pairs(
        ordered, math.ceil(n_points / block_rows), axes.shape[1], epsilon
    )
    block_vectors = vectors.join(
        ordered.select("point", "weight", "position", "block"), "point"
    )
    matches = checkpointed(
        _join_blocks(block_vectors, pairs, axes, min_cosine, epsilon)
    )

    degrees = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(matches.select("point", "root")).toDF("point", "root")
    point_stats = points.join(degrees, "point", "left").join(roots, "point", "left")
    component = F.coalesce("root", "point", "id")
    return lookup_join(digests, point_stats, "digest", "left").select(
        F.col("id").alias(id_col),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("weight") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the vectors scaled to unit L2 norm and zero-padded to at least `width` dimensions."""
    matrix = as_matrix(vectors, max(width, max_dimension(vectors))).astype(np.float64)
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(points: DataFrame, width: int) -> np.ndarray:
    """Return the principal axes of the unit vectors as columns, ordered by decreasing variance."""
    size = width + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            augmented = np.insert(
                _normalize_vectors(batch["vector"], width)[:, :width], 0, 1.0, axis=1
            )
            total += augmented.T @ augmented
        if total[0, 0]:
            yield pa.record_batch(
                {"entry": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums = points.select("vector").mapInArrow(
        compute_moments, "entry long, value double"
    )
    entry, value = partial_sums.groupBy("entry").sum("value").toArrow().columns
    sums = np.zeros((size, size))
    sums.flat[entry.to_numpy()] = value.to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1]


def _assign_grid_order(
    vectors: DataFrame,
    points: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_rows: int,
) -> DataFrame:
    """Return each `point` with its `weight`, projection (`place`), sort `position` and `block`."""

    @F.arrow_udf("array<float>")
    def project(batch: pa.Array) -> pa.Array:
        coords = (_normalize_vectors(batch, len(axes))[:, : len(axes)] @ axes).astype(
            np.float32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(coords) + 1) * axes.shape[1], coords.ravel()
        )

    projections = vectors.select("point", project("vector").alias("place"))
    weighted = checkpointed(projections.join(points.drop("digest"), "point"))
    with_cells = weighted.withColumn(
        "cell", F.transform("place", lambda x: F.floor(x / epsilon))
    )
    ordered = with_running_aggregates(
        with_cells, [], ["cell", "point"], sample_all=True, position=running_count()
    )
    block = integer_divide(F.col("position") - 1, block_rows)
    return broadcast_if_small(ordered.drop("cell").withColumn("block", block))


def _find_candidate_block_pairs(
    ordered: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return candidate block pairs (`left` <= `right`) using top-down bounding box pruning."""

    def bounding_box(low: str, high: str) -> list[Column]:
        return [
            F.array(*[F.min(F.col(low)[axis]) for axis in range(n_axes)]).alias("low"),
            F.array(*[F.max(F.col(high)[axis]) for axis in range(n_axes)]).alias(
                "high"
            ),
        ]

    def axis_distance(axis: int) -> Column:
        gap_after = F.col("right_low")[axis] - F.col("left_high")[axis]
        gap_before = F.col("left_low")[axis] - F.col("right_high")[axis]
        return F.greatest(gap_after, gap_before, F.lit(0.0))

    spans = [1]
    while spans[-1] * FAN_OUT < n_blocks:
        spans.append(spans[-1] * FAN_OUT)
    blocks = ordered.groupBy("block").agg(*bounding_box("place", "place"))
    pairs = (
        ordered.sparkSession.range(1, numPartitions=1)
        .select("id", "id")
        .toDF("left", "right")
    )
    for span in reversed(spans):
        intervals = blocks.groupBy(integer_divide(F.col("block"), span)).agg(
            *bounding_box("low", "high")
        )
        for side in ("left", "right"):
            start = F.col(side) * FAN_OUT
            children = pairs.withColumn(
                side, F.explode(F.sequence(start, start + FAN_OUT - 1))
            )
            pairs = children.join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        is_close = sum(axis_distance(axis) ** 2 for axis in range(n_axes)) <= epsilon**2
        pairs = pairs.filter((F.col("left") <= F.col("right")) & is_close).select(
            "left", "right"
        )
    return pairs


def _join_blocks(
    block_vectors: DataFrame,
    pairs: DataFrame,
    axes: np.ndarray,
    min_cosine: float,
    epsilon: float,
) -> DataFrame:
    """Return `n_links` and a local component `root` for each linked `point` in each block pair."""

    def join_block_pair(blocks: pa.Table) -> pa.Table:
        return _find_block_links(blocks.sort_by("position"), axes, min_cosine, epsilon)

    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return (
        block_vectors.join(broadcast_if_small(pair_blocks), "block")
        # Block pairs are CPU-heavy for their size, so prevent AQE from coalescing small partitions.
        .repartition(shuffle_partitions(block_vectors.sparkSession), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(join_block_pair, "point long, n_links long, root long")
    )


def _find_block_links(
    blocks: pa.Table, axes: np.ndarray, min_cosine: float, epsilon: float
) -> pa.Table:
    unit_vectors = _normalize_vectors(blocks["vector"], len(axes))
    projections = unit_vectors[:, : len(axes)] @ axes
    point, weight, block = (
        blocks[name].to_numpy() for name in ("point", "weight", "block")
    )
    first_block = range(np.searchsorted(block, block[0], "right"))
    last_block = range(np.searchsorted(block, block[-1]), len(block))

    sketches = _upper_bound_sketches(unit_vectors)
    # Lower the threshold to cover float32 rounding error in the sketch dot products.
    prune_threshold = min_cosine - unit_vectors.shape[1] * 2.0**-20

    n_links = np.zeros(len(point), np.int64)
    forest = UnionFind(len(point))
    for left, right in find_candidate_intervals(
        projections, first_block, last_block, epsilon
    ):
        a = slice(left.start, left.stop)
        b = slice(right.start, right.stop)
        if (sketches[a] @ sketches[b].T).max() < prune_threshold:
            continue
        is_linked = unit_vectors[a] @ unit_vectors[b].T >= min_cosine
        if left == right:
            is_linked = np.triu(is_linked, 1)
        if is_linked.any():
            n_links[a] += is_linked @ weight[b]
            n_links[b] += weight[a] @ is_linked
            rows, columns = np.nonzero(is_linked)
            forest.link(rows + left.start, columns + right.start)
    result = pa.table({"point": point, "n_links": n_links, "root": point[forest.roots]})
    return result.filter(n_links > 0)


def _upper_bound_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return float32 sketches with the second half of each vector replaced by its L2 norm.

    By Cauchy-Schwarz, the dot product of two sketches is an upper bound on the vectors' cosine
    similarity, at a quarter of the cost. This prunes most leaf pairs whose bounding boxes are close
    but whose vectors are far apart.
    """
    head, tail = np.hsplit(unit_vectors, [unit_vectors.shape[1] // 2])
    return np.column_stack([head, np.linalg.norm(tail, axis=1)]).astype(np.float32)


def find_candidate_intervals(
    places: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two row intervals and yield the leaf pairs that may be within `epsilon`.

    `places` holds each row's projected coordinates. The intervals must be equal or disjoint.
    """

    @cache
    def bounding_box(rows: range) -> tuple[np.ndarray, np.ndarray]:
        coords = places[rows.start : rows.stop]
        return coords.min(axis=0), coords.max(axis=0)

    def split_interval(rows: range) -> list[range]:
        middle = len(rows) // 2
        return [rows] if len(rows) <= LEAF_ROWS else [rows[:middle], rows[middle:]]

    def iter_leaf_pairs(a: range, b: range) -> Iterator[tuple[range, range]]:
        (a_low, a_high), (b_low, b_high) = bounding_box(a), bounding_box(b)
        gap = np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0)
        if a.start > b.start or gap @ gap > epsilon**2:
            return
        if max(len(a), len(b)) <= LEAF_ROWS:
            yield a, b
            return
        for a_half in split_interval(a):
            for b_half in split_interval(b):
                yield from iter_leaf_pairs(a_half, b_half)

    return iter_leaf_pairs(left, right)
