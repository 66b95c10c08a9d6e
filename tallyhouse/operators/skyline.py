"""Skyline (Pareto front) queries: the non-dominated rows for up to three criteria.

Grid pruning first removes most dominated rows without shuffling them. The rest are resolved by
sorting, with O(n log n) work even if every row is on the skyline. There are no pairwise
comparisons, and no single task holds an entire group or its skyline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numeric import count_at_most
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    min_preceding,
    running_count,
)
from tallyhouse.sources.scratch import checkpointed_with_totals

GRID_CUTS = 31

_AXES = ("x", "y", "z")


def skyline(
    df: DataFrame, keys: Sequence[str], criteria: Sequence[Column]
) -> DataFrame:
    """Return the rows that are not dominated by another row with the same keys.

    A row dominates another if it is lower in at least one criterion and higher in none. The one to
    three numeric `criteria` are compared exactly in their own types. Rows that tie on all criteria
    are kept or dropped together. Null is a valid key; rows with a null criterion are excluded.
    """
    if not 1 <= len(criteria) <= len(_AXES):
        raise ValueError("a skyline takes one to three criteria")
    axes = alias_columns(dict(zip(_AXES, [*criteria, F.lit(0), F.lit(0)])))
    group_key = F.struct(F.lit(0), *keys).alias("group")
    rows = df.select(F.struct("*").alias("row"), group_key, *axes).dropna(subset=_AXES)
    rows, (n_rows,) = checkpointed_with_totals(rows, F.count("*"))
    # Rebuild the grid on the remaining rows as long as each pass removes more than half of them.
    while n_rows > GRID_CUTS**2:
        rows, (n_remaining,) = checkpointed_with_totals(
            _prune_by_grid(rows), F.count("*")
        )
        n_rows = n_remaining if n_remaining < n_rows / 2 else 0

    rows = rows.select("row", F.struct("group", *_AXES).alias("point"))
    non_dominated = _find_non_dominated(rows.select("point.*").distinct())
    return lookup_join(rows, non_dominated, "point", "semi").select("row.*")


def _prune_by_grid(df: DataFrame) -> DataFrame:
    """Drop rows for which a grid cell lower in both x and y contains an equal or lower z."""
    quantiles = [i / (GRID_CUTS + 1) for i in range(1, GRID_CUTS + 1)]
    axes = [F.col(axis).cast("double") for axis in ("x", "y")]
    splits = df.agg(
        *[F.percentile_approx(axis, quantiles, 1000) for axis in axes]
    ).first()
    x_bin, y_bin = (
        count_at_most(F.lit(cuts), GRID_CUTS, axis) for cuts, axis in zip(splits, axes)
    )
    df = df.withColumn(
        "cell", F.struct("group", x_bin.alias("column"), y_bin.alias("line"))
    )
    cells = df.groupBy("cell").agg(F.min("z").alias("best"))

    # Replicate each cell to all later grid columns. The copies supply its minimum z to those
    # columns, and the original receives the cell's own pruning threshold.
    replicated = cells.withColumn(
        "column", F.explode(F.sequence("cell.column", F.lit(GRID_CUTS)))
    )
    is_original = F.col("column") == F.col("cell.column")
    column_window = Window.partitionBy("cell.group", "column").orderBy("cell.line")
    preceding_window = column_window.rangeBetween(Window.unboundedPreceding, -1)
    threshold = F.min(F.when(~is_original, F.col("best"))).over(preceding_window)
    thresholds = (
        replicated.withColumn("bar", threshold)
        .filter(is_original)
        .select("cell", "bar")
    )
    joined = lookup_join(df, thresholds, "cell")
    return joined.filter(F.isnull("bar") | (F.col("z") < F.col("bar"))).drop(
        "cell", "bar"
    )


def _find_non_dominated(points: DataFrame) -> DataFrame:
    """Return the non-dominated subset of the distinct `points`, each as a `point` struct.

    When sorted by x, y and z, a point is dominated if an earlier point is no higher in both y and
    z. Recursively bisecting that order puts any two points in opposite halves of exactly one block.
    Sweeping each block along y while tracking the minimum z of its first half therefore finds the
    dominated points in its second half.
    """
    ordered = with_running_aggregates(
        points, ["group"], _AXES, sample_all=True, position=running_count()
    )
    ordered, (max_position,) = checkpointed_with_totals(ordered, F.max("position"))
    levels = F.explode(F.lit(list(range((max_position or 1).bit_length()))))
    with_blocks = ordered.withColumn("level", levels).withColumn(
        "block", F.call_function("shiftright", F.col("position"), F.col("level") + 1)
    )
    in_first_half = F.getbit("position", "level") == 0
    with_min_z = with_running_aggregates(
        with_blocks,
        ["group", "level", "block"],
        ["y", "position"],
        rival=min_preceding(F.when(in_first_half, F.col("z"))),
    )
    times_dominated = F.count_if(~in_first_half & (F.col("rival") <= F.col("z"))).alias(
        "n_defeats"
    )
    counts = with_min_z.groupBy(F.struct("group", *_AXES).alias("point")).agg(
        times_dominated
    )
    return counts.filter(F.col("n_defeats") == 0).select("point")
