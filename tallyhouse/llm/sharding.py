"""Partition ordered groups of rows into shards, minimizing the size of the largest shard.

Spark computes each group's offset range from a running sum of sizes. A binary search then finds the
smallest capacity at which greedy packing needs no more than the requested number of shards.

Greedy packing depends only on the groups that contain its boundaries. The search therefore starts
by allowing a boundary at any offset, fetches the groups around the chosen boundaries, and repeats
without splitting those groups. Each iteration solves a relaxation of the real problem, so the first
solution whose boundaries all fall between groups is optimal. This takes two or three lookups, each
fetching at most one block per shard.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.numeric import count_at_most, sum_or_zero, integer_divide
from tallyhouse.llm.frames import unwrap_rows, wrap_rows
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    running_count,
    running_sum,
)
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals

BLOCK_ROWS = 512


class _Group(NamedTuple):
    """A group's offset range in the running sum of sizes, and the position of its first row."""

    start: int
    end: int
    position: int


def assign_minimax_shards(
    df: DataFrame,
    n_shards: int,
    group: ColumnOrName,
    size: ColumnOrName,
    order: ColumnOrName,
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and consecutive.

    Rows are sorted by `group`, then `order`, and each shard is a contiguous range of whole groups.
    The boundaries minimize the largest per-shard sum of `size`. A group that exceeds the capacity
    gets its own shard, so the others stay balanced. With few groups, trailing shards may be empty.
    The input is checkpointed and shuffled, so pass ids and sizes rather than texts.

    Null group keys form a single group, which sorts first. A null or negative size counts as 0.
    Tied and duplicate rows get consecutive slots, and empty input produces empty output. Existing
    `shard` or `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_size = F.greatest(as_column(size).cast("bigint"), F.lit(0))
    row_id = F.monotonically_increasing_id()
    wrapped_df, (total,) = checkpointed_with_totals(
        wrap_rows(df, group=group, order=order, size=row_size, serial=row_id),
        sum_or_zero("size"),
    )
    aggs = {"end": running_sum("size"), "position": running_count()}
    offsets_df = checkpointed(
        with_running_aggregates(wrapped_df, [], ["group", "order", "serial"], **aggs)
    )

    shard_starts = [
        1,
        *_find_optimal_boundaries(
            checkpointed(_build_group_blocks(offsets_df)), total, n_shards
        ),
    ]
    sharded_df = offsets_df.withColumn(
        "shard", _count_up_to(shard_starts, F.col("position")) - 1
    )
    slot = F.col("position") - F.get(_long_array(shard_starts), "shard")
    return unwrap_rows(sharded_df.withColumn("slot", slot), "shard", "slot")


def _build_group_blocks(offsets_df: DataFrame) -> DataFrame:
    """Collect groups of non-zero size into blocks of at most `BLOCK_ROWS` adjacent groups."""
    groups_df = offsets_df.groupBy("group").agg(
        F.min(F.col("end") - F.col("size")).alias("start"),
        F.max("end").alias("end"),
        F.min("position").alias("position"),
    )
    return (
        groups_df.filter(F.col("start") < F.col("end"))
        .groupBy(integer_divide(F.col("position"), BLOCK_ROWS))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_list(F.struct(*_Group._fields)).alias("groups"),
        )
    )


def _find_optimal_boundaries(blocks: DataFrame, total: int, n_shards: int) -> list[int]:
    """Return the starting row position of every shard except the first."""
    known_groups: list[_Group] = []

    def is_feasible(capacity: int) -> bool:
        return (
            len(_find_greedy_boundaries(known_groups, total, capacity, n_shards))
            < n_shards
        )

    while True:
        capacity = bisect_left(range(total), True, lo=1, key=is_feasible)
        boundaries = _find_greedy_boundaries(known_groups, total, capacity, n_shards)
        unresolved = [
            boundary
            for boundary in boundaries
            if _find_group_at(known_groups, boundary) is None
        ]
        if not unresolved:
            return [
                _find_group_at(known_groups, boundary).position
                for boundary in boundaries
            ]
        n_before_start, n_before_end = (
            _count_up_to(unresolved, F.col(name) - 1) for name in ("start", "end")
        )
        group_rows = (
            blocks.filter(n_before_start < n_before_end)
            .select(F.inline("groups"))
            .collect()
        )
        known_groups = sorted([*known_groups, *map(_Group._make, group_rows)])


def _find_greedy_boundaries(
    known_groups: list[_Group], total: int, capacity: int, limit: int
) -> list[int]:
    """Return up to `limit` boundaries, packing shards to `capacity` with known groups kept whole."""
    boundaries, start = [], 0
    while len(boundaries) < limit:
        boundary = start + capacity
        if group := _find_group_at(known_groups, boundary):
            boundary = group.start if group.start > start else group.end
        if boundary >= total:
            break
        boundaries.append(start := boundary)
    return boundaries


def _find_group_at(known_groups: list[_Group], offset: int) -> _Group | None:
    index = bisect_right(known_groups, offset, key=lambda group: group.start) - 1
    return (
        known_groups[index] if index >= 0 and offset < known_groups[index].end else None
    )


def _long_array(values: list[int]) -> Column:
    """Build a constant array as a single expression, regardless of the number of shards."""
    return F.from_json(F.lit(str(values)), "array<bigint>")


def _count_up_to(sorted_values: list[int], value: Column) -> Column:
    return count_at_most(_long_array(sorted_values), len(sorted_values), value)
