"""Exact running aggregates over ordered data with skewed keys.

A window sorts all rows of a key in one task. `with_running_aggregates` first splits each hot key
into slices, which are contiguous ranges of its sort order. The window runs within each slice, and
one summary row per slice provides the carryover for earlier and later slices. Slice boundaries
are chosen by sampling; they affect load balancing but never the result.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import ColumnOrName, as_column, record
from tallyhouse.operators.joins import join_group_values
from tallyhouse.session import shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 16
SAMPLE_ONE_IN = 64

_BOUNDARY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowFrame(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()

    def frame(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec for this frame, ordered so that the nearest row comes last."""
        # Spark recomputes a frame that ends in UNBOUNDED FOLLOWING for every row, so implement
        # lookahead as a preceding frame with the sort order reversed.
        direction = F.desc if self is WindowFrame.AFTER else F.asc
        end = {
            WindowFrame.THROUGH: Window.currentRow,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, end.get(self, -1))


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate: the sum if `additive`, otherwise the nearest non-null value."""

    value: Column
    reach: WindowFrame
    additive: bool

    def within_slice(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the running aggregate over the rows of a single slice."""
        return self._fold(self.value).over(self.reach.frame([*keys, "_slice"], order))

    def slice_summary(self, order: Sequence[str]) -> Column:
        """Return an aggregate expression that summarizes a slice for the key's other slices."""
        if self.additive:
            return F.sum(self.value)
        nearest_by = F.min_by if self.reach is WindowFrame.AFTER else F.max_by
        return nearest_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def carry(self, summary_col: str, keys: Sequence[str]) -> Column:
        """Compute a slice's carryover from the slice summaries of its key."""
        carry_frame = (
            WindowFrame.BEFORE if self.reach is WindowFrame.THROUGH else self.reach
        )
        return self._fold(F.col(summary_col)).over(carry_frame.frame(keys, ["_slice"]))

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the slice-local value and the carryover into the result for the whole key."""
        if not self.additive:
            return F.coalesce(local, carry)
        if self.reach is WindowFrame.WHOLE:
            return F.coalesce(carry, local, F.lit(0))
        return F.coalesce(local + carry, local, carry, F.lit(0))

    def _fold(self, value: Column) -> Column:
        return F.sum(value) if self.additive else F.last(value, ignorenulls=True)


class _RunningMin(RunningAggregate):
    """A running minimum that ignores nulls."""

    def slice_summary(self, order: Sequence[str]) -> Column:
        return F.min(self.value)

    def combine(self, local: Column, carry: Column) -> Column:
        return F.least(local, carry)

    def _fold(self, value: Column) -> Column:
        return F.min(value)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row, treating nulls as zero."""
    return RunningAggregate(as_column(value), WindowFrame.THROUGH, additive=True)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the key."""
    return running_sum(F.lit(1))


def group_total(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over all rows of the key, treating nulls as zero."""
    return RunningAggregate(as_column(value), WindowFrame.WHOLE, additive=True)


def previous_value(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(as_column(value), WindowFrame.BEFORE, additive=False)


def next_value(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(as_column(value), WindowFrame.AFTER, additive=False)


def min_preceding(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum non-null value before the current row."""
    return _RunningMin(as_column(value), WindowFrame.BEFORE, additive=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_all: bool = False,
    places: Sequence[Mapping[str, Column]] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry of `aggregates`, partitioned by `keys` in ascending `order`.

    `keys` may be empty for a global ordering. The last `order` column must break all ties.
    Sampling uses only that column, so Spark can push the sample filter down to the scan, below any
    aggregation or explode that preserves it. The sample is collected eagerly and the rest is lazy,
    so `df` must be deterministic. If `df` is cheap to read, set `sample_all` to sample from all
    rows, which gives balanced slices even for small inputs.

    If `places` is given, each row is replicated once per entry with that entry's columns added,
    giving it multiple positions in the sort order. Rows are replicated after the shuffle, so each
    is sent to a given slice only once.
    """
    expanded = _explode_positions(df, places) if places else df
    hot_keys, boundaries = _sample_slice_boundaries(expanded, keys, order, sample_all)
    sliced = _with_slices(expanded, keys, order, hot_keys, boundaries)
    window_input = (
        _shuffle_positions_to_slices(df, keys, order, hot_keys, boundaries, places)
        if places
        else sliced
    )
    windowed = window_input.withColumns(
        {
            f"_local_{name}": agg.within_slice(keys, order)
            for name, agg in aggregates.items()
        }
    )
    if hot_keys:
        # Safe to broadcast: there are fewer hot keys than slices, and each boundary adds one slice
        # to one key, so the carryovers have fewer than 2 * MAX_SLICES rows.
        carryovers = F.broadcast(
            _compute_slice_carryovers(sliced, keys, order, aggregates)
        )
        windowed = join_group_values(windowed, carryovers, [*keys, "_slice"], "left")
    else:
        windowed = windowed.withColumns(
            {f"_carry_{name}": F.lit(None) for name in aggregates}
        )
    result_cols = [
        agg.combine(F.col(f"_local_{name}"), F.col(f"_carry_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return windowed.select(*expanded.columns, *result_cols)


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `_slice`, which holds the slice ID for hot keys and is null for other keys.

    The arguments have the same requirements as in `with_running_aggregates`.
    """
    return _with_slices(df, keys, order, *_sample_slice_boundaries(df, keys, order))


def _explode_positions(
    df: DataFrame, places: Sequence[Mapping[str, Column]]
) -> DataFrame:
    return df.select(
        "*", F.inline(F.array(*[record(**position) for position in places]))
    )


def _shuffle_positions_to_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: set[int],
    boundaries: list[str],
    places: Sequence[Mapping[str, Column]],
) -> DataFrame:
    """Shuffle each row once to each target `_slice`, then explode its positions in that slice."""
    slice_cols = [f"_home_{index}" for index in range(len(places))]
    for position, slice_col in zip(places, slice_cols):
        sliced = _with_slices(
            df.withColumns(dict(position)), keys, order, hot_keys, boundaries
        )
        df = sliced.withColumnRenamed("_slice", slice_col).drop(*position)
    replicated = df.withColumn(
        "_slice", F.explode(F.array_distinct(F.array(*slice_cols)))
    )
    # Set an explicit partition count, or AQE would coalesce partitions by their pre-explode size.
    shuffled = replicated.repartition(
        shuffle_partitions(df.sparkSession), *keys, "_slice"
    )
    tagged_positions = [
        {**position, "_home": F.col(slice_col)}
        for position, slice_col in zip(places, slice_cols)
    ]
    is_in_slice = F.col("_home").eqNullSafe(F.col("_slice"))
    return (
        _explode_positions(shuffled, tagged_positions)
        .filter(is_in_slice)
        .drop("_home", *slice_cols)
    )


def _compute_slice_carryovers(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Return one row per slice of each hot key, with the carryovers from the key's other slices."""
    # Use explode to drop the rows of non-hot keys. Spark would push a filter below the input's
    # shuffles, which would prevent exchange reuse with the windowed branch of the plan.
    slice_id = F.col("_slice")
    hot_rows = sliced.withColumn(
        "_slice", F.explode(F.when(slice_id.isNotNull(), F.array(slice_id)))
    )
    summaries = hot_rows.groupBy(*keys, "_slice").agg(
        *[agg.slice_summary(order).alias(name) for name, agg in aggregates.items()]
    )
    carryovers = [
        agg.carry(name, keys).alias(f"_carry_{name}")
        for name, agg in aggregates.items()
    ]
    return summaries.select(*keys, "_slice", *carryovers)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. At worst, a collision causes a non-hot key to be treated as hot."""
    return F.xxhash64(F.lit(0), *keys)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sample_all: bool = False
) -> tuple[set[int], list[str]]:
    """Return the hashes of keys larger than one slice, and their ascending boundaries as JSON."""
    n_slices = min(
        SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    sample_size = SAMPLES_PER_SLICE * n_slices
    sample_modulus = 1 if sample_all else SAMPLE_ONE_IN
    is_sampled = F.pmod(F.xxhash64(F.lit("sample"), order[-1]), sample_modulus) == 0
    row_hash = F.xxhash64(F.lit("draw"), *keys, *order)
    candidate = record(position=F.struct(*keys, *order), key=_key_hash(keys))
    # Taking one row per hash bucket gives a uniform sample without needing a row count.
    sample = (
        df.filter(is_sampled)
        .groupBy(F.pmod(row_hash, sample_size))
        .agg(F.min_by(candidate, row_hash).alias("drawn"))
        .orderBy("drawn")
        .limit(sample_size)
        .select("drawn.key", F.to_json("drawn.position", _BOUNDARY_JSON_OPTIONS))
        .collect()
    )
    step = len(sample) // n_slices + 1
    hot_keys = {key for key, n in Counter(key for key, _ in sample).items() if n > step}
    return hot_keys, [
        position for key, position in sample[step::step] if key in hot_keys
    ]


def _with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: set[int],
    boundaries: list[str],
) -> DataFrame:
    """Add `_slice`: the number of boundaries at or before the row for hot keys, otherwise null.

    Boundaries are embedded as literals, so slice assignment is deterministic across task retries.
    The binary search uses one projection per level to stay within whole-stage codegen.
    """
    is_hot = _key_hash(keys).isin(*hot_keys)
    boundary_type = df.select(*keys, *order).schema.toNullable()
    sort_key = F.struct(*keys, *order).cast(boundary_type)
    sliced = df.withColumns(
        {"_slice": F.when(is_hot, 0), "_place": F.when(is_hot, sort_key)}
    )
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = F.lit(
            "[" + ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)]) + "]"
        )
        pivot = F.get(
            F.from_json(pivots, ArrayType(boundary_type), _BOUNDARY_JSON_OPTIONS),
            "_slice",
        )
        branch_bit = F.when(pivot <= F.col("_place"), 1).otherwise(0)
        sliced = sliced.withColumn(
            "_slice", F.shiftleft("_slice", 1).bitwiseOR(branch_bit)
        )
    return sliced.drop("_place")
