"""Ranking operators: deduplication, top-k, NTILE scoring and cumulative share classification."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, alias_columns, record
from tallyhouse.functions.numeric import integer_divide, to_wide_decimal
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    group_total,
    running_count,
    running_sum,
)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row according to `order_by` (nulls sort first).

    Partial aggregation emits one candidate per key per task, so skewed keys are safe. `aggregates`
    are computed over all rows of each key.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest"),
        *alias_columns(aggregates),
    )
    return latest.select(*keys, "_latest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows per key according to `order_by`, with their rank in `rank_no`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark keeps only `k` rows
    per key in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def ntile_for_position(position: Column, total: Column, n_tiles: int) -> Column:
    """Return the SQL NTILE for a 1-based `position` among `total` rows. Larger tiles come first."""
    base_size = integer_divide(total, n_tiles)
    n_large_tiles = total % n_tiles
    in_large_tile = position <= n_large_tiles * (base_size + 1)
    tile_index = F.when(
        in_large_tile, integer_divide(position - 1, base_size + 1)
    ).otherwise(
        integer_divide(position - 1 - n_large_tiles, F.greatest(base_size, F.lit(1)))
    )
    return (tile_index + 1).cast("int")


def ntile_end_position(tile: Column, total: Column, n_tiles: int) -> Column:
    """Return the position of the last row in `tile`, as numbered by `ntile_for_position`."""
    return tile * integer_divide(total, n_tiles) + F.least(tile, total % n_tiles)


def with_ntile_scores(
    df: DataFrame, row_id: str, measures: Mapping[str, Column], n_tiles: int
) -> DataFrame:
    """Add an exact global NTILE score for each integer measure, breaking ties by `row_id`.

    The measures are unpivoted so that a single shuffle sorts all of them.
    """
    measure_structs = [
        record(_score=F.lit(index), _value=value.cast("long"))
        for index, value in enumerate(measures.values())
    ]
    ranked = with_running_aggregates(
        df.select("*", F.inline(F.array(*measure_structs))),
        ["_score"],
        ["_value", row_id],
        _position=running_count(),
        _total=group_total(F.lit(1)),
    )
    tile = ntile_for_position(F.col("_position"), F.col("_total"), n_tiles)
    scores = [
        F.max(F.when(F.col("_score") == index, tile)).alias(name)
        for index, name in enumerate(measures)
    ]
    return ranked.groupBy(*df.columns).agg(*scores)


def classify_by_cumulative_share(
    df: DataFrame,
    row_id: str,
    value: str,
    thresholds: Mapping[str, Fraction],
    default_label: str,
) -> DataFrame:
    """Classify rows by cumulative share of a positive integer `value`, in descending order.

    Adds `rank_no`, `cum_share` and `share_class`. The class is the first label in `thresholds`
    whose threshold is not exceeded, or `default_label` if none applies. Comparisons are exact.
    """
    ranked = with_running_aggregates(
        df.withColumn("_descending", -F.col(value)),
        [],
        ["_descending", row_id],
        rank_no=running_count(),
        _through=running_sum(to_wide_decimal(value)),
        _total=group_total(to_wide_decimal(value)),
    )
    cum_sum = F.col("_through")
    total = F.col("_total")
    class_conditions = {
        label: cum_sum * threshold.denominator <= total * threshold.numerator
        for label, threshold in thresholds.items()
    }
    return ranked.select(
        *df.columns,
        "rank_no",
        (cum_sum.cast("double") / total.cast("double")).alias("cum_share"),
        first_matching_label(class_conditions, default_label).alias("share_class"),
    )
