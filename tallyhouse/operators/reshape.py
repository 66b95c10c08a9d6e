"""Reshape tables between long and wide formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns


def aggregate_with_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    all_margins: bool = False,
    **measures: Column,
) -> DataFrame:
    """Aggregate over a rollup of `dimensions`, or over a cube if `all_margins` is set.

    `margin_code` is the grouping ID: one bit per rolled-up dimension, with the last dimension as
    the lowest bit. It distinguishes a subtotal from a group whose value is actually null.
    """
    grouped = df.cube(*dimensions) if all_margins else df.rollup(*dimensions)
    totals = grouped.agg(
        F.grouping_id().cast("int").alias("margin_code"), *alias_columns(measures)
    )
    return totals.select("margin_code", *dimensions, *measures)


def cross_tabulate(
    df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str]
) -> DataFrame:
    """Pivot row counts per group into `n_<value>` for each of `values`, `n_other` and `n_total`.

    Passing the values explicitly keeps the schema stable for any input and needs only one shuffle.
    """
    pivot_column = F.col(column)
    return df.groupBy(*keys).agg(
        *[F.count_if(pivot_column == value).alias(f"n_{value}") for value in values],
        F.count_if(pivot_column.isNull() | ~pivot_column.isin(*values)).alias(
            "n_other"
        ),
        F.count("*").alias("n_total"),
    )


def summarize_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per group and `metric` with its non-null and null counts, mean, min and max.

    Aggregation runs on the wide table, so only the summaries are unpivoted.
    """
    summaries = [
        F.struct(
            F.count(metric).alias("n_values"),
            F.count_if(F.isnull(metric)).alias("n_missing"),
            F.avg(metric).alias("mean_value"),
            F.min(metric).cast("double").alias("min_value"),
            F.max(metric).cast("double").alias("max_value"),
        ).alias(metric)
        for metric in metrics
    ]
    return (
        df.groupBy(*keys)
        .agg(*summaries)
        .unpivot(list(keys), list(metrics), "metric", "summary")
        .select(*keys, "metric", "summary.*")
    )
