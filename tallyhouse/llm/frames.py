"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.joins import join_group_values, broadcast_if_small


def wrap_rows(df: DataFrame, **extra_cols: ColumnOrName) -> DataFrame:
    """Pack the columns of `df` into a `row` struct and add `extra_cols` as top-level columns."""
    columns = [as_column(value).alias(name) for name, value in extra_cols.items()]
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the `row` struct and add `result_cols`, replacing any fields of the same name."""
    row = F.col("row")
    for name in result_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each `id` that occurs more than once, with a broadcast hint if the result is small."""
    return broadcast_if_small(
        df.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate wrapped rows by `id` and `digest`, adding each group's row count as `n_rows`.

    Duplicate ids are found first by scanning only `id`, so only their rows need to be grouped.
    """
    duplicate_ids = find_duplicate_ids(df)
    with_count = df.withColumn("n_rows", F.lit(1).cast("bigint"))
    if duplicate_ids.isEmpty():
        return with_count
    agg_exprs = [
        F.first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    ]
    deduped = (
        join_group_values(df, duplicate_ids, ["id"], "left_semi")
        .groupBy("id", "digest")
        .agg(*agg_exprs, F.count("*").alias("n_rows"))
    )
    return join_group_values(
        with_count, duplicate_ids, ["id"], "left_anti"
    ).unionByName(deduped)
