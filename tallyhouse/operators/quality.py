"""Data quality checks, column profiling and missing value imputation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from tallyhouse.functions.columns import first_matching_label, record
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.operators.distribution import exact_quantiles
from tallyhouse.operators.joins import (
    join_group_values,
    broadcast_if_small,
    salted_join,
    with_group_aggregates,
)
from tallyhouse.session import default_settings, shuffle_partitions
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import checkpointed

CELLS_PER_TASK = 2**22
MAX_PROFILE_TASKS = 2**15
# A distinct value takes a few bytes on disk or in a shuffle, but about 100 bytes during
# aggregation. At Spark's default partition sizes, each task would need gigabytes of memory.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def _profile_cell(number: int, field: StructField) -> Column:
    """Build a struct of a column's index and value, storing the value in the field for its type."""
    value = F.col(f"`{field.name}`")
    dtypes = {"integer": "long", "time": "timestamp_ntz", "text": "string"}
    if isinstance(field.dataType, IntegralType):
        values = {"integer": value}
    elif isinstance(field.dataType, TimestampNTZType):
        values = {"time": value}
    elif isinstance(field.dataType, StringType):
        values = {"text": value}
    else:
        # Unlike a cast to string, JSON distinguishes ["a, b"] from ["a", "b"].
        json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        values = {
            "text": F.when(value.isNotNull(), F.to_json(F.array(value), json_options))
        }
    fields = {
        name: values.get(name, F.lit(None)).cast(dtype)
        for name, dtype in dtypes.items()
    }
    return record(number=F.lit(number), **fields)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, non-null and exact distinct counts, the min and max
    of integer and `timestamp_ntz` columns, and the maximum length of string columns.

    Rows are counted first so that larger tables get more partitions rather than larger ones. All
    columns are then profiled eagerly in a single scan.
    """
    spark = df.sparkSession
    fields = list(enumerate(df.schema))
    cells = df.select(F.inline(F.array(*[_profile_cell(*field) for field in fields])))
    is_null = F.isnull("integer") & F.isnull("time") & F.isnull("text")
    n = F.col("count")
    string_indices = [
        index for index, field in fields if isinstance(field.dataType, StringType)
    ]
    profile = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("number")
        .agg(
            sum_or_zero(F.when(is_null, n)).alias("n_null"),
            sum_or_zero(F.when(~is_null, n)).alias("n_filled"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min("integer").alias("min_value"),
            F.max("integer").alias("max_value"),
            F.min("time").alias("min_ts"),
            F.max("time").alias("max_ts"),
            F.max(F.when(F.col("number").isin(string_indices), F.length("text"))).alias(
                "max_length"
            ),
        )
    )
    n_required = min(
        math.ceil(df.count() * len(fields) / CELLS_PER_TASK), MAX_PROFILE_TASKS
    )
    n_tasks = max(n_required, shuffle_partitions(spark))
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks)
    }
    with default_settings(spark, SMALL_PARTITION_SETTINGS | aqe_settings):
        profile = checkpointed(profile)
    column_names = literal_frame(
        spark, enumerate(df.columns), "number int, column_name string"
    )
    named_profile = column_names.join(F.broadcast(profile), "number", "left").drop(
        "number"
    )
    return named_profile.fillna(0, ["n_null", "n_filled", "n_distinct"])


def count_null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by null pattern, returning the names of the null columns as `missing`, `n_rows`
    and their `share` of all rows. `missing` is empty for rows with no nulls.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(name), name) for name in columns]))
    patterns = (
        df.groupBy(*[F.isnull(name).alias(name) for name in columns])
        .agg(F.count("*").alias("n_rows"))
        .select(missing.alias("missing"), "n_rows")
    )
    return with_group_aggregates(patterns, [], _total=F.sum("n_rows")).select(
        "missing", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def count_values(df: DataFrame, column: str, cleaned: Column) -> DataFrame:
    """Return `n_rows`, `share` and `n_spellings` (distinct raw values) per `cleaned` value."""
    counts = (
        df.groupBy(column)
        .count()
        .select(cleaned.alias("_cleaned"), column, "count")
        .groupBy("_cleaned")
        .agg(F.sum("count").alias("n_rows"), F.count(column).alias("n_spellings"))
    )
    return with_group_aggregates(counts, [], _total=F.sum("n_rows")).select(
        F.col("_cleaned").alias(column),
        "n_rows",
        (F.col("n_rows") / F.col("_total")).alias("share"),
        "n_spellings",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return each duplicate key with `n_rows`, its distinct row count (`n_variants`), whether its
    rows differ (`is_conflict`), and its lowest `row_id` (`first_id`).
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_variants"),
            (F.count("*") > 1).alias("is_conflict"),
            F.min(row_id).alias("first_id"),
        )
        .filter(F.col("n_rows") > 1)
    )


def find_orphans(
    df: DataFrame, row_id: str, link: str, parent_df: DataFrame
) -> DataFrame:
    """Return `row_id` and `sought_id` for rows whose non-null foreign key `link` has no parent.

    `parent_df` must have a unique key column with the same name as `link`. Skewed keys are salted.
    Rows are deduplicated after the anti join, when only the few orphans remain.
    """
    child_df = (
        df.filter(F.isnotnull(link)).select(row_id, link).toDF("row_id", "sought_id")
    )
    unmatched = salted_join(
        child_df, parent_df.select(link).toDF("sought_id"), "sought_id", "anti"
    )
    return unmatched.select(*child_df.columns).distinct()


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the checked, skipped (null) and failed (false) rows for each rule in a single pass."""
    rule_counts = [
        record(
            rule_name=F.lit(name),
            n_checked=F.count(rule),
            n_skipped=F.count_if(rule.isNull()),
            n_failed=F.count_if(~rule),
        )
        for name, rule in rules.items()
    ]
    return (
        df.agg(F.array(*rule_counts).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("fail_share", F.try_divide("n_failed", "n_checked"))
    )


def fill_with_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add `filled`: `column` with nulls imputed by the group median, or else the overall median.

    `fill_source` records the source: 'given', 'group', 'overall', or 'none' if no value exists.
    """
    overall_median = exact_quantiles(df, [], column, median=0.5).scalar()
    group_medians = broadcast_if_small(exact_quantiles(df, keys, column, _median=0.5))
    joined = join_group_values(df, group_medians, keys, "left")
    sources = {
        "given": F.col(column),
        "group": F.col("_median"),
        "overall": F.col("_overall"),
    }
    source_conditions = {label: value.isNotNull() for label, value in sources.items()}
    return joined.withColumn("_overall", overall_median).select(
        *df.columns,
        F.coalesce(*sources.values()).alias("filled"),
        first_matching_label(source_conditions, "none").alias("fill_source"),
    )
