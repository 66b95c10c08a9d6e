"""Correlation, linear regression and mutual information between columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import clamp, pearson, varies
from tallyhouse.operators.distribution import cumulative_counts
from tallyhouse.operators.joins import join_group_values, broadcast_if_small
from tallyhouse.sources.literal import literal_frame


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_pairs` and `pearson_r` for each ordered column pair (`metric_a`, `metric_b`).

    Each cell uses all rows where both values are present. One scan computes the upper triangle.
    """
    cells = list(combinations_with_replacement(columns, 2))
    values = [record(cell=F.lit(cell), x=a, y=b) for cell, (a, b) in enumerate(cells)]
    upper_triangle = (
        df.select([F.col(column).cast("double") for column in columns])
        .select(F.inline(F.array(*values)))
        .dropna()
        .groupBy("cell")
        .agg(F.count("*").alias("n_pairs"), pearson("x", "y").alias("pearson_r"))
    )
    cell_lookup = literal_frame(
        df.sparkSession,
        [
            (cell, *pair)
            for cell, (a, b) in enumerate(cells)
            for pair in sorted({(a, b), (b, a)})
        ],
        "cell int, metric_a string, metric_b string",
    )
    return (
        cell_lookup.join(upper_triangle, "cell", "left")
        .drop("cell")
        .fillna(0, ["n_pairs"])
    )


def centred_ranks(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return each distinct value with its mid-rank minus the mean rank, in `output_col`.

    The result is broadcast if small, so joining on a low-cardinality column avoids a shuffle.
    """
    rank = (2 * F.col("n_through") - F.col("n") - F.col("n_total")) / 2
    return broadcast_if_small(
        cumulative_counts(df, [], column).select(column, rank.alias(output_col))
    )


def rank_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with `n_pairs` and `spearman_rho`, using exact ranks with ties averaged."""
    pairs = df.select(x, y).dropna()
    ranked = join_group_values(pairs, centred_ranks(pairs, x, "_x"), [x])
    ranked = join_group_values(ranked, centred_ranks(pairs, y, "_y"), [y])
    rank_x, rank_y = F.col("_x"), F.col("_y")
    rho = F.try_divide(
        F.sum(rank_x * rank_y), F.sqrt(F.sum(rank_x**2) * F.sum(rank_y**2))
    )
    return ranked.agg(
        F.count("*").alias("n_pairs"), clamp(rho, -1.0, 1.0).alias("spearman_rho")
    )


def fit_grouped_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress `y` on `x` per group by OLS, returning `n_rows`, `slope`, `intercept`, `r_squared`.

    A constant `x` gives a null fit. A constant `y` gives a zero slope and a null `r_squared`.
    """
    raw_slope = F.when(
        varies(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    slope = F.when(varies(x), raw_slope)
    return (
        df.dropna(subset=[x, y])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            (pearson(x, y) ** 2).alias("r_squared"),
        )
    )


def compute_mutual_information(
    df: DataFrame, outcome: Column, factors: Mapping[str, Column]
) -> DataFrame:
    """Compute each categorical factor's mutual information with a boolean outcome in one scan.

    Returns each `factor` with `n_levels` (null counts as a level), `mutual_bits`, and the
    `explained_share` of the outcome's entropy. Rows with a null outcome are ignored.
    """

    def total_entropy(n_true: Column, n: Column) -> Column:
        class_counts = (n_true, n - n_true)
        return sum(
            F.when(count > 0, count * F.log2(n / count)).otherwise(0.0)
            for count in class_counts
        )

    levels = [
        record(factor=F.lit(name), level=value.cast("string"))
        for name, value in factors.items()
    ]
    n_true, n = F.col("n_true"), F.col("n")
    outcome_entropy = total_entropy(F.sum(n_true), F.sum(n))
    information_gain = F.greatest(
        outcome_entropy - F.sum(total_entropy(n_true, n)), F.lit(0.0)
    )
    return (
        df.filter(outcome.isNotNull())
        .select(outcome.alias("outcome"), F.inline(F.array(*levels)))
        .groupBy("factor", "level")
        .agg(F.count_if("outcome").alias("n_true"), F.count("*").alias("n"))
        .groupBy("factor")
        .agg(
            F.count("*").alias("n_levels"),
            (information_gain / F.sum(n)).alias("mutual_bits"),
            F.try_divide(information_gain, outcome_entropy).alias("explained_share"),
        )
    )
