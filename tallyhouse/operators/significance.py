"""Test statistics for differences between groups, each computed from small aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import sum_or_zero, varies, to_wide_decimal
from tallyhouse.operators.correlation import centred_ranks
from tallyhouse.operators.joins import join_group_values, with_group_aggregates
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    group_total,
    running_sum,
)
from tallyhouse.operators.pairs import explode_pairs
from tallyhouse.sources.scratch import checkpointed

Z_95_PERCENT = 1.96
MAX_PAIRED_GROUPS = 100_000


def independence_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Run Pearson's chi-square test of independence on two categorical columns.

    Returns `n_rows`, `chi2`, `dof` and `cramers_v`. Empty contingency table cells are never
    materialized. Each contributes its expected count, and these sum to the total minus the expected
    counts of the non-empty cells.
    """
    observed = F.col("count")
    cells = checkpointed(df.dropna(subset=[a, b]).groupBy(a, b).count())
    b_totals = cells.groupBy(b).agg(F.sum(observed).alias("_b_total"))
    contingency = join_group_values(
        with_group_aggregates(cells, [a], _a_total=F.sum(observed)), b_totals, [b]
    )
    contingency = contingency.withColumn("_total", cells.agg(F.sum(observed)).scalar())

    marginal_product = to_wide_decimal("_a_total") * F.col("_b_total")
    expected = marginal_product.cast("double") / F.col("_total")
    sums = contingency.agg(
        sum_or_zero(observed).alias("n_rows"),
        F.sum((observed - expected) ** 2 / expected).alias("occupied"),
        F.sum(marginal_product).alias("covered"),
        F.count_distinct(a).alias("r"),
        F.count_distinct(b).alias("c"),
    )
    n, r, c = F.col("n_rows"), F.col("r"), F.col("c")
    is_testable = F.least(r, c) >= 2
    empty_cells_chi2 = (to_wide_decimal(n) * n - F.col("covered")).cast("double") / n
    chi2 = F.when(is_testable, F.col("occupied") + empty_cells_chi2)
    return sums.select(
        n,
        chi2.alias("chi2"),
        F.when(is_testable, (r - 1) * (c - 1)).otherwise(0).alias("dof"),
        F.sqrt(F.try_divide(chi2, n.cast("double") * (F.least(r, c) - 1))).alias(
            "cramers_v"
        ),
    )


def _group_moments(df: DataFrame, group: str, column: str) -> DataFrame:
    """Compute each group's size `n`, `mean`, sum of squared deviations `squares`, and the mean's
    `offset` from a shared reference value. Offsets avoid catastrophic cancellation when subtracting
    large, nearly equal means.
    """
    valid_df = df.select(group, column).dropna()
    value = F.col(column)
    reference = F.lit(next((row[column] for row in valid_df.take(1)), 0))
    shifted = F.coalesce(
        F.try_subtract(value, reference), value.cast("double") - reference
    )
    variance = F.when(varies(value), F.var_pop(shifted)).otherwise(0.0)
    return checkpointed(
        valid_df.groupBy(group).agg(
            F.count("*").alias("n"),
            F.avg(value).alias("mean"),
            F.avg(shifted).alias("offset"),
            (F.count("*") * variance).alias("squares"),
        )
    )


def welch_tests(df: DataFrame, group: str, column: str) -> DataFrame:
    """Run Welch's t-test on every pair of groups, with `group_a` < `group_b`.

    Returns `n_a`, `n_b`, `mean_a`, `mean_b`, `t_stat` and `dof`. The last two are null if either
    group has one row or both have zero variance. Only the per-group summaries are paired. They are
    collected into a single row, so more than `MAX_PAIRED_GROUPS` groups (five billion tests) raises
    `ValueError`.
    """
    n = F.col("n")
    mean_variance = F.try_divide(F.col("squares") / n, n - 1)
    summary = record(name=group, n=n, mean="mean", offset="offset", error=mean_variance)
    moments = _group_moments(df, group, column)
    if moments.count() > MAX_PAIRED_GROUPS:
        raise ValueError(
            f"{group} has more than {MAX_PAIRED_GROUPS} values to compare in pairs"
        )
    summaries = moments.agg(F.sort_array(F.collect_list(summary)).alias("groups"))
    a, b = F.col("a"), F.col("b")
    diff_variance = a["error"] + b["error"]
    dof_denominator = F.try_divide(a["error"] ** 2, a["n"] - 1) + F.try_divide(
        b["error"] ** 2, b["n"] - 1
    )
    return explode_pairs(summaries, "groups").select(
        a["name"].alias("group_a"),
        b["name"].alias("group_b"),
        a["n"].alias("n_a"),
        b["n"].alias("n_b"),
        a["mean"].alias("mean_a"),
        b["mean"].alias("mean_b"),
        F.try_divide(a["offset"] - b["offset"], F.sqrt(diff_variance)).alias("t_stat"),
        F.try_divide(diff_variance**2, dof_denominator).alias("dof"),
    )


def analysis_of_variance(df: DataFrame, group: str, column: str) -> DataFrame:
    """Run a one-way ANOVA.

    Returns `n_rows`, `n_groups`, `ss_between`, `ss_within`, `f_stat` and `eta_squared`.
    """
    n, offset = F.col("n"), F.col("offset")
    moments = with_group_aggregates(
        _group_moments(df, group, column), [], _overall=F.sum(n * offset) / F.sum(n)
    )
    ss_between_expr = F.sum(n * (offset - F.col("_overall")) ** 2)
    sums = moments.agg(
        sum_or_zero(n).alias("n_rows"),
        F.count("*").alias("n_groups"),
        F.when(varies(offset), ss_between_expr).otherwise(0.0).alias("ss_between"),
        sum_or_zero("squares").alias("ss_within"),
    )
    ss_between = F.col("ss_between")
    ss_within = F.col("ss_within")
    n_groups = F.col("n_groups")
    f_stat = F.try_divide(
        ss_between * (F.col("n_rows") - n_groups), ss_within * (n_groups - 1)
    )
    return sums.withColumns(
        {
            "f_stat": f_stat,
            "eta_squared": F.try_divide(ss_between, ss_between + ss_within),
        }
    )


def kruskal_wallis_test(df: DataFrame, group: str, column: str) -> DataFrame:
    """Run the Kruskal-Wallis test, returning `n_rows`, `n_groups` and the tie-corrected `h_stat`.

    H is the between-group fraction of the rank variance, multiplied by n - 1.
    """
    valid_df = df.select(group, column).dropna()
    rank = F.col("_rank")
    group_stats = (
        join_group_values(valid_df, centred_ranks(valid_df, column, "_rank"), [column])
        .groupBy(group)
        .agg(
            F.count("*").alias("n"),
            (F.sum(rank) * F.avg(rank)).alias("between"),
            F.sum(rank**2).alias("squares"),
        )
    )
    h_stat = (F.sum("n") - 1) * F.try_divide(F.sum("between"), F.sum("squares"))
    return group_stats.agg(
        sum_or_zero("n").alias("n_rows"),
        F.count("*").alias("n_groups"),
        F.when(F.count("*") > 1, h_stat).alias("h_stat"),
    )


def _two_sample_cumulative_counts(
    df: DataFrame, keys: Sequence[str], column: str, in_first: Column
) -> DataFrame:
    """Compute each sample's count, cumulative count and total size per group and distinct value."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(
            F.count_if(in_first).alias("_first"), F.count_if(~in_first).alias("_second")
        )
    )
    return with_running_aggregates(
        counts,
        keys,
        [column],
        _first_through=running_sum("_first"),
        _second_through=running_sum("_second"),
        n_first=group_total("_first"),
        n_second=group_total("_second"),
    )


def compute_ks_distance(
    df: DataFrame, keys: Sequence[str], column: str, in_first: Column
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per group between the `in_first` rows and the rest.

    Returns `n_first`, `n_second`, `ks_distance` and `at_value`, the smallest value attaining it.
    The last two are null if either sample is empty. Empirical CDFs are compared as exact fractions.
    """
    cum_counts = _two_sample_cumulative_counts(df, keys, column, in_first)
    n_first = to_wide_decimal("n_first")
    n_second = to_wide_decimal("n_second")
    scaled_diff = F.abs(
        F.col("_first_through") * n_second - F.col("_second_through") * n_first
    )
    max_diffs = cum_counts.groupBy(*keys, "n_first", "n_second").agg(
        F.min(record(negated_gap=-scaled_diff, value=column)).alias("_widest")
    )
    denominator = (n_first * n_second).cast("double")
    distance = F.try_divide(F.abs("_widest.negated_gap").cast("double"), denominator)
    return max_diffs.select(
        *keys,
        "n_first",
        "n_second",
        distance.alias("ks_distance"),
        F.when(denominator > 0, F.col("_widest.value")).alias("at_value"),
    )


def rank_sum_test(
    df: DataFrame, keys: Sequence[str], column: str, in_first: Column
) -> DataFrame:
    """Run the Mann-Whitney U test per group, comparing the `in_first` rows with the rest.

    `u_stat` counts the pairs in which the first sample has the larger value, with ties counting as
    half, and `superiority` is its fraction of all pairs. `z_stat` is corrected for ties. The pairs
    are never materialized.
    """
    first_count = F.col("_first").cast("double")
    second_count = F.col("_second")
    tie_count = first_count + second_count
    sums = (
        _two_sample_cumulative_counts(df, keys, column, in_first)
        .groupBy(*keys)
        .agg(
            sum_or_zero("_first").alias("n_first"),
            sum_or_zero("_second").alias("n_second"),
            sum_or_zero(
                first_count * (F.col("_second_through") - second_count / 2)
            ).alias("u_stat"),
            F.sum(tie_count**3 - tie_count).alias("_ties"),
        )
    )
    n_first = F.col("n_first").cast("double")
    n_pairs = n_first * F.col("n_second")
    n = n_first + F.col("n_second")
    variance = n_pairs / 12 * F.try_divide(n**3 - n - F.col("_ties"), n * (n - 1))
    return sums.withColumns(
        {
            "superiority": F.try_divide("u_stat", n_pairs),
            "z_stat": F.try_divide(F.col("u_stat") - n_pairs / 2, F.sqrt(variance)),
        }
    ).drop("_ties")


def two_proportion_test(df: DataFrame, in_b: Column, success: Column) -> DataFrame:
    """Run a two-proportion z-test on the `success` rates of arm B (`in_b`) and arm A (the rest).

    Returns one row with `n_a`, `n_b`, `rate_a`, `rate_b`, the 95% confidence interval (`diff_low`,
    `diff_high`) for `rate_b - rate_a`, and the pooled `z_stat`.
    """
    arm_counts = df.agg(
        F.count_if(~in_b).alias("n_a"),
        F.count_if(in_b).alias("n_b"),
        F.count_if(~in_b & success).alias("hits_a"),
        F.count_if(in_b & success).alias("hits_b"),
    )
    n_a, n_b, successes_a, successes_b = map(F.col, arm_counts.columns)
    rate_a = F.try_divide(successes_a, n_a)
    rate_b = F.try_divide(successes_b, n_b)
    pooled_rate = F.try_divide(successes_a + successes_b, n_a + n_b)

    def standard_error(p_a: Column, p_b: Column) -> Column:
        return F.sqrt(
            F.try_divide(p_a * (1 - p_a), n_a) + F.try_divide(p_b * (1 - p_b), n_b)
        )

    difference = rate_b - rate_a
    margin_of_error = Z_95_PERCENT * standard_error(rate_a, rate_b)
    return arm_counts.select(
        n_a,
        n_b,
        rate_a.alias("rate_a"),
        rate_b.alias("rate_b"),
        (difference - margin_of_error).alias("diff_low"),
        (difference + margin_of_error).alias("diff_high"),
        F.try_divide(difference, standard_error(pooled_rate, pooled_rate)).alias(
            "z_stat"
        ),
    )
