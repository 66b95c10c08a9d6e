"""Test that sketch and sampling estimates stay within their stated error bounds."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.jobs.daily_activity import approx_distinct_shoppers
from tallyhouse.operators.sampling import bootstrap_mean, sample_strata
from tallyhouse.operators.sketches import (
    build_daily_theta_sketches,
    find_heavy_hitters,
    estimate_overlaps,
)
from tallyhouse.plans.estimates import (
    approx_quantiles,
    bootstrap_mean_interval,
    stratified_sample,
)
from tests.support import assert_rows, query_duckdb


def test_approx_distinct_shoppers_is_within_two_percent(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        """WITH seen AS (SELECT shopper_id, logged_ts::DATE AS day FROM activity
                         WHERE shopper_id IS NOT NULL)
           SELECT 'day', day, count(DISTINCT shopper_id) FROM seen GROUP BY 2
           UNION ALL SELECT 'month', date_trunc('month', day)::DATE, count(DISTINCT shopper_id)
                     FROM seen GROUP BY 2
           UNION ALL SELECT 'all', NULL, count(DISTINCT shopper_id) FROM seen""",
    )
    estimates = {
        row[:2]: row[2] for row in approx_distinct_shoppers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.02
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    dwell_times_by_kind = dict(
        query_duckdb(
            data_dir,
            """SELECT event_kind, list(dwell_ms) FROM (SELECT DISTINCT * FROM activity)
               WHERE dwell_ms IS NOT NULL GROUP BY 1""",
        )
    )
    estimates = approx_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(dwell_times_by_kind)
    for kind, percentile, n, estimate in estimates:
        dwell_times = np.array(dwell_times_by_kind[kind])
        assert n == len(dwell_times) and estimate in dwell_times
        assert (dwell_times < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (dwell_times <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS value"
    )
    df = spark.range(50_000, numPartitions=9).selectExpr(value_expr)
    assert_rows(find_heavy_hitters(df, "value", Fraction(1, 100)), [(-1, 500, 50_000)])


def test_sample_takes_ten_percent_of_each_stratum(spark, data_dir):
    purchases = query_duckdb(
        data_dir, "SELECT purchase_id, channel, outcome, total_cents FROM purchases"
    )
    stratum_sizes = Counter(row[1:3] for row in purchases)
    sample = stratified_sample(spark, data_dir).collect()
    assert len({row[:4] for row in sample} & set(purchases)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: -(-n // 10) for key, n in stratum_sizes.items()
    }
    assert all(row.stratum_size == stratum_sizes[row[1:3]] for row in sample)
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(purchases))


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    def get_sampled_ids(df, seed):
        sample_df = sample_strata(df, ["big"], "id", Fraction(1, 10), seed)
        return {row.id for row in sample_df.collect()}

    df = spark.range(20_000).selectExpr("id", "id % 10 > 0 AS big")
    ids = get_sampled_ids(df, seed=0)
    assert (
        ids == get_sampled_ids(df.repartition(5), seed=0) != get_sampled_ids(df, seed=1)
    )
    assert abs(np.mean([i < 10_000 for i in ids]) - 0.5) < 2.5 / math.sqrt(len(ids))


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    exact_stats = query_duckdb(
        data_dir,
        """SELECT category, count(*), avg(stars), stddev_samp(stars) / sqrt(count(*))
           FROM (SELECT DISTINCT * FROM reviews) JOIN products USING (product_id)
           WHERE stars BETWEEN 1 AND 5 GROUP BY 1""",
    )
    intervals_df = bootstrap_mean_interval(spark, data_dir)
    assert_rows(
        intervals_df.drop("ci_low", "ci_high"), [row[:3] for row in exact_stats]
    )
    std_errors = {row[0]: row[3] for row in exact_stats}
    for category, n, mean, ci_low, ci_high in intervals_df.collect():
        assert 1 <= ci_low <= ci_high <= 5
        if n >= 50:
            std_error = std_errors[category]
            normal_interval = (mean - 1.96 * std_error, mean + 1.96 * std_error)
            assert (ci_low, ci_high) == pytest.approx(
                normal_interval, abs=0.6 * std_error
            )


def test_bootstrap_is_deterministic_and_exact_for_constant_values(frame):
    rows = (
        [("mixed", i % 5) for i in range(60)]
        + [("equal", 3)] * 9
        + [(None, 5), ("none", None)]
    )
    df = frame(rows, "key string, value int")
    intervals_df = bootstrap_mean(df, ["key"], "value")
    assert_rows(
        bootstrap_mean(df.repartition(5), ["key"], "value"), intervals_df.collect()
    )
    assert_rows(
        intervals_df.filter("n_rows < 60"),
        [("equal", 9, 3.0, 3.0, 3.0), (None, 1, 5.0, 5.0, 5.0)],
    )


def test_overlap_estimates_are_within_error_bounds(spark):
    # Day d has 20,000 consecutive IDs starting at 1,500 * d, so days n apart share 20,000 - 1,500 * n.
    visits_df = spark.range(12 * 20_000).selectExpr(
        "date_add(DATE '2024-11-01', int(id div 20000)) AS ts",
        "id % 20000 + 1500 * (id div 20000) AS visitor",
    )
    sketches_df = build_daily_theta_sketches(
        visits_df.union(visits_df), "ts", "visitor", log_size=10
    )
    rows = estimate_overlaps(sketches_df, max_lag=20, log_size=10).collect()
    error_ratios = [
        abs(row.n_shared - 20_000 + 1500 * row.lag_days) / row.shared_error
        for row in rows
    ]
    assert len(rows) == 66 and 0.3 < max(error_ratios) < 3
    assert all(row.shared_error < 700 for row in rows)
