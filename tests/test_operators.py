"""Test operators on small DataFrames against hand-computed or brute-force results."""

import itertools
import random
from datetime import timedelta
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import (
    baskets,
    correlation,
    distribution,
    journeys,
    linking,
    outliers,
    pairs,
    quality,
    ranking,
    series,
    significance,
    thinning,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.session import default_settings
from tests.support import assert_rows, at

TIMELINE = Timeline(("key",), "ts", "id")
EVENTS_SCHEMA = "key int, ts timestamp_ntz, id long"
NOON = at("2024-05-01 12:00")
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)


@pytest.mark.parametrize("n_tiles", [1, 5, 10])
def test_ntile_for_position_matches_spark_ntile(frame, n_tiles):
    df = frame(
        [(n, i) for n in range(1, 24) for i in range(1, n + 1)], "n long, i long"
    )
    ntile = F.ntile(n_tiles).over(Window.partitionBy("n").orderBy("i"))
    tiles = df.select(ranking.ntile_for_position(df.i, df.n, n_tiles), ntile).collect()
    assert all(actual == expected for actual, expected in tiles)


def test_cumulative_share_thresholds_use_exact_comparison(frame):
    large_value = 10**17
    thresholds = {"A": Fraction(4, 5)}
    for top_value, expected in ((4 * large_value, "A"), (4 * large_value + 1, "rest")):
        df = frame([(1, top_value), (2, large_value)], "id long, value long")
        classified_df = ranking.classify_by_cumulative_share(
            df, "id", "value", thresholds, "rest"
        )
        assert_rows(
            classified_df.select("id", "share_class"), [(1, expected), (2, "rest")]
        )


def test_quantiles_match_numpy(frame, fine_slices):
    rng = np.random.default_rng(1)
    groups = {
        size: rng.integers(-20, 20, size).tolist() for size in (1, 2, 3, 4, 11, 500)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probs = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.75, "most": 1.0}
    result = distribution.exact_quantiles(
        frame(rows, "key int, x int"), ["key"], "x", **probs
    )
    assert_rows(
        result, [(key, *np.quantile(x, [*probs.values()])) for key, x in groups.items()]
    )


def test_shape_statistics_are_shift_invariant(frame):
    rows = [
        (offset, offset + x) for offset in (0, 2**31 - 9) for x in (0, 0, 0, 1, 1, 2, 7)
    ]
    stats_df = distribution.describe(frame(rows, "offset int, x int"), ["offset"], "x")
    baseline, shifted = stats_df.select("sd", "skew", "excess_kurtosis").collect()
    assert tuple(baseline) == pytest.approx(tuple(shifted), abs=1e-12)


def test_describe_handles_single_row_and_constant_groups(frame):
    df = frame([("one", 0.1), *[("equal", 0.1)] * 3], "key string, x double")
    expected = [
        ("one", 1, 0.1, None, 0.1, 0.1, 0.1, None, None),
        ("equal", 3, 0.1, 0.0, 0.1, 0.1, 0.1, None, None),
    ]
    assert_rows(distribution.describe(df, ["key"], "x"), expected)


@pytest.mark.parametrize(
    ("data_type", "values", "counts"),
    [
        ("long", [5, 5], [0, 2]),
        ("long", [-(2**63), -2, -1, 2**63 - 2], [2, 2]),
        ("double", [0.0, 0.49, 0.5, 1.0, None], [2, 2]),
    ],
)
def test_histogram_edges(frame, data_type, values, counts):
    bins_df = distribution.equal_width_bins(
        frame(zip(values), f"x {data_type}"), "x", 2
    )
    assert_rows(bins_df.select("bin_no", "n_rows"), enumerate(counts, 1))


def test_profile_counts_distinct_nested_values(frame):
    df = frame(
        [(["a, b"], 0.5), (["a", "b"], 0.5), (None, None)],
        "tags array<string>, x double",
    )
    profile_df = quality.profile_columns(df)
    counts_df = profile_df.select("column_name", "n_null", "n_distinct", "max_length")
    assert_rows(counts_df, [("tags", 1, 2, None), ("x", 1, 1, None)])


def test_median_imputation_handles_all_null_column(frame):
    imputed_df = quality.fill_with_median(
        frame([("a", None)], "key string, x long"), ["key"], "x"
    )
    assert_rows(imputed_df, [("a", None, None, "none")])


def test_regression_and_rank_correlation_handle_constant_columns(frame):
    rows = [
        row for v in (1.0, 2.0, 4.0) for row in (("flat x", 0.1, v), ("flat y", v, 0.1))
    ]
    df = frame(rows, "key string, x double, y double").repartition(3)
    expected = [("flat x", 3, None, None, None), ("flat y", 3, 0.0, 0.1, None)]
    assert_rows(correlation.fit_grouped_regression(df, ["key"], "x", "y"), expected)
    assert_rows(
        correlation.rank_correlation(df.where("key = 'flat x'"), "x", "y"), [(3, None)]
    )


@pytest.mark.parametrize("offset", [0, 10**18])
def test_anova_is_shift_invariant(frame, offset):
    rows = [
        (key, offset + x)
        for key, x in [("a", 1), ("a", 3), ("b", 5), ("b", 7), ("b", 9)]
    ]
    result = significance.analysis_of_variance(
        frame(rows, "key string, x long"), "key", "x"
    )
    assert_rows(result, [(5, 2, 30.0, 10.0, 9.0, 0.75)])


def test_significance_statistics_are_null_for_zero_variance(frame):
    df = frame([("a", 7), ("a", 7), ("b", 9), ("b", 9), ("c", 9)], "key string, x long")
    welch_df = significance.welch_tests(df, "key", "x").select(
        "group_a", "group_b", "t_stat", "dof"
    )
    assert_rows(
        welch_df, [(*pair, None, None) for pair in itertools.combinations("abc", 2)]
    )
    assert_rows(
        significance.analysis_of_variance(df, "key", "x"), [(5, 3, 4.8, 0.0, None, 1.0)]
    )
    assert_rows(
        significance.independence_test(df.where("x = 9"), "key", "x"),
        [(3, None, 0, None)],
    )


@pytest.mark.parametrize("alpha", [0.001, 0.2, 1.0])
def test_exponential_smoothing_propagates_state_across_blocks(frame, alpha):
    rng = np.random.default_rng(2)
    steps = np.sort(rng.choice(np.arange(-900, 900), 700, replace=False)).tolist()
    values = pd.Series(rng.normal(50, 20, len(steps)))
    df = frame(zip(itertools.repeat(1), steps, values), "key int, step long, x double")
    smoothed_df = series.smooth_exponentially(df, ["key"], "step", "x", alpha)
    expected = values.ewm(alpha=alpha, adjust=False).mean()
    assert_rows(smoothed_df.select("step", "smoothed"), zip(steps, expected))


@pytest.mark.parametrize(("n_steps", "n_seasonal"), [(12, 0), (13, 13)])
def test_seasonal_effects_require_trend_for_every_weekday(spark, n_steps, n_seasonal):
    df = spark.range(n_steps).selectExpr("1 AS key", "id", "id * id AS x")
    components_df = series.decompose(df, ["key"], df.id, "x", 7)
    assert components_df.dropna(subset="seasonal").count() == n_seasonal


def test_distributed_sigma_clip_matches_single_task_result(frame, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [
        (key, round(x, 1))
        for key in (None, 1, 2)
        for x in rng.standard_cauchy(150).tolist()
    ]
    df = frame([*rows, (3, 0.1), *[(4, 0.1)] * 3, (5, None)], "key int, x double")
    single_task_rows = outliers.sigma_clip(df, ["key"], "x").collect()
    assert max(row.n_passes for row in single_task_rows) > 3
    monkeypatch.setattr(outliers, "MAX_VALUES_IN_TASK", 0)
    assert_rows(outliers.sigma_clip(df, ["key"], "x"), single_task_rows)


def test_explode_pairs_returns_all_pairs_across_tiles(frame, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_WIDTH", 3)
    df = frame(
        [(size, list(range(size))) for size in range(11)],
        "size int, members array<int>",
    )
    expected = [
        (n, *pair) for n in range(11) for pair in itertools.combinations(range(n), 2)
    ]
    assert_rows(pairs.explode_pairs(df, "members"), expected)


@pytest.mark.parametrize(("n_with_both", "n_sets"), [(6, 1), (7, 3)])
def test_frequent_itemsets_apply_min_support_exactly(frame, n_with_both, n_sets):
    rows = [(i, "a") for i in range(100)] + [(i, "b") for i in range(n_with_both)]
    df = frame(rows, "basket int, item string")
    assert (
        baskets.find_frequent_itemsets(df, "basket", "item", Fraction(7, 100)).count()
        == n_sets
    )


def test_connected_components_handle_long_chains_and_hubs(frame):
    shuffled = random.Random(6).sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled),
        (7, 7),
        (1, 0),
    ]
    edges += [(2999, leaf) for leaf in range(2000, 2300)]
    roots_df = linking.connected_components(frame(edges, "a long, b long"))
    nodes = {node for edge in edges for node in edge}
    assert_rows(roots_df, [(node, node - node % 1000) for node in nodes if node % 1000])


def test_funnel_steps_require_strictly_earlier_step_within_max_gap(frame):
    max_gap = 360 * MINUTE
    sequences = [
        [("view", -max_gap), ("click", 0 * max_gap), ("buy", max_gap)],
        [("view", -max_gap - TICK), ("click", 0 * max_gap), ("buy", TICK)],
        [("view", 0 * max_gap), ("click", 0 * max_gap), ("buy", TICK)],
        [
            ("view", -9 * max_gap),
            ("view", -TICK),
            ("click", 0 * max_gap),
            ("buy", max_gap + TICK),
        ],
        [("click", 0 * max_gap), ("buy", TICK)],
    ]
    rows = [
        (key, NOON + offset, 0, kind)
        for key, steps in enumerate(sequences)
        for kind, offset in steps
    ]
    df = frame(rows, EVENTS_SCHEMA + ", kind string")
    steps = journeys.compute_funnel_steps(
        df, TIMELINE, "kind", ["view", "click", "buy"], max_gap
    )
    assert_rows(steps, [(1, "view", 4, None), (2, "click", 2, 0.5), (3, "buy", 1, 0.5)])


@pytest.mark.parametrize("span", [70, 500, 3000])
def test_throttling_is_exact_for_dense_and_sparse_events(frame, fine_slices, span):
    rng = random.Random(7)
    keys = [rng.choice([0, 0, 0, 1, i]) for i in range(400)]
    rows = [(key, NOON + MINUTE * rng.randrange(span), i) for i, key in enumerate(keys)]
    expected = []
    for row in sorted(rows):
        if (
            not expected
            or row[0] != expected[-1][0]
            or row[1] > expected[-1][1] + 10 * MINUTE
        ):
            expected.append(row)
    df = frame([*rows, *rows[:50], (None, NOON, 900), (0, None, 901)], EVENTS_SCHEMA)
    assert_rows(thinning.throttle_events(df, TIMELINE, 10 * MINUTE), expected)


def test_throttling_limits_chain_traversal_to_subset_of_hot_key_events(
    spark, frame, monkeypatch
):
    rng = random.Random(8)
    times = [(0, rng.randrange(600_000)) for _ in range(20_000)]
    times += [(key, second) for key in range(1, 500) for second in range(0, 1500, 300)]
    rows = [
        (key, NOON + MINUTE * second / 60, i) for i, (key, second) in enumerate(times)
    ]
    expected = []
    for row in sorted(rows):
        if (
            not expected
            or row[0] != expected[-1][0]
            or row[1] > expected[-1][1] + 10 * MINUTE
        ):
            expected.append(row)
    monkeypatch.setattr(thinning, "follow_chains", Mock(wraps=thinning.follow_chains))
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}
    ):
        throttled_df = thinning.throttle_events(
            frame(rows, EVENTS_SCHEMA), TIMELINE, 10 * MINUTE
        )
    assert_rows(throttled_df, expected)
    links_df, keys = thinning.follow_chains.call_args.args
    ((key, n_links),) = links_df.groupBy(*keys).count().collect()
    assert key == 0 and n_links < 7000
