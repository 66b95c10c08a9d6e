"""Test operators on small inputs against manually computed results."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.operators import (
    baskets,
    centrality,
    correlation,
    distribution,
    engagement,
    journeys,
    quality,
    series,
    significance,
    timeline,
    vocabulary,
)
from tallyhouse.plans.behaviour import product_pagerank, shopper_history
from tallyhouse.plans.statistics import mann_whitney
from tests.support import assert_rows, at, query_duckdb, write_tables

TIMELINE = timeline.Timeline(("key",), "ts", "id")
EVENTS_SCHEMA = "key int, ts timestamp_ntz, id long"
NOON = at("2024-05-01 12:00")
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


def test_as_of_join_is_inclusive_and_breaks_ties_by_highest_id(frame):
    right_df = frame(
        [(1, NOON, 10), (1, NOON, 11), (1, NOON + HOUR, 12), (2, NOON, 13)],
        EVENTS_SCHEMA,
    )
    left_rows = [
        (1, NOON - TICK, 1),
        (1, NOON, 2),
        (1, NOON + HOUR - TICK, 3),
        (3, NOON, 4),
    ]
    joined_df = timeline.join_as_of(
        frame(left_rows, EVENTS_SCHEMA), right_df, TIMELINE, match="id"
    )
    assert_rows(
        joined_df.select("id", "match"), [(1, None), (2, 11), (3, 11), (4, None)]
    )


def test_trailing_totals_include_window_start_and_optionally_window_end(frame):
    times = [NOON - HOUR - TICK, NOON - HOUR, NOON - TICK, NOON, NOON + TICK]
    events_df = frame(
        [(1, time, 10**power) for power, time in enumerate(times)], EVENTS_SCHEMA
    )
    probes_df = frame([(1, NOON, 1), (2, NOON, 2)], EVENTS_SCHEMA)
    for include_same_time, total, last_ts in (
        (True, 1110, NOON),
        (False, 110, NOON - TICK),
    ):
        options = {"include_same_time": include_same_time, "with_extent": True}
        totals_df = timeline.with_trailing_totals(
            probes_df, events_df, TIMELINE, HOUR, {"x": events_df.id}, **options
        )
        expected = [(1, total, NOON - HOUR, last_ts), (2, 0, None, None)]
        assert_rows(totals_df.select("id", "x", "first_ts", "last_ts"), expected)


def test_gap_equal_to_timeout_does_not_split_session(frame):
    rows = [(1, NOON, 2, "b"), (1, NOON, 1, "a"), (1, NOON + HOUR, 3, "a")]
    after_timeout = NOON + 2 * HOUR + TICK
    events_df = frame(
        [*rows, (1, after_timeout, 4, "b")], EVENTS_SCHEMA + ", kind string"
    )
    assert_rows(
        journeys.sessions(events_df, TIMELINE, HOUR, "kind", {"n": F.lit(True)}),
        [
            (1, 1, NOON, NOON + HOUR, 3, "a", "a"),
            (1, 2, after_timeout, after_timeout, 1, "b", "b"),
        ],
    )
    pairs = [(None, "a"), (None, "b"), ("a", "b"), ("a", None), ("b", "a"), ("b", None)]
    transitions_df = journeys.count_transitions(events_df, TIMELINE, HOUR, "kind")
    assert_rows(transitions_df, [(*pair, 1, 0.5) for pair in pairs])
    assert_rows(
        journeys.extract_transition_edges(events_df, TIMELINE, HOUR, "kind"),
        [("a", "b"), ("b", "a")],
    )


def test_weekly_active_window_ends_on_current_day(frame):
    visits = [(1, 1), (1, 1), (2, 7), (2, 8), (3, 8), (1, 20), (None, 21)]
    df = frame([(key, date(2024, 5, day)) for key, day in visits], "key int, day date")
    expected = [(1, 1, 1, 1), (7, 1, 2, 1), (8, 2, 2, 1), (20, 1, 1, 0)]
    counts_df = engagement.count_active_keys(
        df, "key", "day", {"daily": 1, "weekly": 7}
    )
    assert_rows(counts_df, [(date(2024, 5, day), *rest) for day, *rest in expected])


def test_monthly_retention_and_revenue_bridge(frame):
    rows = [
        (1, JAN, 10),
        (1, FEB, 15),
        (1, MAR, 12),
        (2, JAN, 7),
        (2, MAR, 4),
        (3, FEB, 1),
    ]
    df = frame(rows, "key int, day date, cents long")
    assert_rows(
        engagement.monthly_retention(df, "key", "day"),
        [
            (JAN, 0, 2, 2, 1.0),
            (JAN, 1, 1, 2, 0.5),
            (JAN, 2, 2, 2, 1.0),
            (FEB, 0, 1, 1, 1.0),
        ],
    )
    # Columns: month, then opening, new, reactivated, expansion, contraction, churned and closing revenue.
    assert_rows(
        engagement.monthly_bridge(df, "key", "day", "cents"),
        [
            (JAN, 0, 17, 0, 0, 0, 0, 17),
            (FEB, 17, 1, 0, 5, 0, 7, 16),
            (MAR, 16, 0, 4, 0, 3, 1, 16),
        ],
    )


def test_survival_curves_keep_rows_at_risk_until_event_or_censoring(frame):
    observations = [(1, True), (2, False), (3, True), (3, False), (5, True)]
    df = frame(
        [(0, *row) for row in observations], "key int, days int, happened boolean"
    )
    curve_df = engagement.survival_curves(df, ["key"], "days", "happened")
    assert_rows(curve_df, [(0, 1, 5, 1, 0.8), (0, 3, 3, 1, 8 / 15), (0, 5, 1, 1, 0.0)])


def test_gaps_lags_and_runs_use_time_steps_not_row_offsets(frame):
    points = [(0, 1.0), (1, 3.0), (2, 2.0), (5, 8.0)]
    df = frame([(0, *p) for p in points], "k int, t long, x double")
    columns = (["k"], "t", "x")
    filled_rows = [(0, 3, 2.0, 4.0, 2), (0, 4, 2.0, 6.0, 2)]
    assert_rows(
        series.fill_gaps(df, *columns),
        [(0, t, x, x, 0) for t, x in points] + filled_rows,
    )
    expected_correlations = [(0, 1, 2, -1.0), (0, 2, 1, None), (0, 3, 1, None)]
    assert_rows(series.lag_correlations(df, *columns, 3), expected_correlations)
    assert_rows(
        series.find_consecutive_runs(df, *columns),
        [(0, 0, 3, 3.0, 2.0), (0, 5, 1, 8.0, 8.0)],
    )


def test_price_index_starts_at_100_and_carries_forward_without_matched_items(frame):
    sales = [
        (1, JAN, 1, 2),
        (2, JAN, 2, 1),
        (1, FEB, 3, 1),
        (2, FEB, 2, 1),
        (3, FEB, 9, 9),
    ]
    sales.append((1, APR, 7, 1))
    df = frame([(0, *row) for row in sales], "k int, i int, m date, p int, q int")
    fisher_index = math.sqrt(8 / 4 * 5 / 3)
    forward_filled_rows = [
        (0, month, 0, None, 100 * fisher_index) for month in (MAR, APR)
    ]
    assert_rows(
        series.chained_price_index(df, ["k"], "i", "m", "p", "q"),
        [
            (0, JAN, 0, None, 100.0),
            (0, FEB, 2, fisher_index, 100 * fisher_index),
            *forward_filled_rows,
        ],
    )


def test_pair_associations_deduplicate_items_per_basket(frame):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(["aab", "ab", "a", "c"])
        for item in items
    ]
    pairs_df = baskets.pair_associations(
        frame(rows, "basket int, item string"), "basket", "item"
    )
    assert_rows(pairs_df, [("a", "b", 2, 0.5, 2 / 3, 1.0, 4 / 3)])


def test_chi_square_includes_empty_cells(frame):
    # Observed counts are [[2, 0], [1, 1]]; expected counts are [[1.5, 0.5], [1.5, 0.5]].
    df = frame(["ax", "ax", "bx", "by"], "a string, b string")
    assert_rows(
        significance.independence_test(df, "a", "b"), [(4, 4 / 3, 1, math.sqrt(1 / 3))]
    )


def test_welch_kruskal_wallis_and_ks_on_small_samples(frame):
    df = frame(
        [("a", 1), ("a", 2), ("a", 3), ("b", 3), ("b", 7)], "side string, x long"
    )
    # The variances are 1 and 8, so the squared standard error is 1/3 + 8/2.
    expected_welch = (
        "a",
        "b",
        3,
        2,
        2.0,
        5.0,
        -3 / math.sqrt(13 / 3),
        (13 / 3) ** 2 / (1 / 18 + 16),
    )
    assert_rows(significance.welch_tests(df, "side", "x"), [expected_welch])
    # The rank sums are 6.5 and 8.5, and one pair is tied.
    h_stat = (12 / 30 * (6.5**2 / 3 + 8.5**2 / 2) - 18) / (1 - 6 / 120)
    assert_rows(significance.kruskal_wallis_test(df, "side", "x"), [(5, 2, h_stat)])
    ks_distance_df = significance.compute_ks_distance(df, [], "x", df.side == "a")
    assert_rows(ks_distance_df, [(3, 2, 2 / 3, 2)])


def test_spearman_averages_tied_ranks(frame):
    # The mean-centred ranks are -1.5, 0, 0, 1.5 and -1.5, 0.5, -0.5, 1.5.
    df = frame([(1, 10), (2, 30), (2, 20), (9, 31), (None, 5)], "x int, y int")
    assert_rows(
        correlation.rank_correlation(df, "x", "y"), [(4, 4.5 / math.sqrt(4.5 * 5))]
    )


def test_two_proportion_z_test(frame):
    rows = [(False, i < 1) for i in range(4)] + [(True, i < 3) for i in range(4)]
    df = frame(rows, "in_b boolean, hit boolean")
    margin = 1.96 * math.sqrt(3 / 32)
    expected = (4, 4, 0.25, 0.75, 0.5 - margin, 0.5 + margin, math.sqrt(2))
    assert_rows(significance.two_proportion_test(df, df.in_b, df.hit), [expected])


def test_concentration_computes_gini_and_top_share(frame):
    # Absolute differences over all ordered pairs sum to 36, and the top 37.5% covers 1.5 rows.
    concentration_df = distribution.compute_concentration(
        frame(zip([1, 1, 1, 7]), "x int"), [], "x", top=0.375
    )
    assert_rows(concentration_df, [(4, 36 / (2 * 16 * 2.5), 0.75)])


def test_mutual_information_of_predictive_and_independent_features(frame):
    rows = [(True, "a", "x"), (True, "a", None), (False, "b", "x"), (False, "b", None)]
    df = frame([*rows, (None, "c", "y")], "outcome boolean, sign string, noise string")
    mutual_info_df = correlation.compute_mutual_information(
        df, df.outcome, {"sign": df.sign, "noise": df.noise}
    )
    assert_rows(mutual_info_df, [("sign", 2, 1.0, 1.0), ("noise", 2, 0.0, 0.0)])


def test_quality_rules_skip_rows_that_evaluate_to_null(frame):
    df = frame([(1, None), (-1, None), (2, None), (None, None)], "x int, y int")
    report_df = quality.check_rules(df, {"x": df.x > 0, "y": df.y > 0})
    assert_rows(report_df, [("x", 3, 1, 1, 1 / 3), ("y", 0, 4, 0, None)])


def test_key_terms_and_collocations(frame):
    df = frame([(1, "Red tea, red tea"), (2, "tea pot")], "kind int, text string")
    terms_df = vocabulary.extract_key_terms(df, "kind", "text", 1).select(
        "kind", "word", "score"
    )
    assert_rows(terms_df, [(1, "red", 2 * math.log(3)), (2, "pot", math.log(3))])
    # Of four bigrams, two start with "red" and two end in "tea", so one is expected under independence.
    assert_rows(
        vocabulary.find_collocations(df, "text", min_count=2), [("red", "tea", 2, 1.0)]
    )


def test_mann_whitney_counts_each_shopper_once(spark, tmp_path):
    totals = [(1, 10), *[(2, 30), (2, 10)] * 20, (3, 40)]
    data_dir = write_tables(
        tmp_path,
        shoppers=[
            {"shopper_id": shopper_id, "test_arm": arm}
            for shopper_id, arm in enumerate("ABA", 1)
        ],
        purchases=[
            {"shopper_id": shopper_id, "total_cents": cents}
            for shopper_id, cents in totals
        ],
    )
    assert_rows(mann_whitney(spark, data_dir), [(None, 1, 2, 1.0, 0.5, 0.0)])


def test_shopper_history_includes_initial_version(spark, tmp_path):
    edit = {
        "edit_id": 9,
        "shopper_id": 1,
        "edited_ts": NOON,
        "is_delete": False,
        "tier": "gold",
    }
    shoppers = [{"shopper_id": shopper_id, "tier": "basic"} for shopper_id in (1, 2)]
    data_dir = write_tables(tmp_path, shoppers=shoppers, shopper_edits=[edit])
    assert_rows(
        shopper_history(spark, data_dir).select(
            "shopper_id", "valid_from", "valid_to", "tier"
        ),
        [(1, None, NOON, "basic"), (1, NOON, None, "gold"), (2, None, None, "basic")],
    )


def test_pagerank_teleports_from_dangling_nodes(frame):
    # Each node gets teleport mass j, and node 2 also gets half of node 1's rank: j + 1.5 j + j = 1.
    nodes_df = frame(zip([1, 2, 3, 3]), "n int")
    edges_df = frame([(1, 2), (1, 2)], "a int, b int")
    ranks_df = centrality.pagerank(nodes_df, edges_df, damping=0.5)
    assert_rows(ranks_df, [(1, 0, 2, 2 / 7), (2, 2, 0, 3 / 7), (3, 0, 0, 2 / 7)])


def test_product_pagerank_matches_linear_system_solution(spark, sample_dir):
    views = query_duckdb(
        sample_dir,
        """SELECT DISTINCT shopper_id, event_ts, event_id, product_id FROM activity
           WHERE event_kind = 'view' AND shopper_id + product_id + year(event_ts) IS NOT NULL
           ORDER BY ALL""",
    )
    products = sorted({view[3] for view in views})
    adjacency = np.zeros((len(products), len(products)))
    for (shopper_id, ts, _, src), (next_shopper_id, next_ts, _, dst) in zip(
        views, views[1:]
    ):
        if shopper_id == next_shopper_id and src != dst and next_ts - ts <= HOUR / 2:
            adjacency[products.index(src), products.index(dst)] += 1
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition_matrix.T, np.ones(len(products))
    )
    in_degrees, out_degrees = (
        adjacency.sum(axis).astype(int).tolist() for axis in (0, 1)
    )
    expected = zip(products, in_degrees, out_degrees, (scores / scores.sum()).tolist())
    assert_rows(product_pagerank(spark, sample_dir), expected)
