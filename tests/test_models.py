"""Test models against NumPy reference implementations and check accuracy on held-out rows."""

import itertools
import math
import tracemalloc
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.domain.readings import METRICS
from tallyhouse.functions.numeric import hashed_uniform
from tallyhouse.models import recommendations
from tallyhouse.models.clustering import k_means
from tallyhouse.models.delivery import delivery_time_model
from tallyhouse.models.demand import demand_forecast
from tallyhouse.models.linear import (
    PM25_PREDICTORS,
    compute_correlation_pca,
    fit_least_squares,
    pm25_regression,
    principal_components,
)
from tallyhouse.models.logistic import fit_logistic
from tallyhouse.models.returns import return_risk_model
from tallyhouse.models.segments import shopper_segments
from tallyhouse.models.sentiment import review_sentiment
from tallyhouse.models.tiers import cross_validate, shopper_tier_model
from tallyhouse.models.topics import (
    MIXTURE_TOLERANCE,
    discover_topics,
    review_topics,
    infer_topic_mixtures,
)
from tallyhouse.models.training import has_settled
from tests.support import (
    assert_rows,
    at,
    get_final_plan,
    get_sample_data_dir,
    query_duckdb,
    read_table_rows,
    write_tables,
)

OLD = at("2024-09-30 23:59:59")
NEW = at("2024-10-01")


def load_complete_readings(data_dir, columns):
    predicate = " AND ".join(f"isfinite({name}) AND {name} <> -999" for name in columns)
    sql = f"SELECT {', '.join(columns)} FROM (SELECT DISTINCT * FROM readings) WHERE {predicate}"
    return np.array(query_duckdb(data_dir, sql))


def pairwise_auc(scores, labels):
    positive = scores[labels][:, None]
    negative = scores[~labels]
    return (positive > negative).mean() + (positive == negative).mean() / 2


def test_regression_matches_normal_equations(spark, data_dir):
    data = load_complete_readings(data_dir, ["pm25", *PM25_PREDICTORS])
    y = data[:, 0]
    x = np.column_stack([np.ones(len(data)), data[:, 1:]])
    weights, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 5))
    r_squared = 1 - rss / (y.var() * len(y))
    terms = zip(["intercept", *PM25_PREDICTORS], weights, std_errors)
    assert_rows(
        pm25_regression(spark, data_dir), [(*term, len(y), r_squared) for term in terms]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 2.0, 5.0), (2.0, 1.0, 3.0), (4.0, 4.0, 1.0)],
        [(float(i), 0.1, float(i * i)) for i in range(9)],
        [(i / 7, 3 - 0.3 * i, float(i * i)) for i in range(9)],
    ],
    ids=["too few rows", "constant predictor", "collinear predictors"],
)
def test_regression_returns_null_without_unique_solution(frame, rows):
    fit_df = fit_least_squares(
        frame(rows, "a double, b double, y double"), "y", ["a", "b"]
    )
    assert_rows(
        fit_df,
        [(term, None, None, len(rows), None) for term in ("intercept", "a", "b")],
    )


def test_regression_handles_perfect_fit_and_constant_target(frame):
    df = frame(
        [(i / 3, 1000 + 700 * i / 3, 0.1) for i in range(9)],
        "x double, y double, c double",
    )
    expected_perfect = [("intercept", 1000.0, 0.0, 9, 1.0), ("x", 700.0, 0.0, 9, 1.0)]
    assert_rows(fit_least_squares(df, "y", ["x"]), expected_perfect)
    expected_constant = [("intercept", 0.1, 0.0, 9, None), ("x", 0.0, 0.0, 9, None)]
    assert_rows(fit_least_squares(df, "c", ["x"]), expected_constant)


def test_pca_matches_numpy_svd(spark, data_dir):
    data = load_complete_readings(data_dir, METRICS)
    _, singular, vectors = np.linalg.svd(
        (data - data.mean(0)) / data.std(0), full_matrices=False
    )
    expected = [
        (
            component_no,
            metric,
            loading * np.sign(max(vector, key=abs)),
            variance,
            variance / 6,
        )
        for component_no, (variance, vector) in enumerate(
            zip(singular**2 / len(data), vectors), 1
        )
        for metric, loading in zip(METRICS, vector)
    ]
    assert_rows(principal_components(spark, data_dir), expected)


def test_pca_is_empty_with_constant_column(frame):
    df = frame([(float(i), 0.1) for i in range(7)], "a double, b double")
    assert compute_correlation_pca(df, ["a", "b"]).isEmpty()


def test_return_risk_matches_newtons_method(spark, data_dir, tmp_path):
    rows = query_duckdb(
        data_dir,
        """SELECT purchase_id, placed_ts < '2024-10-01',
                  CASE outcome WHEN 'returned' THEN 1 WHEN 'completed' THEN 0 ELSE -1 END,
                  1, ln(total_cents), ln(1 + distance_km), coalesce(channel = 'web', false),
                  coalesce(channel = 'store', false), coalesce(channel = 'phone', false)
           FROM purchases WHERE total_cents > 0 AND distance_km >= 0 ORDER BY 1""",
    )
    data = np.array(rows, dtype=float)
    is_train = data[:, 1] == 1
    label = data[:, 2]
    features = data[:, 3:]
    x = features[is_train & (label >= 0)]
    y = label[is_train & (label >= 0)]
    weights = np.zeros(6)
    penalty = np.diag([0.0, 1, 1, 1, 1, 1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p - p * p) @ x + penalty, gradient)
    expected = 1 / (1 + np.exp(-features[~is_train] @ weights))
    y_test = label[~is_train]

    result = return_risk_model(spark, data_dir, str(tmp_path))
    ids, scores, returned = zip(*sorted(result.collect()))
    assert list(ids) == data[~is_train, 0].tolist()
    assert list(returned) == [None if value < 0 else value == 1 for value in y_test]
    np.testing.assert_allclose(scores, expected, rtol=1e-10)

    y_score = np.array(scores)[y_test >= 0]
    y_true = y_test[y_test >= 0] == 1
    (metrics,) = read_table_rows(spark, tmp_path / "metrics")
    assert metrics.roc_auc == pytest.approx(pairwise_auc(y_score, y_true))
    assert metrics.log_loss == pytest.approx(
        -np.log(np.where(y_true, y_score, 1 - y_score)).mean()
    )
    assert dict(read_table_rows(spark, tmp_path / "weights"))[
        "intercept"
    ] == pytest.approx(weights[0])


def test_logistic_fit_handles_separable_and_constant_features(frame):
    rows = [(i > 197, 40.0 * i, 3.0) for i in range(200)]
    weights = fit_logistic(
        frame(rows, "y boolean, x double, c double"), "y", ["x", "c"]
    )
    y, x, _ = np.array(rows).T
    residuals = (
        1 / (1 + np.exp(-(weights["intercept"] + weights["x"] * x).clip(-500))) - y
    )
    gradient = [residuals.sum(), residuals @ x + weights["x"], weights["c"]]
    assert gradient == pytest.approx([0, 0, 0], abs=1e-8)


def test_return_risk_is_null_with_single_training_class(spark, tmp_path):
    valid_features = {"total_cents": 5, "distance_km": 0}
    purchases = [
        {"purchase_id": 1, "placed_ts": OLD, "outcome": "completed", **valid_features},
        {"purchase_id": 2, "placed_ts": NEW, "outcome": "returned", **valid_features},
    ]
    scored_df = return_risk_model(spark, write_tables(tmp_path, purchases=purchases))
    assert_rows(scored_df, [(2, None, True)])


def test_delivery_model_beats_training_mean(spark, sample_dir, tmp_path):
    ((train_mean,),) = query_duckdb(
        sample_dir,
        """SELECT avg(epoch(delivered_ts - placed_ts) / 3600) FROM purchases
           WHERE delivered_ts >= placed_ts AND placed_ts < '2024-10-01'""",
    )
    scored_pdf = delivery_time_model(spark, sample_dir, str(tmp_path)).toPandas()
    error = np.linalg.norm(scored_pdf.predicted_hours - scored_pdf.actual_hours)
    assert error <= 0.45 * np.linalg.norm(train_mean - scored_pdf.actual_hours)
    candidates = sorted(
        read_table_rows(spark, tmp_path / "validation"), key=lambda row: row.rmse_hours
    )
    assert [row.is_chosen for row in candidates] == [True, False, False]


def test_every_held_out_delivery_has_valid_prediction(spark, awkward_dir):
    scored_df = delivery_time_model(spark, awkward_dir)
    expected = query_duckdb(
        awkward_dir,
        """SELECT purchase_id, epoch(delivered_ts - placed_ts) / 3600 FROM purchases
           WHERE delivered_ts >= placed_ts AND placed_ts >= '2024-10-01'""",
    )
    assert_rows(scored_df.drop("predicted_hours"), expected)
    assert all(0 <= row.predicted_hours < math.inf for row in scored_df.collect())


@pytest.mark.parametrize(("n_older", "predicted"), [(0, None), (1, 7.0), (12, 7.0)])
def test_delivery_model_does_not_train_on_scored_rows(
    spark, tmp_path, n_older, predicted
):
    train_row = {"placed_ts": OLD, "delivered_ts": OLD + timedelta(hours=7)}
    purchases = [{"purchase_id": i + 1, **train_row} for i in range(n_older)]
    purchases.append(
        {"purchase_id": 0, "placed_ts": NEW, "delivered_ts": NEW + timedelta(days=9)}
    )
    scored_df = delivery_time_model(spark, write_tables(tmp_path, purchases=purchases))
    assert_rows(scored_df, [(0, 216.0, predicted)])


def test_sentiment_separates_held_out_reviews(spark, sample_dir, tmp_path):
    scored_pdf = review_sentiment(spark, sample_dir, str(tmp_path)).dropna().toPandas()
    auc = pairwise_auc(
        scored_pdf.positive_score.to_numpy(), scored_pdf.is_positive.to_numpy(bool)
    )
    assert auc > 0.85
    assert read_table_rows(spark, tmp_path / "metrics")[0].roc_auc == pytest.approx(auc)


def test_sentiment_is_case_insensitive_and_uses_full_text(spark, tmp_path):
    train = [("fine", 5), ("好", 4), ("poor", 1), ("差", 2), ("poor", 3)] * 3
    held_out = [
        "FINE",
        "fine",
        "filler " * 5000 + "poor",
        "filler " * 5000 + "好",
        "🙂",
        "",
        None,
    ]
    reviews = [{"posted_ts": NEW, "review_text": text} for text in held_out]
    reviews += [
        {"posted_ts": OLD, "review_text": text, "stars": stars} for text, stars in train
    ]
    reviews = [
        {"review_id": i, "product_id": 1, **row} for i, row in enumerate(reviews)
    ]
    scored_df = review_sentiment(spark, write_tables(tmp_path, reviews=reviews * 2))
    upper, lower, ends_poor, ends_good, no_tokens = (
        row[2] for row in sorted(scored_df.collect())
    )
    assert upper == lower == ends_good > no_tokens > ends_poor


def test_demand_forecast_beats_historical_mean(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.1")
    forecast_df = demand_forecast(spark, data_dir, str(tmp_path))
    actual = query_duckdb(
        data_dir,
        """SELECT channel, placed_ts::DATE, count(*) FROM purchases
           WHERE channel IS NOT NULL AND placed_ts >= '2024-12-04' GROUP BY ALL""",
    )
    assert_rows(forecast_df.where("n_actual > 0").drop("n_forecast"), actual)
    errors = read_table_rows(spark, tmp_path / "errors")
    total_mae = (
        sum(abs(row.n_forecast - row.n_actual) for row in forecast_df.collect()) / 28
    )
    assert total_mae == pytest.approx(sum(row.forecast_mae for row in errors))
    assert total_mae < 0.55 * sum(row.history_mean_mae for row in errors)


def test_demand_forecast_trains_on_history_only(spark, tmp_path):
    days = [at("2024-12-03 23:59") - timedelta(days=offset) for offset in range(21)]
    orders = [("app", day) for day in days * 2]
    orders += [("app", at("2024-12-04"))] * 50
    orders += [("new", at("2024-12-05")), (None, at("2020-01-01"))]
    purchases = [
        {"purchase_id": i, "channel": channel, "placed_ts": ts}
        for i, (channel, ts) in enumerate(orders)
    ]
    forecast_df = demand_forecast(spark, write_tables(tmp_path, purchases=purchases))
    assert_rows(
        forecast_df,
        [("app", date(2024, 12, d), 50 * (d == 4), 2.0) for d in range(4, 32)],
    )


def test_demand_forecast_handles_single_day_of_history(spark, tmp_path):
    purchases = [{"purchase_id": 1, "channel": "app", "placed_ts": at("2024-12-03")}]
    forecast_df = demand_forecast(spark, write_tables(tmp_path, purchases=purchases))
    assert_rows(forecast_df.select("n_forecast"), [(1.0,)] * 28)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_near_best_of_random_restarts(spark, data_dir, tmp_path):
    segmented = np.array(
        sorted(shopper_segments(spark, data_dir, str(tmp_path)).collect())
    )
    points = segmented[:, 1:4]
    labels = segmented[:, 4].astype(int)
    raw = np.array(
        query_duckdb(
            data_dir,
            """SELECT DATE '2025-01-01' - max(placed_ts)::DATE, ln(count(*)), ln(sum(total_cents))
               FROM purchases WHERE shopper_id IS NOT NULL AND total_cents > 0
               GROUP BY shopper_id ORDER BY shopper_id""",
        )
    )
    np.testing.assert_allclose(
        points, (raw - raw.mean(0)) / raw.std(0, ddof=1), atol=1e-9
    )

    centroids = np.array([points[labels == label].mean(0) for label in (1, 2, 3, 4)])
    stored = np.array(sorted(read_table_rows(spark, tmp_path / "segments")))
    np.testing.assert_allclose(stored[:, 2:], centroids, atol=1e-9)
    assert (squared_distances(points, centroids).argmin(1) + 1 == labels).mean() >= 0.99

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(30):
        trial_centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            nearest = squared_distances(points, trial_centroids).argmin(1)
            trial_centroids = np.array(
                [points[nearest == index].mean(0) for index in set(nearest)]
            )
        best_inertia = min(
            best_inertia, squared_distances(points, trial_centroids).min(1).sum()
        )
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 1.05 * best_inertia


@pytest.mark.parametrize("n_points", [1, 3, 4, 6])
def test_k_means_populates_as_many_clusters_as_possible(frame, n_points):
    dense_df = frame(
        [(i * 1e-4, 0.1) for i in range(n_points)] * 5, "x double, y double"
    )
    assignments = k_means(dense_df, ["x", "y"], 4).distinct().collect()
    assert len(assignments) == n_points
    assert {row.cluster_no for row in assignments} == set(
        range(1, min(n_points, 4) + 1)
    )


def test_k_means_is_independent_of_partitioning(frame):
    points_df = frame(
        np.random.default_rng(3).normal(size=(400, 2)).tolist(), "x double, y double"
    )
    clustered_df = k_means(points_df.coalesce(1), ["x", "y"], 4)
    assert_rows(
        k_means(points_df.repartition(7), ["x", "y"], 4), clustered_df.collect()
    )


def test_recommendations_match_exact_top_k(spark, data_dir, tmp_path, fine_slices):
    result = recommendations.product_recommendations(spark, data_dir, str(tmp_path))
    seen_products = defaultdict(set)
    for shopper, product in query_duckdb(
        data_dir,
        """SELECT shopper_id, product_id FROM purchases LEFT JOIN purchase_lines USING (purchase_id)
           UNION SELECT shopper_id, product_id FROM reviews""",
    ):
        seen_products[shopper].add(product)
    rankings = defaultdict(list)
    affinities = read_table_rows(spark, tmp_path / "affinities")
    for product, group, score in sorted(
        affinities, key=lambda row: (-row.score, row.product_id)
    ):
        rankings[group].append((product, score, group))
    group_by_shopper = dict(read_table_rows(spark, tmp_path / "members"))

    expected = []
    for shopper in seen_products.keys() - {None}:
        ranking = rankings[group_by_shopper.get(shopper, recommendations.GLOBAL_GROUP)]
        unseen = [entry for entry in ranking if entry[0] not in seen_products[shopper]]
        expected += [
            (shopper, rank, *entry) for rank, entry in enumerate(unseen[:10], 1)
        ]
    assert expected
    assert_rows(result, expected)


def test_recommendations_beat_best_sellers_in_backtest(spark):
    report = recommendations.recommendation_backtest(
        spark, get_sample_data_dir("sf0.1")
    ).collect()
    hits = {row.method: row.n_hits for row in report}
    assert hits["taste_groups"] > 1.1 * hits["best_sellers"]


def test_backtest_counts_only_unseen_products_for_known_shoppers(spark, tmp_path):
    orders = [
        (1, 10, OLD),
        (2, 20, OLD),
        (3, 20, OLD),
        (1, 20, NEW),
        (2, 20, NEW),
        (4, 10, NEW),
    ]
    rows = [
        {
            "line_id": i,
            "purchase_id": i,
            "shopper_id": shopper,
            "product_id": product,
            "placed_ts": ts,
        }
        for i, (shopper, product, ts) in enumerate(orders)
    ]
    products = [{"product_id": 10}, {"product_id": 20}]
    tables = {
        "purchases": rows,
        "purchase_lines": rows * 2,
        "products": products,
        "reviews": [],
    }
    report_df = recommendations.recommendation_backtest(
        spark, write_tables(tmp_path, **tables)
    )
    assert_rows(report_df, [("taste_groups", 2, 1, 0.5), ("best_sellers", 2, 1, 0.5)])


@pytest.mark.parametrize(
    ("likelihoods", "settled"),
    [
        ([-5.0, -5.0], False),
        ([-math.inf, -5.0, -5.0], False),
        ([-5.0, -4.999, -4.997], False),
        ([-5.0, -4.0, -3.9], False),
        ([-5.0, -4.0, -3.999], True),
        ([-5.0, -5.0, -5.0], True),
    ],
)
def test_convergence_requires_small_non_increasing_gains(likelihoods, settled):
    assert has_settled(likelihoods, tolerance=0.01) == settled


def test_preference_model_recovers_synthetic_groups(frame):
    rng = np.random.default_rng(0)
    rows = [
        (shopper, 100 * (shopper % 2) + int(product), 1.0)
        for shopper in range(2000)
        for product in rng.choice(20, 5, replace=False)
    ]
    ratings_df = frame(rows, "shopper_id long, product_id long, liking double")
    members = recommendations.fit_preference_model(
        ratings_df, n_groups=2
    ).members.collect()
    assert len({(shopper % 2, group) for shopper, group in members}) == 2
    assert {group for _, group in members} == {1, 2}


def test_preference_model_iteration_does_not_shuffle_ratings(spark, frame, monkeypatch):
    def spy_product_shares(partial_sums_df, groups):
        row_counts.append(partial_sums_df.count())
        plans.append(get_final_plan(partial_sums_df))
        return original_product_shares(partial_sums_df, groups)

    n_blocks = spark.sparkContext.defaultParallelism
    rows = [
        (shopper, 10 * (shopper % 2) + i, 1.0)
        for shopper in range(50 * n_blocks)
        for i in range(5)
    ]
    original_product_shares = recommendations._product_shares
    row_counts = []
    plans = []
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(recommendations, "_product_shares", spy_product_shares)
    monkeypatch.setattr(
        recommendations, "has_settled", lambda history, _: len(history) == 2
    )
    recommendations.fit_preference_model(
        frame(rows, "shopper_id long, product_id long, liking double")
    )
    assert row_counts[-1] <= 10 * n_blocks
    assert "Exchange" not in plans[-1][: plans[-1].index("InMemoryTableScan")]


def test_smaller_blocks_add_partitions_without_changing_preference_model(
    frame, monkeypatch
):
    rows = [(i // 3, i * i % 31, 0.5 + i % 4 / 2) for i in range(300)]
    ratings_df = frame(rows, "shopper_id long, product_id long, liking double")
    monkeypatch.setattr(
        recommendations, "has_settled", lambda history, _: len(history) == 2
    )
    default_model = recommendations.fit_preference_model(ratings_df, n_groups=2)
    monkeypatch.setattr(recommendations, "LIKINGS_PER_BLOCK", 18)
    small_block_model = recommendations.fit_preference_model(ratings_df, n_groups=2)
    assert small_block_model.members.rdd.getNumPartitions() >= 17
    assert_rows(small_block_model.members, default_model.members.collect())
    assert_rows(small_block_model.affinities, default_model.affinities.collect())


def test_preference_model_iteration_has_bounded_data_transfer(
    spark, frame, monkeypatch
):
    def spy_product_shares(partial_sums_df, groups):
        byte_counts.append(partial_sums_df.toArrow().nbytes)
        return original_product_shares(partial_sums_df, groups)

    n_products, bytes_per_product = 1000, 76
    rows = [
        (shopper, product, 1.0)
        for shopper in range(40)
        for product in range(n_products)
    ]
    original_product_shares = recommendations._product_shares
    byte_counts = []
    monkeypatch.setattr(recommendations, "_product_shares", spy_product_shares)
    monkeypatch.setattr(
        recommendations, "has_settled", lambda history, _: len(history) == 2
    )
    recommendations.fit_preference_model(
        frame(rows, "shopper_id long, product_id long, liking double")
    )
    n_model_copies = min(spark.sparkContext.defaultParallelism, 4)
    assert max(byte_counts) <= n_model_copies * n_products * bytes_per_product


@pytest.mark.parametrize("n_groups", [1, 3])
def test_preference_model_matches_numpy_reference(frame, monkeypatch, n_groups):
    def stop_after_four_iterations(history, _):
        likelihoods[:] = history
        return len(history) == 4

    ratings = np.random.default_rng(0).choice(
        [0.0, 0.0, 0.0, 0.5, 1.0, 2.0], size=(20, 50)
    )
    rows = [
        (f"s{i:02}", f"p{j}", float(value)) for (i, j), value in np.ndenumerate(ratings)
    ]
    ratings_df = frame(rows, "shopper_id string, product_id string, liking double")
    likelihoods = []
    monkeypatch.setattr(recommendations, "has_settled", stop_after_four_iterations)
    model = recommendations.fit_preference_model(ratings_df, n_groups)

    draws = [
        hashed_uniform(F.lit(f"0 group_{n + 1}"), "shopper_id") for n in range(n_groups)
    ]
    shoppers, *draws = zip(
        *sorted(ratings_df.select("shopper_id", *draws).distinct().collect())
    )
    weights = ratings / (1 + ratings.sum(axis=1, keepdims=True) / 60)
    product_totals = weights.sum(axis=0)
    odds = -np.log(draws)
    expected = [-math.inf]
    for _ in range(4):
        sums = odds / odds.sum(axis=0) @ weights + product_totals * 0.3 / n_groups + 1
        group_totals = sums.sum(axis=1, keepdims=True)
        odds = (
            np.exp(np.log(sums / group_totals) @ weights.T)
            * group_totals
            / group_totals.sum()
        )
        expected.append(np.log(odds.sum(axis=0)).sum() / weights.sum())
    scores = np.ndenumerate(
        np.vstack([product_totals / product_totals.sum(), sums / group_totals])
    )
    assert likelihoods == pytest.approx(expected[:4], rel=1e-12)
    assert_rows(
        model.affinities,
        [(f"p{j}", group, float(score)) for (group, j), score in scores],
    )
    assert_rows(model.members, zip(shoppers, (odds.argmax(axis=0) + 1).tolist()))


def test_tile_recomputation_is_independent_of_row_order():
    rows = [
        {
            "block": 0,
            "shelf": product % 3,
            "shopper_id": shopper,
            "product_id": product,
            "liking": 1 / shopper,
        }
        for shopper, product in itertools.product(range(1, 9), range(12))
    ]
    expected = recommendations._split_into_tiles(pa.Table.from_pylist(rows), 60.0)
    assert (
        recommendations._split_into_tiles(pa.Table.from_pylist(rows[::-1]), 60.0)
        == expected
    )


def test_topics_recover_synthetic_vocabularies_regardless_of_block_size(
    frame, monkeypatch
):
    rng = np.random.default_rng(0)
    vocabs = [
        [prefix + letter for letter in "abcdefghijklmnopqrstuvwxyz"] for prefix in "xyz"
    ]
    texts = [(i, " ".join(rng.choice(vocabs[i % 3], 9))) for i in range(600)]
    texts = frame(
        texts + [(600, None), (601, "42 !"), (602, "unheard")], "id long, text string"
    )
    topics_df, mixtures_df = discover_topics(texts, "id", "text", 3)

    prefixes = [
        {word[0] for word in topic.leading_words} for topic in topics_df.collect()
    ]
    assert sorted(map(sorted, prefixes)) == [["x"], ["y"], ["z"]]
    ids, dominant_topics, shares = zip(*sorted(mixtures_df.collect()))
    assert ids == (*range(600), 602) and dominant_topics[-1] is None
    np.testing.assert_allclose(np.sum(shares, axis=1), 1)
    assert len(Counter((i % 3, dominant_topics[i]) for i in range(600))) == 3

    monkeypatch.setattr("tallyhouse.models.topics.ENTRIES_PER_BLOCK", 200)
    _, blocked_df = discover_topics(texts, "id", "text", 3)
    np.testing.assert_allclose(
        [row.topic_shares for row in sorted(blocked_df.collect())], shares
    )


def test_rare_word_topic_is_recovered_with_large_vocabulary(frame):
    def generate_texts(prefix, n_words, n_repeats):
        suffixes = itertools.islice(
            itertools.product("abcdefghijklmnopq", repeat=4), n_words
        )
        vocabulary = [prefix + "".join(letters) for letters in suffixes]
        for seed in range(n_repeats):
            shuffled = np.random.default_rng(seed).permutation(vocabulary)
            yield from map(" ".join, shuffled.reshape(-1, 500))

    corpus = enumerate(
        [*generate_texts("x", 66_000, 4), *generate_texts("z", 40_000, 3)]
    )
    topics_df, _ = discover_topics(
        frame(corpus, "id long, text string"), "id", "text", 2
    )
    prefixes = [
        {word[0] for word in topic.leading_words} for topic in topics_df.collect()
    ]
    assert sorted(map(sorted, prefixes)) == [["x"], ["z"]]


def test_review_topics_align_with_product_categories(spark, sample_dir):
    topics_pdf = (
        review_topics(spark, sample_dir).select("review_id", "topic_no").toPandas()
    )
    sql = "SELECT review_id, category FROM reviews JOIN products USING (product_id)"
    categories = dict(query_duckdb(sample_dir, sql))
    contingency = pd.crosstab(topics_pdf.topic_no, topics_pdf.review_id.map(categories))
    assert contingency.max(axis=1).sum() > 1.3 * contingency.sum().max()


def test_review_topics_handle_small_vocabulary(spark, awkward_dir):
    mixtures = review_topics(spark, awkward_dir).collect()
    assert mixtures and all(
        sum(row.topic_shares) == pytest.approx(1) for row in mixtures
    )


def test_tier_model_beats_majority_class_baseline(spark, tmp_path):
    scored_pdf = shopper_tier_model(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    assert (
        scored_pdf.shopper_id.is_unique
        and scored_pdf.tier_probability.between(0, 1).all()
    )
    assert scored_pdf.fold_no.isna().equals(scored_pdf.tier.isna())
    labelled_pdf = scored_pdf.dropna().assign(
        right=lambda pdf: pdf.tier == pdf.predicted_tier
    )
    assert (
        np.ptp(
            pd.crosstab(labelled_pdf.tier, labelled_pdf.fold_no).to_numpy(), axis=1
        ).max()
        <= 1
    )
    assert (
        labelled_pdf.right.mean()
        > labelled_pdf.tier.value_counts(normalize=True).max() + 0.05
    )

    recall, precision = (
        labelled_pdf.groupby(key).right.mean() for key in ("tier", "predicted_tier")
    )
    cells = labelled_pdf.groupby(["tier", "predicted_tier"]).size()
    expected = [
        (*cell, n, precision[cell[0]], recall[cell[0]]) for cell, n in cells.items()
    ]
    assert sorted(read_table_rows(spark, tmp_path / "confusion")) == sorted(expected)
    for fold_no, *metrics in read_table_rows(spark, tmp_path / "folds"):
        fold_pdf = labelled_pdf[labelled_pdf.fold_no == fold_no]
        baseline = (fold_pdf.tier == labelled_pdf.tier.mode()[0]).mean()
        assert metrics == pytest.approx(
            [len(fold_pdf), fold_pdf.right.mean(), baseline]
        )


def test_cross_validation_predictions_are_out_of_fold(frame):
    schema = "shopper_id long, tier string, bins array<long>"
    rows = [(i, "basic", [0, None]) for i in range(5)] + [
        (5, "gold", [0, 9]),
        (6, None, [0, 7]),
    ]
    predictions = {
        row.shopper_id: row[2:] for row in cross_validate(frame(rows, schema)).collect()
    }
    assert predictions[5] == (1, "basic", 1.0)
    assert predictions[6] == (None, "basic", pytest.approx(5 / 6))
    assert_rows(cross_validate(frame(rows[5:6], schema)), [(5, "gold", 1, None, None)])


def test_topic_mixture_inference_iterates_until_convergence():
    # The topics are very similar, so the mixture for a long document converges slowly.
    word_probs = np.array([[[0.52, 0.48]], [[0.48, 0.52]], [[0.9, 0.1]]])
    weights = np.array([600.0, 400.0, 1.0])[:, None, None]
    mixtures = infer_topic_mixtures(
        word_probs, weights, np.array([2, 1]), MIXTURE_TOLERANCE
    )
    grid = np.linspace(1e-6, 1 - 1e-6, 100_001)
    log_likelihood = 600 * np.log(0.48 + 0.04 * grid) + 400 * np.log(0.52 - 0.04 * grid)
    optimum = grid[np.argmax(log_likelihood + 0.1 * np.log(grid * (1 - grid)))]
    assert mixtures[0, 0, 0] == pytest.approx(optimum, abs=1e-4)
    assert (
        mixtures[1]
        == infer_topic_mixtures(
            word_probs[2:], weights[2:], np.array([1]), MIXTURE_TOLERANCE
        )
    ).all()


def test_batched_topic_inference_bounds_memory_and_matches_unpadded_reference():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    word_probs = rng.random((sizes.sum(), 2, 6)) ** 4
    weights = rng.random((sizes.sum(), 1, 1))
    tracemalloc.start()
    mixtures = infer_topic_mixtures(word_probs, weights, sizes, 0.003)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < word_probs.nbytes / 2

    for actual, indices in zip(
        mixtures[:50], np.split(np.arange(sizes.sum()), np.cumsum(sizes))
    ):
        previous, mixture = 0, np.full((2, 6), 1 / 6)
        while np.abs(mixture - previous).max() > 0.003:
            joint = word_probs[indices] * mixture
            counts = (weights[indices] * joint / joint.sum(2, keepdims=True)).sum(
                0
            ) + 0.1
            previous = mixture
            mixture = counts / counts.sum(1, keepdims=True)
        np.testing.assert_allclose(actual, mixture, rtol=1e-9)
