"""Test the churn model for snapshot correctness, accuracy and data leakage."""

from datetime import date

import pytest

from tallyhouse.models.churn import shopper_churn_model, build_shopper_snapshots
from tallyhouse.sources.catalog import read_table
from tests.support import (
    assert_rows,
    at,
    get_sample_data_dir,
    read_table_rows,
    write_tables,
)


def test_90_day_churn_window_starts_at_cutoff(spark, tmp_path):
    histories = {
        1: ["2024-09-30 23:59", "2024-10-01"],
        2: ["2024-09-01", "2024-09-21", "2024-12-29 23:59"],
        3: ["2024-09-01", "2024-12-30"],
        4: ["2024-10-01"],
        None: ["2024-09-01"],
    }
    rows = [
        {"shopper_id": i, "placed_ts": at(ts)} for i in histories for ts in histories[i]
    ]
    rows.append(
        {"shopper_id": 3, "placed_ts": at("2024-11-01"), "outcome": "cancelled"}
    )
    data_dir = write_tables(tmp_path, purchases=rows)
    # No purchases precede the training cutoffs, so no model is trained.
    expected = [(1, 1, 1, False, None), (2, 2, 10, False, None), (3, 1, 30, True, None)]
    assert_rows(shopper_churn_model(spark, data_dir), expected)
    snapshots_df = build_shopper_snapshots(
        read_table(spark, data_dir, "purchases"), [date(2024, 9, 11)]
    )
    actual_df = snapshots_df.select("shopper_id", "recency_days", "has_churned")
    assert_rows(actual_df, [(2, 10, False), (3, 10, True)])


def test_future_purchases_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    purchases_df = read_table(spark, sample_dir, "purchases").where(
        "placed_ts < '2024-10-01'"
    )
    purchases_df.write.parquet(str(tmp_path / "purchases.parquet"))
    with_future_df, without_future_df = (
        shopper_churn_model(spark, data_dir).drop("has_churned")
        for data_dir in (sample_dir, tmp_path)
    )
    assert_rows(with_future_df, without_future_df.collect())


def test_model_auc_exceeds_recency_and_purchase_count_baselines(spark, tmp_path):
    scores_pdf = shopper_churn_model(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    n_churned = scores_pdf.has_churned.sum()
    n_retained = (~scores_pdf.has_churned).sum()

    def compute_auc(predictor):
        return (
            predictor.rank()[scores_pdf.has_churned].mean() - (n_churned + 1) / 2
        ) / n_retained

    model_auc = compute_auc(scores_pdf.churn_probability)
    baseline_aucs = [
        compute_auc(scores_pdf.recency_days),
        compute_auc(-scores_pdf.n_purchases),
    ]
    assert len(scores_pdf) >= 5000 and model_auc > max(baseline_aucs) + 0.02
    expected = dict(
        zip(["model", "recency", "purchase_count"], [model_auc, *baseline_aucs])
    )
    assert dict(read_table_rows(spark, tmp_path / "metrics")) == pytest.approx(expected)
