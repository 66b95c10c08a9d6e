"""Shopper churn prediction."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.shop import not_cancelled, was_returned
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numeric import varies
from tallyhouse.models.logistic import fit_logistic, log_odds, sigmoid
from tallyhouse.models.training import TRAINING_END
from tallyhouse.operators.significance import rank_sum_test
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import resolve_output_dir

# A shopper has churned as of a date if they make no purchase within this window from that date.
CHURN_WINDOW = timedelta(days=90)
N_TRAINING_CUTOFFS = 4


def build_shopper_snapshots(purchases: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build a point-in-time snapshot of each shopper at each `cutoff_on` after their first purchase.

    The label is `has_churned`. `n_purchases`, `recency_days` and the `churn_features` use only
    purchases before the cutoff. A single aggregation computes all snapshots, so the rows of a
    high-volume shopper are combined map-side.
    """
    age_days = F.datediff("cutoff_on", F.to_date("placed_ts"))
    past_age_days = F.when(age_days > 0, age_days)
    histories = (
        purchases.filter(F.isnotnull("shopper_id") & not_cancelled())
        .withColumn("cutoff_on", F.explode(F.lit(list(cutoffs))))
        .filter(age_days > -CHURN_WINDOW.days)
        .groupBy("shopper_id", "cutoff_on")
        .agg(
            F.count(past_age_days).alias("n_purchases"),
            F.min(past_age_days).alias("recency_days"),
            (F.min(age_days) > 0).alias("has_churned"),
            F.max(past_age_days).alias("tenure_days"),
            F.count_if(past_age_days <= 90).alias("n_last_quarter"),
            F.count_if(past_age_days <= 365).alias("n_last_year"),
            F.count_if((age_days > 0) & was_returned()).alias("n_returned"),
        )
        .filter(F.col("n_purchases") > 0)
    )
    base_cols = (
        "shopper_id",
        "cutoff_on",
        "n_purchases",
        "recency_days",
        "has_churned",
    )
    return histories.select(*base_cols, *alias_columns(churn_features()))


def churn_features() -> dict[str, Column]:
    """Return the feature expressions, keyed by the names used in the stored `weights` table."""
    n = F.col("n_purchases")
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    # Purchases expected since the last one, at the shopper's historical rate. Long inactivity is a
    # weak signal for an infrequent buyer and a strong one for a frequent buyer. Adding 30 days
    # smooths the rate for short histories.
    missed_purchases = (n - 1) / (tenure - recency + 30) * recency
    return {
        "log_purchases": F.log(n),
        "log_recency": F.log(recency),
        "recency_years": recency / 365,
        "log_tenure": F.log(tenure + 30),
        "log_missed": F.log1p(missed_purchases),
        "far_overdue": sigmoid(missed_purchases - 3),
        "log_last_quarter": F.log1p("n_last_quarter"),
        "log_last_year": F.log1p("n_last_year"),
        "returned_share": F.col("n_returned") / n,
    }


def shopper_churn_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a churn model, and evaluate it on a later quarter.

    Training uses snapshots at earlier cutoffs, whose labels were all known by the test cutoff.
    Saves the `training`, `weights`, `scores` and `metrics` tables. `metrics` compares the model's
    ROC AUC with baselines that use only recency or only purchase count.
    """
    output_dir = resolve_output_dir(spark, out_dir, "shopper_churn_model")
    purchases = read_validated(spark, data_dir, "purchases")
    cutoffs = [
        TRAINING_END - n * CHURN_WINDOW for n in range(1, N_TRAINING_CUTOFFS + 1)
    ]
    train_df = save_table(
        build_shopper_snapshots(purchases, cutoffs), f"{output_dir}/training"
    )

    (has_both_labels,) = train_df.agg(varies("has_churned")).first()
    features = list(churn_features())
    fitted_weights = (
        fit_logistic(train_df, "has_churned", features) if has_both_labels else {}
    )
    weights_df = literal_frame(
        spark, fitted_weights.items(), "term string, weight double"
    ).coalesce(1)
    loaded_weights = dict(save_table(weights_df, f"{output_dir}/weights").collect())
    probability = (
        sigmoid(log_odds(loaded_weights))
        if loaded_weights
        else F.lit(None).cast("double")
    )

    base_cols = ("shopper_id", "n_purchases", "recency_days", "has_churned")
    test_df = build_shopper_snapshots(purchases, [TRAINING_END])
    scores = test_df.select(*base_cols, probability.alias("churn_probability"))
    scores = save_table(scores, f"{output_dir}/scores")
    save_table(_compute_roc_auc(scores), f"{output_dir}/metrics")
    return scores


def _compute_roc_auc(scores: DataFrame) -> DataFrame:
    predictors = {
        "model": F.col("churn_probability"),
        "recency": F.col("recency_days"),
        "purchase_count": -F.col("n_purchases"),
    }
    wide_df = scores.select("has_churned", *alias_columns(predictors))
    long_df = wide_df.unpivot("has_churned", None, "predictor", "score")
    rank_sum_stats = rank_sum_test(
        long_df, ["predictor"], "score", F.col("has_churned")
    )
    return rank_sum_stats.select("predictor", F.col("superiority").alias("roc_auc"))
