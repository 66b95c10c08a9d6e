"""Shopper tier classification with naive Bayes over binned features.

The model is a table of additive counts, so a single pass that counts shoppers by fold trains all
the cross-validation models and the final model together, for any number of tiers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.operators.joins import (
    join_group_values,
    broadcast_if_small,
    with_group_aggregates,
)
from tallyhouse.operators.ordered import with_running_aggregates, running_count
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import checkpointed, resolve_output_dir

N_FOLDS = 5
# Pseudocount added to each bin, split across the tiers in proportion to their priors.
SMOOTHING_COUNT = 20.0

# Fold number for shoppers without a tier. Holding it out trains on all labelled folds.
_UNLABELLED = 0
# Index of the constant, single-bin feature. Its `evidence` is the log prior of each tier.
_PRIOR = 0


def _log_bin(column: str, bins_per_doubling: float) -> Column:
    return F.floor(
        F.signum(column)
        * F.log2(F.abs(F.col(column).cast("double")) + 1)
        * bins_per_doubling
    )


def build_tier_features(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return `shopper_id`, `tier` and feature `bins` per shopper. Missing values get their own bin.

    Bin boundaries are fixed, so they cannot leak information from a held-out fold into a model.
    """
    purchase_stats = purchases.groupBy("shopper_id").agg(
        F.count("*").alias("n_purchases"),
        F.exp(F.avg(F.log("total_cents"))).alias("usual_cents"),
    )
    bins = F.array(
        F.lit(0),
        _log_bin("income", 3),
        _log_bin("balance_cents", 0.5),
        _log_bin("n_purchases", 2),
        _log_bin("usual_cents", 1),
    )
    enriched = shoppers.join(purchase_stats, "shopper_id", "left")
    return enriched.select("shopper_id", "tier", bins.alias("bins"))


def cross_validate(features: DataFrame, seed: int = 0) -> DataFrame:
    """Return each shopper's `tier`, `fold_no`, and `predicted_tier` with its `tier_probability`.

    Folds are stratified by tier and assigned round-robin in hash order. Labelled shoppers get
    out-of-fold predictions. Unlabelled shoppers have a null fold and are scored by the model
    trained on all folds.
    """
    hashed = checkpointed(
        features.withColumn("draw", F.xxhash64(F.lit(seed), "shopper_id"))
    )
    ranked = with_running_aggregates(
        hashed, ["tier"], ["draw", "shopper_id"], position=running_count()
    )
    fold = F.when(F.isnull("tier"), _UNLABELLED).otherwise(
        (F.col("position") - 1) % N_FOLDS + 1
    )
    shoppers = checkpointed(
        ranked.select(*features.columns, fold.cast("int").alias("fold_no"))
    )
    feature_bins = shoppers.select("*", F.posexplode("bins").alias("predictor", "bin"))

    log_ratios = broadcast_if_small(_compute_log_likelihood_ratios(feature_bins))
    weight = F.col("weight")
    top_prediction = F.min(record(negated=-weight, tier="tier"))
    predictions = (
        join_group_values(
            feature_bins.drop("tier"), log_ratios, ["fold_no", "predictor", "bin"]
        )
        .groupBy("shopper_id", "tier")
        .agg(F.exp(F.sum("evidence")).alias("weight"))
        .groupBy("shopper_id")
        .agg(top_prediction["tier"], F.max(weight) / F.sum(weight))
        .toDF("shopper_id", "predicted_tier", "tier_probability")
    )
    scored = shoppers.drop("bins").join(predictions, "shopper_id", "left")
    return scored.withColumn("fold_no", F.nullif("fold_no", F.lit(_UNLABELLED)))


def _count_training_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Count the labelled rows in all other folds as `n`, per `fold_no`, `tier` and `keys`."""
    fold_counts = (
        df.filter(F.isnotnull("tier")).groupBy("fold_no", "tier", *keys).count()
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(_UNLABELLED), F.lit(N_FOLDS)), F.col("fold_no")
    )
    training_counts = fold_counts.withColumn("fold_no", F.explode(other_folds))
    return training_counts.groupBy("fold_no", "tier", *keys).agg(
        F.sum("count").alias("n")
    )


def _compute_log_likelihood_ratios(feature_bins: DataFrame) -> DataFrame:
    """Compute the smoothed log-likelihood ratio per feature bin and tier for each fold's model."""
    n = F.col("n")
    bin_keys = ["fold_no", "predictor", "bin"]
    counts = checkpointed(_count_training_rows(feature_bins, "predictor", "bin"))
    tier_priors = with_group_aggregates(
        counts.filter(F.col("predictor") == _PRIOR), ["fold_no"], n_all=F.sum(n)
    ).select("fold_no", "tier", (n / F.col("n_all")).alias("share"))
    bin_tier_pairs = counts.select(*bin_keys).distinct().join(tier_priors, "fold_no")
    pair_counts = join_group_values(bin_tier_pairs, counts, [*bin_keys, "tier"], "left")
    prior = F.col("share")
    factor = F.when(F.col("predictor") == _PRIOR, prior).otherwise(
        1 + F.zeroifnull(n) / (SMOOTHING_COUNT * prior)
    )
    return pair_counts.select(*bin_keys, "tier", F.log(factor).alias("evidence"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count shoppers per `tier` and `predicted_tier`, with the true tier's precision and recall."""
    n = F.col("n_shoppers")
    is_correct = F.col("tier") == F.col("predicted_tier")
    labelled = scored.filter(F.isnotnull("tier"))
    counts = labelled.groupBy("tier", "predicted_tier").agg(
        F.count("*").alias("n_shoppers")
    )
    predicted_totals = (
        counts.groupBy("predicted_tier").agg(F.sum(n)).toDF("tier", "n_predicted")
    )
    n_correct = F.sum(F.when(is_correct, n).otherwise(0))
    with_totals = with_group_aggregates(
        counts, ["tier"], n_true=F.sum(n), n_right=n_correct
    )
    return with_totals.join(predicted_totals, "tier", "left").select(
        *counts.columns,
        (F.col("n_right") / F.col("n_predicted")).alias("precision"),
        (F.col("n_right") / F.col("n_true")).alias("recall"),
    )


def fold_accuracies(scored: DataFrame) -> DataFrame:
    """Return each fold's `accuracy` and that of a majority-class baseline from the other folds."""
    majority_tier = F.min(record(fewer=-F.col("n"), tier="tier"))["tier"].alias(
        "commonest_tier"
    )
    baselines = _count_training_rows(scored).groupBy("fold_no").agg(majority_tier)

    def compute_accuracy(prediction_col: str) -> Column:
        return F.avg(F.col("tier").eqNullSafe(F.col(prediction_col)).cast("int"))

    return (
        scored.filter(F.isnotnull("tier"))
        .join(F.broadcast(baselines), "fold_no", "left")
        .groupBy("fold_no")
        .agg(
            F.count("*").alias("n_shoppers"),
            compute_accuracy("predicted_tier").alias("accuracy"),
            compute_accuracy("commonest_tier").alias("baseline_accuracy"),
        )
    )


def shopper_tier_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate a shopper tier classifier and predict the tier of unlabelled accounts.

    Evaluation metrics are saved to the `confusion` and `folds` tables.
    """
    shoppers, purchases = (
        read_validated(spark, data_dir, t) for t in ("shoppers", "purchases")
    )
    output_dir = resolve_output_dir(spark, out_dir, "shopper_tier_model")
    scored = save_table(
        cross_validate(build_tier_features(shoppers, purchases)), f"{output_dir}/scores"
    )
    save_table(confusion_matrix(scored), f"{output_dir}/confusion")
    save_table(fold_accuracies(scored), f"{output_dir}/folds")
    return scored
