"""Shared training helpers: time-based train/test split, convergence check and classifier metrics."""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import clamp, varies
from tallyhouse.operators.significance import rank_sum_test
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.scratch import cached

# Models are trained on rows before this date and evaluated on the rest.
TRAINING_END = date(2024, 10, 1)
# Keeps the log loss finite when the true class is given zero probability.
MIN_PROBABILITY = 1e-15


def has_settled(likelihoods: Sequence[float], tolerance: float) -> bool:
    """Check convergence: the latest gain exceeds neither `tolerance` nor the previous change.

    The second condition avoids stopping near a random start, where gains are small but growing.
    """
    if len(likelihoods) < 3 or likelihoods[-3] == -math.inf:
        return False
    oldest, previous, latest = likelihoods[-3:]
    return latest - previous <= min(tolerance, abs(previous - oldest))


def classifier_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts, `log_loss` and exact `roc_auc` of the labelled rows."""
    label = F.col("label")
    probability = F.col("probability")
    labelled = scored.filter(label.isNotNull() & probability.isNotNull())
    true_class_prob = F.when(label, probability).otherwise(1 - probability)
    log_loss = labelled.agg(
        F.avg(-F.log(clamp(true_class_prob, MIN_PROBABILITY, 1.0)))
    ).scalar()
    return rank_sum_test(labelled, [], "probability", label).select(
        F.col("n_first").alias("n_positive"),
        F.col("n_second").alias("n_negative"),
        log_loss.alias("log_loss"),
        F.col("superiority").alias("roc_auc"),
    )


def classify_with_time_split(
    df: DataFrame,
    id_col: str,
    time_col: str,
    fit_and_score: Callable[[DataFrame, DataFrame, str], DataFrame],
    out_dir: str,
) -> DataFrame:
    """Train on rows with a boolean `label` before `TRAINING_END` and score the later rows.

    `fit_and_score(train_df, test_df, out_dir)` fits, saves and applies a model. The `scores` and
    `metrics` tables are saved alongside it. If the training set lacks either class, no model is
    fitted and `probability` is null.
    """
    is_before_cutoff = F.col(time_col) < TRAINING_END
    test_df = df.filter(~is_before_cutoff)
    with cached(df.filter(is_before_cutoff & F.isnotnull("label"))) as train_df:
        (has_both_labels,) = train_df.agg(varies("label")).first()
        if has_both_labels:
            scored = fit_and_score(train_df, test_df, out_dir)
        else:
            scored = test_df.withColumn("probability", F.lit(None).cast("double"))
    scores = save_table(
        scored.select(id_col, "label", "probability"), f"{out_dir}/scores"
    )
    save_table(classifier_metrics(scores), f"{out_dir}/metrics")
    return scores
