"""Prediction of the probability that a purchase is returned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.shop import channel_flags, was_returned
from tallyhouse.functions.columns import alias_columns
from tallyhouse.models.logistic import fit_logistic, log_odds, sigmoid
from tallyhouse.models.training import classify_with_time_split
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import resolve_output_dir


def return_features() -> dict[str, Column]:
    """Build the feature expressions, keyed by the names used in the saved `weights` table."""
    numeric_features = {
        "log_total": F.log("total_cents"),
        "log_distance": F.log1p("distance_km"),
    }
    return numeric_features | channel_flags()


def _train_and_score(training: DataFrame, newer: DataFrame, folder: str) -> DataFrame:
    weights = fit_logistic(training, "label", list(return_features()))
    weights_df = literal_frame(
        training.sparkSession, weights.items(), "term string, weight double"
    )
    saved_weights = dict(
        save_table(weights_df.coalesce(1), f"{folder}/weights").collect()
    )
    return newer.withColumn("probability", sigmoid(log_odds(saved_weights)))


def return_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a logistic model of returns, and score the held-out purchases.

    Only purchases with a positive total and a non-negative distance are used.
    """
    examples = (
        read_validated(spark, data_dir, "purchases")
        .filter((F.col("total_cents") > 0) & (F.col("distance_km") >= 0))
        .withColumn("label", was_returned())
        .select("purchase_id", "placed_ts", "label", *alias_columns(return_features()))
    )
    output_dir = resolve_output_dir(spark, out_dir, "return_risk_model")
    scores = classify_with_time_split(
        examples, "purchase_id", "placed_ts", _train_and_score, output_dir
    )
    return scores.select(
        "purchase_id",
        F.col("probability").alias("return_probability"),
        F.col("label").alias("was_returned"),
    )
