"""Delivery time prediction."""

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.shop import channel_flags
from tallyhouse.functions.timestamps import HOUR, MICROSECOND, micros_between
from tallyhouse.models.training import TRAINING_END
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import cached, resolve_output_dir

VALIDATION_MODULUS = 5
RIDGE_PENALTY = 0.05


def _build_candidate_estimators() -> dict[str, Estimator]:
    return {
        "linear": LinearRegression(featuresCol="additive", regParam=RIDGE_PENALTY),
        "linear_per_channel": LinearRegression(
            featuresCol="per_channel", regParam=RIDGE_PENALTY
        ),
        "tree": DecisionTreeRegressor(
            featuresCol="ordinal", maxDepth=7, minInstancesPerNode=10, seed=0
        ),
    }


def _one_hot(value: Column, size: int) -> Column:
    return F.array_insert(F.array_repeat(F.lit(0.0), size - 1), value + 1, F.lit(1.0))


def with_delivery_features(purchases: DataFrame) -> DataFrame:
    """Add a feature vector for each candidate model, using only data known at purchase time.

    A missing distance or total is treated as zero rather than estimated; the distance also gets a
    missing-value indicator.
    """
    km = F.greatest("distance_km", F.lit(0)).cast("double")
    numeric_features = F.array(
        km,
        F.sqrt(km),
        F.isnull("distance_km").cast("double"),
        F.log1p(F.greatest("total_cents", F.lit(0))),
    )
    weekday = F.weekday("placed_ts")
    hour = F.hour("placed_ts")
    flags = F.array(*channel_flags().values())
    base_features = F.col("shared")
    interactions = F.flatten(
        F.transform(flags, lambda flag: F.transform(base_features, lambda x: x * flag))
    )
    return (
        purchases.withColumn(
            "shared",
            F.concat(numeric_features, _one_hot(weekday, 7), _one_hot(hour, 24)),
        )
        .withColumns(
            {
                "additive": array_to_vector(F.concat(base_features, flags)),
                "per_channel": array_to_vector(
                    F.concat(base_features, flags, interactions)
                ),
                "ordinal": array_to_vector(
                    F.concat(numeric_features, flags, F.array(weekday, hour))
                ),
            }
        )
        .drop("shared")
    )


def _save_and_reload(model: Model, output_dir: str) -> Model:
    """Save the model to a timestamped path under `models/` and return the reloaded copy.

    Scoring with the reloaded model verifies that the saved artifact is complete.
    """
    path = (
        f"{output_dir}/models/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    model.save(path)
    return type(model).load(path)


def _predict(model: Model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn(
        "prediction", F.greatest("prediction", F.lit(0.0))
    )


def select_best_model(train_df: DataFrame, output_dir: str) -> Model | None:
    """Refit the candidate with the lowest validation RMSE on all of `train_df`; None if it is empty.

    Each candidate's RMSE is saved to the `validation` table. With too few rows for a holdout split,
    the errors are null and the simplest candidate is selected.
    """
    is_holdout = F.pmod(F.xxhash64("purchase_id"), VALIDATION_MODULUS) == 0
    n_rows, n_holdout = train_df.agg(F.count("*"), F.count_if(is_holdout)).first()

    def compute_validation_rmse(estimator: Estimator) -> float:
        predictions = _predict(
            estimator.fit(train_df.filter(~is_holdout)), train_df.filter(is_holdout)
        )
        return predictions.agg(
            F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))
        ).first()[0]

    candidates = _build_candidate_estimators()
    errors, best_name = dict.fromkeys(candidates), "linear"
    if 0 < n_holdout < n_rows:
        trials = [
            partial(compute_validation_rmse, estimator)
            for estimator in candidates.values()
        ]
        errors = dict(zip(candidates, run_concurrently(train_df.sparkSession, *trials)))
        best_name = min(errors, key=errors.get)
    report = literal_frame(
        train_df.sparkSession,
        [(name, error, name == best_name) for name, error in errors.items()],
        "candidate string, rmse_hours double, is_chosen boolean",
    )
    save_table(report, f"{output_dir}/validation")
    return candidates[best_name].fit(train_df) if n_rows else None


def delivery_time_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select and save the best of three delivery time models, then score newer purchases."""
    delivery_hours = micros_between("placed_ts", "delivered_ts") / (HOUR // MICROSECOND)
    deliveries = (
        read_validated(spark, data_dir, "purchases")
        .filter(F.col("delivered_ts") >= F.col("placed_ts"))
        .withColumn("label", delivery_hours)
        .select(
            "purchase_id", "placed_ts", "distance_km", "channel", "total_cents", "label"
        )
    )
    is_training = F.col("placed_ts") < TRAINING_END
    output_dir = resolve_output_dir(spark, out_dir, "delivery_time_model")
    with cached(deliveries.filter(is_training)) as train_df:
        model = select_best_model(with_delivery_features(train_df), output_dir)

    test_df = with_delivery_features(deliveries.filter(~is_training))
    if model is None:
        scored = test_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = _predict(_save_and_reload(model, output_dir), test_df)
    return scored.select(
        "purchase_id",
        F.col("label").alias("actual_hours"),
        F.col("prediction").alias("predicted_hours"),
    )
