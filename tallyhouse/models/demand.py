"""Daily demand forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.series import days_between, fill_calendar
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import checkpointed, resolve_output_dir

LEVEL_HALF_LIFE_DAYS = 21
# A day is a spike if it exceeds the centred moving average by this many Poisson standard deviations.
SPIKE_THRESHOLD_DEVIATIONS = 4
SPIKE_WINDOW_DAYS = 14
# Shrinkage strength: a series needs roughly this count on a weekday for its own seasonality to get
# the same weight as the seasonality pooled across all series.
SEASONALITY_PRIOR_COUNT = 500


def _compute_weekday_factors(history: DataFrame, key: str) -> DataFrame:
    """Return a `factors` map per key, from weekday to its multiplier on the daily mean."""
    weekday_counts = history.groupBy(key, F.weekday("day").alias("weekday")).agg(
        F.sum("n").alias("seen"), F.count("*").alias("n_days")
    )
    key_window = Window.partitionBy(key)
    expected = (
        F.col("n_days")
        * F.sum("seen").over(key_window)
        / F.sum("n_days").over(key_window)
    )
    pooled = with_group_aggregates(
        weekday_counts.withColumn("expected", expected),
        ["weekday"],
        shared=(F.sum("seen") + 1) / (F.sum("expected") + 1),
    )
    factor = (F.col("seen") + SEASONALITY_PRIOR_COUNT * F.col("shared")) / (
        F.col("expected") + SEASONALITY_PRIOR_COUNT
    )
    entries = F.collect_list(record(weekday="weekday", factor=factor))
    return pooled.groupBy(key).agg(F.map_from_entries(entries).alias("factors"))


def forecast_counts(
    history: DataFrame, future: DataFrame, key: str, last_day: date
) -> DataFrame:
    """Add a `forecast` and a `history_mean` baseline to each `day` of `future`.

    `history` must have a count `n` for every key and `day` up to `last_day`. The forecast is the
    exponentially weighted level, extrapolated along the long-run trend and multiplied by a weekday
    factor. Spikes such as promotion days are capped first, so they are not taken for a level shift.
    """
    factors = checkpointed(_compute_weekday_factors(history, key))
    factor = F.coalesce(F.try_element_at("factors", F.weekday("day")), F.lit(1.0))
    offset = F.datediff("day", F.lit(last_day))
    adjusted = F.col("adjusted")

    window = Window.partitionBy(key).orderBy("day")
    moving_avg = F.avg(adjusted).over(
        window.rowsBetween(-SPIKE_WINDOW_DAYS, SPIKE_WINDOW_DAYS)
    )
    capped = (
        history.join(factors, key)
        .select(
            key,
            "day",
            "n",
            offset.alias("offset"),
            (F.col("n") / factor).alias("adjusted"),
        )
        .withColumn(
            "adjusted",
            F.least(
                adjusted,
                moving_avg + SPIKE_THRESHOLD_DEVIATIONS * F.sqrt(moving_avg + 1),
            ),
        )
    )
    weight = F.pow(2.0, F.col("offset") / LEVEL_HALF_LIFE_DAYS)
    levels = capped.groupBy(key).agg(
        (F.sum(weight * adjusted) / F.sum(weight)).alias("level"),
        (F.sum(weight * F.col("offset")) / F.sum(weight)).alias("level_offset"),
        F.coalesce(F.regr_slope(adjusted, "offset"), F.lit(0.0)).alias("slope"),
        F.avg("n").alias("history_mean"),
    )
    projected_level = F.col("level") + F.col("slope") * (offset - F.col("level_offset"))
    forecast = F.greatest(projected_level * factor, F.lit(0.0))
    return (
        future.join(levels, key)
        .join(factors, key)
        .select(*future.columns, forecast.alias("forecast"), "history_mean")
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_day: date = date(2024, 12, 3),
    n_days: int = 28,
) -> DataFrame:
    """Forecast each channel's daily purchases four weeks ahead and save the error metrics.

    The `errors` table compares the forecast's mean absolute error with that of the historical mean.
    """
    daily_counts = checkpointed(
        read_validated(spark, data_dir, "purchases")
        .filter(F.isnotnull("channel"))
        .groupBy("channel", F.to_date("placed_ts").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    training_counts = daily_counts.filter(F.col("day") <= last_day)
    channels = training_counts.select("channel").distinct()
    training_days = training_counts.agg(
        days_between(F.min("day"), F.lit(last_day))
    ).scalar()
    forecast_days = F.lit(
        [last_day + timedelta(days=offset) for offset in range(1, n_days + 1)]
    )
    history = fill_calendar(training_counts, "day", training_days, channels)
    actuals = fill_calendar(daily_counts, "day", forecast_days, channels)
    forecasts = checkpointed(forecast_counts(history, actuals, "channel", last_day))

    errors = forecasts.groupBy("channel").agg(
        F.avg(F.abs(F.col("forecast") - F.col("n"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("history_mean") - F.col("n"))).alias("history_mean_mae"),
    )
    save_table(
        errors, f"{resolve_output_dir(spark, out_dir, 'demand_forecast')}/errors"
    )
    return forecasts.drop("history_mean").withColumnsRenamed(
        {"day": "forecast_on", "n": "n_actual", "forecast": "n_forecast"}
    )
