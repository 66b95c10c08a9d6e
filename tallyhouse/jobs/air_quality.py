"""Build a clean hourly table and a per-city pollution report from raw station readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain.readings import (
    CORRECTION_ORDER,
    METRICS,
    PM25_LIMIT,
    clean_metric,
    read_hourly_pm25,
)
from tallyhouse.functions.timestamps import HOUR, hour_number, period_start
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.sinks.reports import export_csv
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import checkpointed, resolve_output_dir

# Minimum number of hourly values required to include a station's daily mean.
MIN_HOURS_PER_DAY = 20
# Floating-point tolerance, so that a mean equal to the limit is not counted as exceeding it.
LIMIT_TOLERANCE = 1e-9


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per station and hour, with invalid metric values set to null.

    `n_bad_values` counts the nulled values, and `n_versions` counts the hour's distinct readings.
    """
    versions = readings.select(
        "station_id",
        period_start(hour_number("measured_ts"), HOUR).alias("hour_ts"),
        *CORRECTION_ORDER,
        "city_id",
        *METRICS,
    ).distinct()
    latest = keep_latest(
        versions, ["station_id", "hour_ts"], CORRECTION_ORDER, n_versions=F.count("*")
    )
    bad_flags = [
        (F.isnotnull(name) & F.isnull(clean_metric(name))).cast("int")
        for name in METRICS
    ]
    return latest.select(
        "station_id",
        "hour_ts",
        "reading_id",
        "city_id",
        *[clean_metric(name).alias(name) for name in METRICS],
        sum(bad_flags).alias("n_bad_values"),
        "n_versions",
    )


def clean_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw readings and write them to an hourly table with corrections applied."""
    hourly = hourly_readings(read_validated(spark, data_dir, "readings"))
    path = f"{resolve_output_dir(spark, out_dir, 'clean_readings')}/hourly_readings"
    stored = save_table(
        hourly.withColumn("measured_on", F.to_date("hour_ts")), path, "measured_on"
    )
    return stored.drop("measured_on")


def compute_city_daily_pm25(hourly: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute daily `pm25` per known city as the unweighted mean of stations with enough hours."""
    day = F.to_date(period_start("hour", HOUR)).alias("measured_on")
    return (
        hourly.groupBy("city_id", day, "station_id")
        .agg(F.avg("pm25").alias("pm25"), F.count("*").alias("n_hours"))
        .filter(F.col("n_hours") >= MIN_HOURS_PER_DAY)
        .groupBy("city_id", "measured_on")
        .agg(F.avg("pm25").alias("pm25"), F.count("*").alias("n_stations"))
        .join(cities.select("city_id", "city_name"), "city_id")
    )


def rank_cities(daily_pm25: DataFrame) -> DataFrame:
    """Aggregate daily PM2.5 per city and rank cities by days over the limit, descending."""
    summary = daily_pm25.groupBy("city_id", "city_name").agg(
        F.count("*").alias("n_days"),
        F.avg("pm25").alias("mean_pm25"),
        F.max("pm25").alias("worst_pm25"),
        F.count_if(F.col("pm25") > PM25_LIMIT + LIMIT_TOLERANCE).alias("n_days_over"),
    )
    # An unpartitioned window is safe here: there is one row per city, and the city list is fixed.
    return summary.withColumn(
        "city_rank", F.rank().over(Window.orderBy(F.desc("n_days_over")))
    )


def air_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily PM2.5 levels per city and export a city ranking."""
    job_dir = resolve_output_dir(spark, out_dir, "air_quality_report")
    hourly = read_hourly_pm25(spark, data_dir, "city_id")
    daily_pm25 = compute_city_daily_pm25(
        hourly, read_validated(spark, data_dir, "cities")
    )
    report = checkpointed(rank_cities(save_table(daily_pm25, f"{job_dir}/city_days")))
    export_csv(report, job_dir)
    return report
