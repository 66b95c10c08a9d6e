"""Views of raw station readings shared by the air quality analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import finite_or_null
from tallyhouse.functions.timestamps import hour_number
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.sources.catalog import read_deduplicated, read_table

METRICS = ("temp_c", "humidity", "wind", "pm25", "pm10", "no2")
# Sentinel value that a station reports for a missing measurement.
MISSING_CODE = -999.0
# PM2.5 above this threshold, in micrograms per cubic metre, counts as pollution.
PM25_LIMIT = 75.0
# A correction is a later reading for the same station and hour; keep the latest by these columns.
CORRECTION_ORDER = ("received_ts", "reading_id")


def clean_metric(metric: str) -> Column:
    """Replace NaN, infinity and the missing-value sentinel in a metric column with null."""
    return finite_or_null(metric, MISSING_CODE)


def read_measurements(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated readings, including corrections, with missing metrics set to null."""
    readings = read_deduplicated(spark, data_dir, "readings", *columns)
    return readings.withColumns(
        {name: clean_metric(name) for name in columns if name in METRICS}
    )


def read_hourly_pm25(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the latest PM2.5 reading for each station and hour.

    Returns `station_id`, `hour` (hours since the epoch), `pm25` and `columns`. An hour is dropped
    if its latest reading has no pm25, even if an earlier version had one.
    """
    readings = read_table(spark, data_dir, "readings").select(
        "station_id",
        hour_number("measured_ts").alias("hour"),
        clean_metric("pm25").alias("pm25"),
        *columns,
        *CORRECTION_ORDER,
    )
    latest = keep_latest(readings, ["station_id", "hour"], CORRECTION_ORDER)
    return latest.filter(F.col("pm25").isNotNull()).drop(*CORRECTION_ORDER)
