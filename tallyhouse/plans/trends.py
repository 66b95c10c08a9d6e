"""Time series analyses of sales and air pollution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.domain.readings import PM25_LIMIT, read_hourly_pm25
from tallyhouse.functions.timestamps import HOUR, month_start, period_start
from tallyhouse.operators import series
from tallyhouse.operators.change_points import detect_level_segments
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.scratch import checkpointed

STATION_KEYS = ["station_id"]


def _aggregate_daily_purchases(
    spark: SparkSession, data_dir: str, *measures: Column
) -> DataFrame:
    """Aggregate purchases by city and day.

    The result is checkpointed so that the calendar and the series share a single table scan.
    """
    return checkpointed(
        read_table(spark, data_dir, "purchases")
        .groupBy("city_id", F.to_date("placed_ts").alias("placed_on"))
        .agg(F.count("*").alias("n_purchases"), *measures)
    )


def resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample purchases to a daily series for every known city, zero-filling missing days."""
    daily = _aggregate_daily_purchases(
        spark, data_dir, F.sum("total_cents").alias("revenue_cents")
    )
    cities = read_table(spark, data_dir, "cities").select("city_id")
    return series.fill_calendar(
        daily, "placed_on", series.days_spanned(daily, "placed_on"), cities
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each city's daily purchase count into trend, weekly seasonality and residual."""
    daily = _aggregate_daily_purchases(spark, data_dir)
    cities = daily.select("city_id").dropna().distinct()
    calendar = series.days_spanned(daily, "placed_on")
    filled = series.fill_calendar(daily, "placed_on", calendar, cities)
    return series.decompose(
        filled, ["city_id"], F.unix_date("placed_on"), "n_purchases", period=7
    )


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with month-over-month and year-over-year changes."""
    monthly = checkpointed(
        read_table(spark, data_dir, "purchases")
        .groupBy(month_start("placed_ts").alias("month_start"))
        .agg(F.sum("total_cents").alias("revenue_cents"))
    )
    calendar = series.months_spanned(monthly, "month_start")
    filled = series.fill_calendar(monthly, "month_start", calendar)
    lags = {"prev_month_cents": 1, "prev_year_cents": 12}

    def relative_change(lag_col: str) -> Column:
        return F.try_divide(F.col("revenue_cents") - F.col(lag_col), F.col(lag_col))

    return series.with_monthly_lags(
        filled, [], "month_start", "revenue_cents", lags
    ).select(
        "*",
        relative_change("prev_month_cents").alias("month_change"),
        relative_change("prev_year_cents").alias("year_change"),
    )


def unusual_sales_days(
    spark: SparkSession, data_dir: str, min_score: float = 4.0
) -> DataFrame:
    """Detect days with anomalous purchase counts, such as promotions and outages.

    The baseline is the median for the same weekday from four weeks before to four weeks after. The
    score, 2 * (sqrt(count) - sqrt(baseline)), is approximately standard normal for Poisson counts.
    """
    daily = checkpointed(
        read_table(spark, data_dir, "purchases")
        .groupBy(F.to_date("placed_ts").alias("placed_on"))
        .agg(F.count("*").alias("n_purchases"))
    )
    weekday_window = Window.partitionBy(F.weekday("placed_on")).orderBy("placed_on")
    baseline = F.percentile("n_purchases", 0.5).over(weekday_window.rowsBetween(-4, 4))
    return (
        series.fill_calendar(
            daily, "placed_on", series.days_spanned(daily, "placed_on")
        )
        .withColumn("n_usual", baseline)
        .withColumn("score", 2 * (F.sqrt("n_purchases") - F.sqrt("n_usual")))
        .filter(F.abs("score") > min_score)
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly chained Fisher price index per category, controlling for product mix.

    Consecutive months are linked using the mean pre-discount prices of products sold in both. The
    index starts at 100 and is carried forward when two months have no products in common.
    """
    columns = ["purchase_id", "product_id", "quantity", "unit_cents"]
    lines = read_deduplicated(spark, data_dir, "purchase_lines", *columns)
    categories = read_table(spark, data_dir, "products").select(
        "product_id", "category"
    )
    sales = (
        lookup_join(lines, categories, "product_id")
        .join(read_table(spark, data_dir, "purchases"), "purchase_id")
        .withColumn("month_start", month_start("placed_ts"))
    )
    index = series.chained_price_index(
        sales, ["category"], "product_id", "month_start", "unit_cents", "quantity"
    )
    return index.withColumnsRenamed({"n_items": "n_products", "index": "price_index"})


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each station's hourly pm25 by both forward fill and linear interpolation."""
    return series.fill_gaps(
        read_hourly_pm25(spark, data_dir), STATION_KEYS, "hour", "pm25"
    ).select(
        "station_id",
        period_start("hour", HOUR).alias("hour_ts"),
        F.col("carried").alias("pm25_carried"),
        F.col("linear").alias("pm25_linear"),
        F.col("gap_steps").alias("gap_hours"),
    )


def exponential_smoothing(
    spark: SparkSession, data_dir: str, alpha: float = 0.2
) -> DataFrame:
    """Smooth each station's hourly pm25 with an exponentially weighted moving average."""
    hourly = read_hourly_pm25(spark, data_dir)
    return series.smooth_exponentially(
        hourly, STATION_KEYS, "hour", "pm25", alpha
    ).select(
        "station_id",
        period_start("hour", HOUR).alias("hour_ts"),
        "pm25",
        F.col("smoothed").alias("pm25_smooth"),
    )


def autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 24) -> DataFrame:
    """Compute the autocorrelation of each station's pm25 at lags of up to `max_lag` hours."""
    hourly = read_hourly_pm25(spark, data_dir)
    correlations = series.lag_correlations(
        hourly, STATION_KEYS, "hour", "pm25", max_lag
    )
    return correlations.withColumnRenamed("lag", "lag_hours")


def pollution_episodes(
    spark: SparkSession, data_dir: str, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours in which a station's pm25 exceeds `PM25_LIMIT`."""
    exceedances = read_hourly_pm25(spark, data_dir).filter(F.col("pm25") > PM25_LIMIT)
    start_hour = F.col("first_step")
    n_hours = F.col("n_steps")
    return (
        series.find_consecutive_runs(exceedances, STATION_KEYS, "hour", "pm25")
        .filter(n_hours >= min_hours)
        .select(
            "station_id",
            period_start(start_hour, HOUR).alias("start_ts"),
            period_start(start_hour + n_hours, HOUR).alias("end_ts"),
            n_hours.alias("n_hours"),
            F.col("peak").alias("peak_pm25"),
            F.col("mean").alias("mean_pm25"),
        )
    )


def pollution_level_shifts(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Detect change points in each station's pm25 by optimal piecewise-constant segmentation."""
    hourly = read_hourly_pm25(spark, data_dir)
    return detect_level_segments(
        hourly, STATION_KEYS, "hour", "pm25", min_hours
    ).select(
        "station_id",
        "segment_no",
        period_start("first_step", HOUR).alias("first_hour_ts"),
        period_start("last_step", HOUR).alias("last_hour_ts"),
        F.col("n_steps").alias("n_hours"),
        F.col("mean").alias("mean_pm25"),
    )
