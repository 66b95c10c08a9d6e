"""Operators for regular time series, with at most one row per key and time step (e.g. hour or day).

Aggregate to that grain first. The time range then bounds the rows per key regardless of raw volume
(an hourly series has under 9,000 rows a year), so a plain window partitioned by key is safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import pearson
from tallyhouse.functions.timestamps import month_number
from tallyhouse.operators.joins import join_group_values

SMOOTHING_BLOCK_STEPS = 168


def days_between(start: Column, end: Column) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def days_spanned(df: DataFrame, day: str) -> Column:
    """Return an array of all dates from the earliest to the latest `day` in `df`."""
    return df.agg(days_between(F.min(day), F.max(day))).scalar()


def months_spanned(df: DataFrame, month: str) -> Column:
    """Return an array of month start dates from the earliest to the latest `month` in `df`."""
    start, end = F.min(month), F.max(month)
    offsets = F.sequence(F.lit(0), month_number(end) - month_number(start))
    return df.agg(
        F.transform(offsets, lambda offset: F.add_months(start, offset))
    ).scalar()


def fill_calendar(
    totals: DataFrame, period: str, calendar: Column, keys_df: DataFrame | None = None
) -> DataFrame:
    """Densify `totals` to one row per key and period in the `calendar` array, filling with 0.

    `keys_df` lists the keys that need a series; omit it for a single series.
    """
    if keys_df is None:
        keys_df = totals.sparkSession.range(1, numPartitions=1).select()
    date_spine = keys_df.withColumn(period, calendar).withColumn(
        period, F.explode(period)
    )
    measures = [column for column in totals.columns if column not in date_spine.columns]
    return join_group_values(date_spine, totals, date_spine.columns, "left").fillna(
        0, measures
    )


def with_monthly_lags(
    series: DataFrame,
    keys: Sequence[str],
    month: str,
    value: str,
    lags: Mapping[str, int],
) -> DataFrame:
    """Add a column per lag with the value that many calendar months earlier, or null if missing."""
    shifts = [
        record(_lag=F.lit(lag), **{month: F.add_months(month, lag)})
        for lag in lags.values()
    ]
    lag_columns = [
        F.max(F.when(F.col("_lag") == lag, F.col(value))).alias(name)
        for name, lag in lags.items()
    ]
    shifted = series.select(*keys, value, F.inline(F.array(*shifts)))
    return join_group_values(
        series, shifted.groupBy(*keys, month).agg(*lag_columns), [*keys, month], "left"
    )


def chained_price_index(
    sales: DataFrame,
    keys: Sequence[str],
    item: str,
    month: str,
    price: str,
    quantity: str,
) -> DataFrame:
    """Compute a chained Fisher price `index` (base 100) per key and month. `month_factor` is the
    month-over-month price ratio for the `n_items` that were also sold in the previous month.

    Every month from a key's first sale to its last has a row. Months with no matched items,
    including the first, have a null factor and carry the index forward. Sales without a positive
    price and quantity are ignored.
    """
    item_window = Window.partitionBy(*keys, item).orderBy(month)
    key_window = Window.partitionBy(*keys).orderBy(month)
    p0, q0, p1, q1 = map(F.col, ["_before.p", "_before.q", "_p1", "_q1"])
    laspeyres = F.sum(p1 * q0) / F.sum(p0 * q0)
    paasche = F.sum(F.when(p0.isNotNull(), p1 * q1)) / F.sum(p0 * q1)
    revenue = F.sum(F.col(price).cast("double") * F.col(quantity))
    is_consecutive = F.lag(month).over(item_window) == F.add_months(month, -1)
    monthly_factors = (
        sales.filter((F.col(price) > 0) & (F.col(quantity) > 0))
        .groupBy(*keys, item, month)
        .agg((revenue / F.sum(quantity)).alias("_p1"), F.sum(quantity).alias("_q1"))
        .withColumn(
            "_before",
            F.when(is_consecutive, F.lag(record(p=p1, q=q1)).over(item_window)),
        )
        .groupBy(*keys, month)
        .agg(
            F.count(p0).alias("n_items"),
            F.sqrt(laspeyres * paasche).alias("month_factor"),
        )
    )
    index = 100 * F.coalesce(F.product("month_factor").over(key_window), F.lit(1.0))
    gap_months = F.lead(month_number(month)).over(key_window) - month_number(month) - 1
    has_sales = F.col("_offset") == 0
    return (
        monthly_factors.withColumns(
            {"index": index, "_quiet": F.zeroifnull(gap_months)}
        )
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_quiet")))
        .select(
            *keys,
            F.add_months(month, "_offset").alias(month),
            F.when(has_sales, F.col("n_items")).otherwise(0).alias("n_items"),
            F.when(has_sales, F.col("month_factor")).alias("month_factor"),
            "index",
        )
    )


def fill_gaps(
    series: DataFrame, keys: Sequence[str], step: str, value: str
) -> DataFrame:
    """Return a row for every integer `step` from each key's first observation to its last.

    `carried` is the forward-filled value, `linear` is the linearly interpolated value, and
    `gap_steps` is the length of the gap containing a filled row, or 0 for an observed row.
    """
    window = Window.partitionBy(*keys).orderBy(step)
    observed = series.select(
        *keys,
        step,
        value,
        F.coalesce(F.lead(step).over(window) - F.col(step), F.lit(1))
        .cast("int")
        .alias("_span"),
        F.lead(value).over(window).alias("_next"),
    )
    start_value = F.col(value)
    span = F.col("_span")
    offset = F.col("_offset")
    interpolated = start_value + (F.col("_next") - start_value) * offset / span
    return observed.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        *keys,
        (F.col(step) + offset).alias(step),
        start_value.alias("carried"),
        F.when(offset == 0, start_value).otherwise(interpolated).alias("linear"),
        F.when(offset == 0, 0).otherwise(span - 1).alias("gap_steps"),
    )


def smooth_exponentially(
    series: DataFrame, keys: Sequence[str], step: str, value: str, alpha: float
) -> DataFrame:
    """Add `smoothed`, an exponential moving average with factor `alpha`, seeded by the first value.

    Missing steps add no decay. The recurrence runs in blocks of `SMOOTHING_BLOCK_STEPS`. Each block
    maps its initial level to `level * decay + gain`, so folding these coefficients over the
    preceding blocks gives each block its exact initial level, and no array holds a whole series.
    """

    def update_level(level: Column, point: Column) -> Column:
        return level + alpha * (point[value] - level)

    def append_level(levels: Column, point: Column) -> Column:
        return F.array_append(levels, update_level(F.element_at(levels, -1), point))

    points = F.col("_points")
    block_id = F.floor(F.col(step) / SMOOTHING_BLOCK_STEPS)
    blocks = series.groupBy(*keys, block_id.alias("_block")).agg(
        F.sort_array(F.collect_list(F.struct(step, value))).alias("_points")
    )
    coefficients = record(
        decay=F.pow(1 - alpha, F.size(points)),
        gain=F.aggregate(points, F.lit(0.0), update_level),
    )
    window = Window.partitionBy(*keys).orderBy("_block")
    blocks_with_history = blocks.withColumn("_effect", coefficients).withColumns(
        {
            "_first": F.first(points[0][value].cast("double")).over(window),
            "_earlier": F.collect_list("_effect").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    initial_level = F.aggregate(
        "_earlier", "_first", lambda acc, x: acc * x["decay"] + x["gain"]
    )
    return (
        blocks_with_history.withColumn(
            "_levels", F.aggregate(points, F.array(initial_level), append_level)
        )
        .select(*keys, "_levels", F.posexplode(points).alias("_index", "_point"))
        .select(
            *keys, "_point.*", F.get("_levels", F.col("_index") + 1).alias("smoothed")
        )
    )


def decompose(
    series: DataFrame, keys: Sequence[str], step: Column, value: str, period: int
) -> DataFrame:
    """Decompose a gapless series into additive `trend`, `seasonal` and `remainder` components.

    The trend is a centred moving average over one `period`, which must be odd. The seasonal effects
    are centred on zero, and null unless the series is long enough to estimate all of them.
    """
    if period % 2 == 0:
        raise ValueError("a centred mean needs an odd period")
    trend_window = (
        Window.partitionBy(*keys).orderBy(step).rowsBetween(-(period // 2), period // 2)
    )
    phase_window = Window.partitionBy(*keys, F.pmod(step, period))
    key_window = Window.partitionBy(*keys)

    trend = F.when(
        F.count("*").over(trend_window) == period, F.avg(value).over(trend_window)
    )
    detrended = F.col(value) - F.col("trend")
    components = series.withColumn("trend", trend).withColumns(
        {
            "_effect": F.avg(detrended).over(phase_window),
            "_part_of_effect": F.try_divide(
                detrended, F.count("trend").over(phase_window)
            ),
        }
    )
    mean_effect = F.sum("_part_of_effect").over(key_window) / period
    seasonal = F.when(
        F.count("trend").over(key_window) >= period, F.col("_effect") - mean_effect
    )
    return components.select(
        *series.columns, "trend", seasonal.alias("seasonal")
    ).withColumn("remainder", detrended - F.col("seasonal"))


def lag_correlations(
    series: DataFrame, keys: Sequence[str], step: str, value: str, max_lag: int
) -> DataFrame:
    """Compute the autocorrelation `pearson_r` and `n_pairs` per key and `lag` from 1 to `max_lag`.

    A row's lagged observations all lie within the preceding `max_lag` rows. Offsets before the
    start of a series yield a null placeholder, which also gives every key a row for every lag.
    """
    window = Window.partitionBy(*keys).orderBy(step)
    point = F.struct(step, value)
    lagged_points = F.array(
        *[F.lag("_point", i).over(window) for i in range(1, max_lag + 1)]
    )
    lagged_point = F.col("_partner")
    lag = F.coalesce(F.col(step) - lagged_point[step], F.col("_index") + 1)
    return (
        series.withColumn("_point", point)
        .withColumn("_earlier", lagged_points)
        .select(
            *keys, step, value, F.posexplode("_earlier").alias("_index", "_partner")
        )
        .filter(lag <= max_lag)
        .groupBy(*keys, lag.cast("int").alias("lag"))
        .agg(
            F.count(lagged_point[value]).alias("n_pairs"),
            pearson(lagged_point[value], value).alias("pearson_r"),
        )
    )


def find_consecutive_runs(
    series: DataFrame, keys: Sequence[str], step: str, value: str
) -> DataFrame:
    """Return `first_step`, `n_steps`, `peak` and `mean` for each run of consecutive steps."""
    # Gaps and islands: step minus row number is constant within a run, so it identifies the run.
    run_id = F.col(step) - F.row_number().over(Window.partitionBy(*keys).orderBy(step))
    return (
        series.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(step).alias("first_step"),
            F.count("*").cast("int").alias("n_steps"),
            F.max(value).alias("peak"),
            F.avg(value).alias("mean"),
        )
        .drop("_run")
    )
