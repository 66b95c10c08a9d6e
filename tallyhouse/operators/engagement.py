"""Engagement metrics: active users, cohort retention, survival curves and revenue bridges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.timestamps import month_number, month_start
from tallyhouse.sources.scratch import checkpointed


def count_active_keys(
    df: DataFrame, key: str, time_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Count distinct active keys over trailing windows, for each `day` with activity.

    `windows` maps output column names to window lengths in days. `n_new` counts the keys first
    seen on that day.

    Each active day of a key is treated as an interval that lasts until its next active day.
    Counting intervals gives exact distinct counts without exploding every input row across the
    longest window.
    """
    day = F.col("day")
    max_days = max(windows.values())
    by_key = Window.partitionBy(key).orderBy(day)
    intervals = (
        df.dropna(subset=[key, time_col])
        .select(key, F.to_date(time_col).alias("day"))
        .distinct()
        .select(
            day,
            F.lag(day).over(by_key).isNull().alias("is_first"),
            F.least(F.datediff(F.lead(day).over(by_key), day), F.lit(max_days)).alias(
                "n_days"
            ),
        )
        .groupBy(day, "is_first", "n_days")
        .count()
    )
    age, n = F.col("age"), F.col("count")
    return (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1))
        )
        .groupBy(F.date_add(day, age).alias("day"))
        .agg(
            *[
                F.sum(F.when(age < days, n)).alias(name)
                for name, days in windows.items()
            ],
            sum_or_zero(F.when(F.col("is_first") & (age == 0), n)).alias("n_new"),
            F.min(age).alias("age"),
        )
        .filter(age == 0)
        .drop("age")
    )


def monthly_retention(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute monthly retention, with keys assigned to cohorts by their first active month.

    Returns `n_active`, `cohort_size` and their ratio, `retention`, for each `cohort_month` and
    `months_since`. The input is deduplicated by key and month before any window is applied.
    """
    months_since = month_number("month") - month_number("cohort_month")
    counts = (
        df.dropna(subset=[key, time_col])
        .select(key, month_start(time_col).alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(key)))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
    )
    # Every key is active in its first month, so a cohort's largest count is its size.
    cohorts = counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def survival_curves(
    df: DataFrame, keys: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve for each group.

    `duration_col` is the number of days observed. `event_col` is true if the event occurred and
    false if the row was censored. Returns `n_at_risk`, `n_events` and `survival` for each group and
    duration with at least one event.
    """
    n = F.col("_n")
    n_events = F.col("n_events")
    at_risk = F.col("n_at_risk")
    by_group = Window.partitionBy(*keys)
    survival = F.product(1 - n_events / at_risk).over(by_group.orderBy(duration_col))
    return (
        df.groupBy(*keys, duration_col)
        .agg(F.count("*").alias("_n"), F.count_if(event_col).alias("n_events"))
        .withColumn("n_at_risk", F.sum(n).over(by_group.orderBy(F.desc(duration_col))))
        .filter(n_events > 0)
        .select(*keys, duration_col, at_risk, n_events, survival.alias("survival"))
    )


def monthly_bridge(
    df: DataFrame, key: str, time_col: str, amount_col: str
) -> DataFrame:
    """Break down the month-over-month change in the sum of positive amounts.

    For each `month`, `closing` equals `opening` plus `new`, `revived` (reactivation) and `grown`
    (expansion), minus `shrunk` (contraction) and `lost` (churn). Changes are classified per key.
    """
    month = F.col("month")
    amount = F.col("now")
    by_key = Window.partitionBy(key).orderBy("month")
    prev_month = F.add_months(month, -1)
    next_month = F.add_months(month, 1)
    last_active = F.lag(month).over(by_key)
    prev_amount = F.when(last_active == prev_month, F.lag(amount).over(by_key))
    components = {
        "new": F.when(last_active.isNull(), amount),
        "revived": F.when(last_active < prev_month, amount),
        "grown": F.when(amount > prev_amount, amount - prev_amount),
        "shrunk": F.when(amount < prev_amount, prev_amount - amount),
        "lost": F.when(~F.lead(month).over(by_key).eqNullSafe(next_month), amount),
        "closing": amount,
    }
    monthly = checkpointed(
        df.filter(F.isnotnull(key) & (F.col(amount_col) > 0))
        .groupBy(key, month_start(time_col).alias("month"))
        .agg(F.sum(amount_col).alias("now"))
        .select(month, *alias_columns(components))
        .groupBy(month)
        .agg(*[F.sum(name).alias(name) for name in components])
    )
    # A month's closing balance is the next month's opening balance. Churn is also attributed to
    # the next month.
    carried_forward = monthly.filter(month < monthly.agg(F.max(month)).scalar()).select(
        next_month.alias("month"), F.col("closing").alias("opening"), "lost"
    )
    return (
        monthly.drop("lost")
        .unionByName(carried_forward, allowMissingColumns=True)
        .groupBy(month)
        .agg(*[sum_or_zero(name).alias(name) for name in ("opening", *components)])
    )
