"""Jobs that maintain daily summary tables of site activity."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.timestamps import month_start
from tallyhouse.operators import sketches
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.merges import append_new
from tallyhouse.sinks.stored import StoredTable, save_table
from tallyhouse.sources.catalog import SCHEMAS, read_validated
from tallyhouse.sources.feeds import iter_new_batches
from tallyhouse.sources.scratch import resolve_output_dir

LEDGER_SCHEMA = """
    event_id bigint, shopper_id bigint, event_kind string, dwell_ms int, is_late boolean,
    event_date date"""
SUMMARY_SCHEMA = """
    event_date date, event_kind string, n_events bigint, n_shoppers bigint,
    total_dwell_ms bigint, n_late bigint"""
QUARANTINE_SCHEMA = SCHEMAS["activity"] + ", logged_month date"


class DailyActivitySummary:
    """Incremental summary by date and event kind that handles late-arriving events.

    Distinct shopper counts are not additive across batches, and a batch may repeat earlier events.
    A narrow ledger table therefore stores deduplicated events, and each batch recomputes only the
    affected date partitions from it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.ledger = StoredTable(
            spark, f"{base_dir}/ledger", LEDGER_SCHEMA, "event_date"
        )
        self.summary = StoredTable(
            spark, f"{base_dir}/daily_activity", SUMMARY_SCHEMA, "event_date"
        )
        self.quarantine = StoredTable(
            spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA, "logged_month"
        )

    def apply(self, batch: DataFrame, **progress: Any) -> None:
        """Ingest an event batch. `progress` is saved last, so an interrupted batch is replayed."""
        missing_ts = batch.filter(F.isnull("event_ts")).distinct()
        missing_ts = missing_ts.withColumn("logged_month", month_start("logged_ts"))
        event_date = F.to_date("event_ts")
        valid_events = batch.filter(F.isnotnull("event_ts")).select(
            "event_id",
            "shopper_id",
            "event_kind",
            "dwell_ms",
            (F.to_date("logged_ts") > event_date).alias("is_late"),
            event_date.alias("event_date"),
        )
        affected_dates, _ = run_concurrently(
            batch.sparkSession,
            lambda: append_new(self.ledger, valid_events.distinct(), ["event_id"]),
            lambda: append_new(self.quarantine, missing_ts, ["event_id"]),
        )
        summary = (
            self.ledger.read(affected_dates)
            .groupBy("event_date", "event_kind")
            .agg(
                F.count("*").alias("n_events"),
                F.count_distinct("shopper_id").alias("n_shoppers"),
                sum_or_zero("dwell_ms").alias("total_dwell_ms"),
                F.count_if("is_late").alias("n_late"),
            )
        )
        self.summary.replace(summary, affected_dates, **progress)


def refresh_daily_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily activity summary with newly logged events."""
    job_dir = resolve_output_dir(spark, out_dir, "refresh_daily_activity")
    activity = read_validated(spark, data_dir, "activity")
    daily = DailyActivitySummary(spark, job_dir)
    last_batch_id = daily.summary.notes().get("applied_through", 0)
    for batch_id, batch in iter_new_batches(
        last_batch_id, activity, "logged_ts", job_dir
    ):
        daily.apply(batch, applied_through=batch_id)
    return daily.summary.read()


def approx_distinct_shoppers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate daily, monthly and total distinct shoppers."""
    daily = sketches.build_daily_hll_sketches(
        read_validated(spark, data_dir, "activity"), "logged_ts", "shopper_id"
    )
    job_dir = resolve_output_dir(spark, out_dir, "approx_distinct_shoppers")
    stored = save_table(daily, f"{job_dir}/daily_shopper_sketches")
    return sketches.estimate_distinct_counts(stored).withColumnRenamed(
        "estimate", "shoppers_estimate"
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_lag: int = 28
) -> DataFrame:
    """Estimate how many of each day's shoppers return 1 to `max_lag` (default 28) days later.

    Events are aggregated into one small Theta sketch per day, which avoids shuffling shopper ids.
    The sketches are stored in the `daily_audiences` table.
    """
    activity = read_validated(spark, data_dir, "activity")
    daily = sketches.build_daily_theta_sketches(activity, "logged_ts", "shopper_id")
    job_dir = resolve_output_dir(spark, out_dir, "audience_overlap")
    overlaps = sketches.estimate_overlaps(
        save_table(daily, f"{job_dir}/daily_audiences"), max_lag
    )
    retention_rate = F.least(F.col("n_shared") / F.col("n_first"), F.lit(1.0))
    return overlaps.withColumn("return_share", retention_rate)
