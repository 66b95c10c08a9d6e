"""Jobs that build and maintain tables with one row per shopper."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.shop import is_rated, not_cancelled
from tallyhouse.functions.columns import record
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.feeds import iter_new_batches
from tallyhouse.sources.scratch import resolve_output_dir

ACCOUNT_VALUES = ("city_id", "tier", "balance_cents")
ACCOUNTS_SCHEMA = """
    shopper_id bigint, city_id bigint, tier string, balance_cents bigint,
    edited_ts timestamp_ntz, last_edit_id bigint, is_deleted boolean"""


def _aggregate_purchases(purchases: DataFrame) -> DataFrame:
    by_channel = (
        purchases.filter(not_cancelled())
        .groupBy("shopper_id", "channel")
        .agg(
            F.count("*").alias("n"),
            F.sum("total_cents").alias("cents"),
            F.max("placed_ts").alias("last_ts"),
        )
    )
    sort_key = F.when(
        F.isnotnull("channel"), record(fewer=-F.col("n"), channel="channel")
    )
    return by_channel.groupBy("shopper_id").agg(
        F.sum("n").alias("n_purchases"),
        F.sum("cents").alias("spend_cents"),
        F.max("last_ts").alias("last_purchase_ts"),
        F.min(sort_key)["channel"].alias("main_channel"),
    )


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    return (
        activity.select("event_id", "shopper_id", F.to_date("event_ts").alias("day"))
        .distinct()
        .groupBy("shopper_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("day").alias("n_active_days"),
        )
    )


def _aggregate_reviews(reviews: DataFrame) -> DataFrame:
    mean_stars = F.avg(F.when(is_rated(), F.col("stars")))
    return (
        reviews.select("review_id", "shopper_id", "stars")
        .distinct()
        .groupBy("shopper_id")
        .agg(F.count("*").alias("n_reviews"), mean_stars.alias("mean_stars"))
    )


def shopper_profiles(
    shoppers: DataFrame, purchases: DataFrame, activity: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one summary row per shopper, including inactive shoppers.

    Each source is pre-aggregated to one row per shopper to avoid skew in the joins.
    """
    profiles = shoppers.select("shopper_id", "tier")
    for summary in (
        _aggregate_purchases(purchases),
        _aggregate_activity(activity),
        _aggregate_reviews(reviews),
    ):
        profiles = profiles.join(summary, "shopper_id", "left")
    zero_fill_cols = [
        "n_purchases",
        "spend_cents",
        "n_events",
        "n_active_days",
        "n_reviews",
    ]
    return profiles.fillna(0, zero_fill_cols)


def build_shopper_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save one summary row per shopper from purchases, site activity and reviews."""
    tables = ("shoppers", "purchases", "activity", "reviews")
    profiles = shopper_profiles(
        *(read_validated(spark, data_dir, table) for table in tables)
    )
    job_dir = resolve_output_dir(spark, out_dir, "build_shopper_profiles")
    return save_table(profiles, f"{job_dir}/shopper_profiles")


class ShopperAccounts:
    """A persisted shopper table maintained from a change data capture (CDC) feed.

    Each row records its latest edit, and deleted shoppers are retained as tombstones, so a late or
    duplicate edit never overwrites a newer one. Each batch writes only the rows of the shoppers it
    affects; see `KeyedTable`.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        order_by = ["edited_ts", "last_edit_id"]
        self.table = KeyedTable(
            spark, f"{job_dir}/shoppers", ACCOUNTS_SCHEMA, ["shopper_id"], order_by
        )

    def start_from(self, shoppers: DataFrame) -> None:
        """Load the initial snapshot, unless the table is already initialised."""
        if self.table.stored.notes():
            return
        cdc_defaults = {
            "edited_ts": F.lit(None).cast("timestamp_ntz"),
            "last_edit_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        self.table.merge(
            shoppers.select("shopper_id", *ACCOUNT_VALUES).withColumns(cdc_defaults)
        )

    def apply(self, edits: DataFrame, **progress: Any) -> None:
        """Upsert a batch of edits and save the `progress` metadata in the same commit."""
        updates = edits.select(
            "shopper_id",
            *ACCOUNT_VALUES,
            "edited_ts",
            F.col("edit_id").alias("last_edit_id"),
            F.col("is_delete").alias("is_deleted"),
        )
        self.table.merge(updates, **progress)

    def read(self) -> DataFrame:
        """Return the non-deleted shoppers, each with the id of its latest edit."""
        current = self.table.read().filter(~F.col("is_deleted"))
        return current.select("shopper_id", *ACCOUNT_VALUES, "last_edit_id")


def upsert_shoppers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally apply a CDC feed of inserts, updates and deletes to the shopper table.

    The table records the last applied batch number. A later run applies any remaining batches,
    then all edits added to the feed since, regardless of their arrival timestamp.
    """
    job_dir = resolve_output_dir(spark, out_dir, "upsert_shoppers")
    feed = read_validated(spark, data_dir, "shopper_edits")
    accounts = ShopperAccounts(spark, job_dir)
    accounts.start_from(read_validated(spark, data_dir, "shoppers"))
    last_batch_id = accounts.table.notes().get("applied_through", 0)
    for batch_id, edits in iter_new_batches(last_batch_id, feed, "arrived_ts", job_dir):
        accounts.apply(edits, applied_through=batch_id)
    return accounts.read()
