"""Attribute purchase events to preceding clicks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.domain.shop import CLICK_SPAN, is_event_kind
from tallyhouse.functions.timestamps import period_number
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.streaming.events import is_on_time, select_on_time_events
from tallyhouse.streaming.job import StreamJob

PAIRS_SCHEMA = """
    purchase_event_id bigint, click_event_id bigint, shopper_id bigint, product_id bigint,
    purchase_ts timestamp_ntz, click_ts timestamp_ntz"""
# The join state depends on this value, so it cannot change for an existing checkpoint.
BUCKETS_PER_WINDOW = 4


class ClickAttribution(StreamJob):
    """Stream-stream interval join of purchases and clicks on shopper and product.

    The join key includes the click's 15-minute bucket, which reduces skew by spreading hot
    shopper-product keys across tasks. Purchases, which are far fewer, are replicated to every
    bucket in the attribution window.
    """

    columns = ("event_ts", "event_kind", "shopper_id", "product_id")

    def counts(self) -> Column:
        return is_on_time() & (is_event_kind("click") | is_event_kind("purchase"))

    def writers(self) -> dict[str, DataStreamWriter]:
        bucket = period_number("event_ts", CLICK_SPAN / BUCKETS_PER_WINDOW)
        lookback_buckets = F.explode(F.sequence(bucket - BUCKETS_PER_WINDOW, bucket))
        clicks = self._events("click").withColumn("period", bucket)
        purchases = self._events("purchase").withColumn("period", lookback_buckets)
        purchase_time = F.col("purchase.clock")
        click_time = F.col("click.clock")
        conditions = [
            F.col(f"purchase.{key}") == F.col(f"click.{key}")
            for key in ("shopper_id", "product_id", "period")
        ]
        conditions += [
            click_time < purchase_time,
            click_time >= purchase_time - CLICK_SPAN,
        ]
        pairs = (
            purchases.alias("purchase")
            .join(clicks.alias("click"), conditions)
            .select(
                F.col("purchase.event_id").alias("purchase_event_id"),
                F.col("click.event_id").alias("click_event_id"),
                "purchase.shopper_id",
                "purchase.product_id",
                F.col("purchase.event_ts").alias("purchase_ts"),
                F.col("click.event_ts").alias("click_ts"),
            )
        )
        return {"pairs": self.file_sink(pairs, "pairs")}

    def result(self) -> DataFrame:
        return self.read_sink("pairs", PAIRS_SCHEMA)

    def _events(self, kind: str) -> DataFrame:
        is_eligible = (
            is_event_kind(kind) & F.isnotnull("shopper_id") & F.isnotnull("product_id")
        )
        return select_on_time_events(
            self.source().filter(is_eligible), "shopper_id", "product_id"
        )


def stream_interval_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each on-time purchase to the shopper's clicks on that product in the preceding hour."""
    job_dir = resolve_output_dir(spark, out_dir, "stream_interval_match")
    return ClickAttribution(spark, job_dir).replay(data_dir)
