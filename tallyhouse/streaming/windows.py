"""Event counts over tumbling, sliding and session windows."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.domain.shop import SESSION_GAP, is_event_kind
from tallyhouse.functions.timestamps import HOUR
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.streaming.events import (
    deduplicate_events,
    duration,
    from_event_time,
    is_on_time,
    select_on_time_events,
)
from tallyhouse.streaming.job import StreamJob

SLIDE = timedelta(minutes=15)


class WindowedCounts(StreamJob):
    """Appends each window to the `counts` table once the watermark has closed it.

    Open windows exist only in the state store. `result` reads them with Spark's state data source,
    so the stream does not need to be flushed and can continue afterwards.
    """

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Group the stream and aggregate it with `count`, `sum`, `min` or `max`.

        These functions store their running value as state. Use each at most once: Spark names state
        fields after their function, and duplicate field names are ambiguous.
        """

    @abstractmethod
    def present(self, aggregated_df: DataFrame) -> DataFrame:
        """Convert aggregated rows from closed or open windows to the output schema."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "counts": self.file_sink(
                self.present(self.aggregate(self.source())), "counts"
            )
        }

    def result(self) -> DataFrame:
        aggregated_df = self.aggregate(self.source())
        closed_df = self.read_sink("counts", self.present(aggregated_df).schema.toDDL())
        if not self.has_run("counts"):
            return closed_df
        state_df = self.spark.read.format("statestore").load(self.checkpoint("counts"))
        return closed_df.union(
            self.present(self.open_windows(state_df).toDF(*aggregated_df.columns))
        )

    def open_windows(self, state_df: DataFrame) -> DataFrame:
        """Flatten the state store rows to match the column order of `aggregate`."""
        return state_df.select("key.*", "value.*")


def _window_bounds() -> list[Column]:
    return [
        from_event_time(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


class HourlyCounts(WindowedCounts):
    """Aggregates event counts and dwell time per hour and kind.

    Events that are not on time are written to the `set_aside` table.
    """

    def staged(self, source_df: DataFrame) -> DataFrame:
        # Only the `set_aside` table needs these columns, so null them out for on-time events.
        detail_cols = ("shopper_id", "product_id", "props")
        return source_df.withColumns(
            {name: F.when(~is_on_time(), F.col(name)) for name in detail_cols}
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            select_on_time_events(stream_df, "event_kind", "dwell_ms")
            .groupBy(F.window("clock", duration(HOUR)), "event_kind")
            .agg(
                F.count("*").alias("n_events"),
                F.sum("dwell_ms").alias("total_dwell_ms"),
            )
        )

    def present(self, aggregated_df: DataFrame) -> DataFrame:
        counts_df = aggregated_df.select(
            *_window_bounds(), "event_kind", "n_events", "total_dwell_ms"
        )
        return counts_df.fillna(0, ["total_dwell_ms"])

    def writers(self) -> dict[str, DataStreamWriter]:
        rejected_df = deduplicate_events(
            self.source().filter(~is_on_time()), "logged_ts"
        ).drop("clock")
        return {
            **super().writers(),
            "set_aside": self.file_sink(rejected_df, "set_aside"),
        }


class SlidingTraffic(WindowedCounts):
    """Counts events and errors over a one-hour window that slides every 15 minutes."""

    columns = ("event_ts", "event_kind")

    def counts(self) -> Column:
        return is_on_time()

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        n_errors = F.sum(F.when(is_event_kind("error"), 1).otherwise(0))
        return (
            select_on_time_events(stream_df, "event_kind")
            .groupBy(F.window("clock", duration(HOUR), duration(SLIDE)))
            .agg(F.count("*").alias("n_events"), n_errors.alias("n_errors"))
        )

    def present(self, aggregated_df: DataFrame) -> DataFrame:
        error_rate = (F.col("n_errors") / F.col("n_events")).alias("error_share")
        return aggregated_df.select(
            *_window_bounds(), "n_events", "n_errors", error_rate
        )


class SessionCounts(WindowedCounts):
    """Sessionizes events per shopper. An out-of-order event may merge two open sessions."""

    columns = ("event_ts", "shopper_id")

    def counts(self) -> Column:
        return is_on_time() & F.isnotnull("shopper_id")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            select_on_time_events(
                stream_df.filter(F.isnotnull("shopper_id")), "shopper_id"
            )
            .groupBy(F.session_window("clock", duration(SESSION_GAP)), "shopper_id")
            .agg(
                F.min("event_ts").alias("start_ts"),
                F.max("event_ts").alias("end_ts"),
                F.count("*").alias("n_events"),
            )
        )

    def present(self, aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df.select("shopper_id", "start_ts", "end_ts", "n_events")

    def open_windows(self, state_df: DataFrame) -> DataFrame:
        # Session state already includes the key columns in its value.
        return state_df.select("value.*")


def stream_tumbling_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly event counts by kind, quarantining late events and invalid timestamps."""
    folder = resolve_output_dir(spark, out_dir, "stream_tumbling_counts")
    return HourlyCounts(spark, folder).replay(data_dir)


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain on-time event counts and error rates in one-hour windows with a 15-minute slide."""
    folder = resolve_output_dir(spark, out_dir, "stream_sliding_counts")
    return SlidingTraffic(spark, folder).replay(data_dir)


def stream_session_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a table of shopper sessions from on-time events, using a 30-minute inactivity gap."""
    folder = resolve_output_dir(spark, out_dir, "stream_session_counts")
    return SessionCounts(spark, folder).replay(data_dir)
