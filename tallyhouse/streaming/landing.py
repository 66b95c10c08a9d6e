"""Ingest the raw event stream into a stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.timestamps import month_start
from tallyhouse.sinks.merges import route_new_records
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.catalog import SCHEMAS
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.streaming.events import MAX_DELAY
from tallyhouse.streaming.job import StreamJob

EVENTS_SCHEMA = SCHEMAS["activity"] + ", verdict string, logged_on date"
QUARANTINE_SCHEMA = EVENTS_SCHEMA + ", logged_month date"
VALID_VERDICTS = ("ok", "late")


def classify_event() -> Column:
    """Return the first matching label of 'no_time', 'no_kind', 'future' and 'late', else 'ok'."""
    event_ts = F.col("event_ts")
    logged_ts = F.col("logged_ts")
    violations = {
        "no_time": event_ts.isNull(),
        "no_kind": F.isnull("event_kind"),
        "future": event_ts > logged_ts,
        "late": logged_ts > event_ts + MAX_DELAY,
    }
    return first_matching_label(violations, "ok")


class EventLanding(StreamJob):
    """Writes each event exactly once: valid events to `events`, invalid ones to `quarantine`.

    Duplicates share the original's `logged_ts`, so checking the tables for the batch's dates
    catches them however late they arrive. A watermark would evict old IDs and drop late events.
    """

    closes_the_past = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = StoredTable(spark, f"{folder}/events", EVENTS_SCHEMA, "logged_on")
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, "logged_month"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"events": self.source().writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Validate and write one micro-batch idempotently."""
        classified_df = batch_df.withColumns(
            {
                "verdict": classify_event(),
                "logged_on": F.to_date("logged_ts"),
                "logged_month": month_start("logged_ts"),
            }
        )
        is_valid = F.col("verdict").isin(*VALID_VERDICTS)
        route_new_records(
            classified_df,
            ["event_id"],
            {self.events: is_valid, self.quarantine: ~is_valid},
        )

    def result(self) -> DataFrame:
        all_events_df = self.events.read().unionByName(
            self.quarantine.read().drop("logged_month")
        )
        return all_events_df.select(
            "event_id",
            "shopper_id",
            "event_ts",
            "event_kind",
            "product_id",
            "logged_on",
            "verdict",
        )


def stream_activity_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the event stream into a stored table exactly once, quarantining invalid events."""
    folder = resolve_output_dir(spark, out_dir, "stream_activity_to_table")
    return EventLanding(spark, folder).replay(data_dir)
