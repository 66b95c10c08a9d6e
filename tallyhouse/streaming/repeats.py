"""Throttle repeated events per shopper and event kind."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.timestamps import MICROSECOND, epoch_micros
from tallyhouse.operators.thinning import throttle_events
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.streaming.events import MAX_DELAY, is_on_time
from tallyhouse.streaming.job import StreamJob

THROTTLE_INTERVAL = timedelta(minutes=10)
TIMELINE = Timeline(("shopper_id", "event_kind"), "event_ts", "event_id")
EVENTS_SCHEMA = (
    "event_id bigint, shopper_id bigint, event_kind string, event_ts timestamp_ntz"
)
INITIAL_PROGRESS = {"batch_id": -1, "settled_before": -(2**62)}


class ThrottledEvents(StreamJob):
    """Keeps the first event per shopper and kind, then drops repeats for `THROTTLE_INTERVAL`.

    On-time events can arrive out of order by up to `MAX_DELAY`, so only older events are finalized
    and appended to the `kept` table. The `pending` table carries the rest to the next micro-batch,
    along with the most recently kept events whose throttle interval is still open.

    State is stored in a table because Spark's per-key stateful operators would send all events for
    a hot key through one task, which `throttle_events` avoids.
    """

    columns = ("shopper_id", "event_kind", "event_ts")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.kept = StoredTable(spark, f"{folder}/kept", EVENTS_SCHEMA)
        self.pending = StoredTable(spark, f"{folder}/pending", EVENTS_SCHEMA)

    def counts(self) -> Column:
        return is_on_time() & F.isnotnull("shopper_id") & F.isnotnull("event_kind")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"kept": self.source().writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the watermark and finalize older events. Each table applies a batch only once."""
        progress = self.pending.notes() or INITIAL_PROGRESS
        if batch_id <= progress["batch_id"]:
            return
        event_micros = epoch_micros("event_ts")
        prev_watermark = progress["settled_before"]
        batch_watermark = epoch_micros(F.max("logged_ts") - MAX_DELAY)
        (watermark,) = batch_df.agg(
            F.greatest(batch_watermark, F.lit(prev_watermark))
        ).first()

        new_df = TIMELINE.placed(batch_df).filter(
            is_on_time() & (event_micros >= prev_watermark)
        )
        events_df = self.pending.read().unionByName(new_df.select(*TIMELINE.columns))
        throttled_df = throttle_events(events_df, TIMELINE, THROTTLE_INTERVAL).filter(
            event_micros < watermark
        )
        progress = {"batch_id": batch_id, "settled_before": watermark}
        if self.kept.notes() != progress:
            self.kept.append(
                throttled_df.filter(event_micros >= prev_watermark), **progress
            )
        unexpired_df = throttled_df.filter(
            event_micros >= watermark - THROTTLE_INTERVAL // MICROSECOND
        )
        pending_df = events_df.filter(event_micros >= watermark).distinct()
        self.pending.replace(unexpired_df.unionByName(pending_df), **progress)

    def result(self) -> DataFrame:
        """Return finalized events, plus pending ones that would be kept if the input ended now."""
        watermark = (self.kept.notes() or INITIAL_PROGRESS)["settled_before"]
        provisional_df = throttle_events(
            self.pending.read(), TIMELINE, THROTTLE_INTERVAL
        )
        return self.kept.read().unionByName(
            provisional_df.filter(epoch_micros("event_ts") >= watermark)
        )


def stream_drop_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the first event per shopper and kind, then drop repeats for ten minutes."""
    folder = resolve_output_dir(spark, out_dir, "stream_drop_duplicates")
    return ThrottledEvents(spark, folder).replay(data_dir)
