"""Event-time, watermark and deduplication helpers for streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.timestamps import MICROSECOND, epoch_micros, period_start

# Allowed lateness: an on-time event is logged at most this long after it occurred, never before.
MAX_DELAY = timedelta(minutes=10)
# Spark drops rows exactly at the watermark, so add a small margin.
WATERMARK_DELAY = MAX_DELAY + timedelta(seconds=1)
# Watermarks start at the Unix epoch, so shift event time forward to retain pre-1970 events.
EVENT_TIME_OFFSET = timedelta(days=365 * 2000)


def is_on_time(
    time_column: str = "event_ts", arrival_column: str = "logged_ts"
) -> Column:
    """Return whether an event arrived within the allowed lateness; false for a null event time."""
    event_ts = F.col(time_column)
    return event_ts.isNotNull() & F.col(arrival_column).between(
        event_ts, event_ts + MAX_DELAY
    )


def to_event_time(ts: ColumnOrName) -> Column:
    """Convert wall-clock time to a shifted instant for watermarks and windows, in any time zone."""
    return F.timestamp_micros(epoch_micros(ts) + EVENT_TIME_OFFSET // MICROSECOND)


def from_event_time(event_time: ColumnOrName) -> Column:
    """Convert the result of `to_event_time` back to wall-clock time."""
    return period_start(
        F.unix_micros(event_time) - EVENT_TIME_OFFSET // MICROSECOND, MICROSECOND
    )


def duration(interval: timedelta) -> str:
    """Format `interval` as a duration string for Spark's window and watermark functions."""
    return f"{interval // MICROSECOND} microseconds"


def deduplicate_events(stream: DataFrame, time_column: str) -> DataFrame:
    """Deduplicate events, bounding state with a watermarked `clock` derived from `time_column`."""
    return (
        stream.withColumn("clock", to_event_time(time_column))
        .withWatermark("clock", duration(WATERMARK_DELAY))
        .dropDuplicates(["event_id", "clock"])
    )


def select_on_time_events(stream: DataFrame, *columns: str) -> DataFrame:
    """Select `event_id`, `event_ts`, `clock` and `columns` from the deduplicated on-time events.

    Other events are filtered out before watermarking, so a device whose clock runs ahead cannot
    advance the watermark past valid events. In a feed ordered by `logged_ts`, no on-time event is
    ever dropped as late.
    """
    events = stream.filter(is_on_time()).select("event_id", "event_ts", *columns)
    return deduplicate_events(events, "event_ts")
