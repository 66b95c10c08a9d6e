"""Outage alerts for stations that stop reporting.

An offline station sends no rows that could trigger an alert, so each station has a small state
with an event-time timeout. The timeout fires once readings from other stations advance the
watermark past it.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse.functions.timestamps import HOUR, MICROSECOND, micros_between
from tallyhouse.sinks.merges import upsert_latest
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.catalog import SCHEMAS
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import checkpointed_with_totals, resolve_output_dir
from tallyhouse.streaming.events import (
    WATERMARK_DELAY,
    duration,
    from_event_time,
    is_on_time,
    to_event_time,
)
from tallyhouse.streaming.job import StreamJob

MAX_HEARTBEAT_GAP = timedelta(hours=3)
ALERTS_SCHEMA = """
    station_id bigint, last_seen_ts timestamp_ntz, resumed_ts timestamp_ntz, is_withdrawn boolean,
    batch_id bigint, last_seen_on date"""

# Timestamps in the state and its reports are microseconds on the stream's event-time clock.
_STATE_SCHEMA = "signs array<bigint>, is_silent boolean"
_REPORT_SCHEMA = "station_id bigint, news string, sign bigint, next_sign bigint"
_MAX_HEARTBEAT_GAP_MICROS = MAX_HEARTBEAT_GAP // MICROSECOND

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StationOutageAlerts(StreamJob):
    """Maintains one alert per gap in a station's heartbeats longer than `MAX_HEARTBEAT_GAP`.

    A heartbeat (the `sign` column) is the timestamp of an on-time reading. An alert opens as soon
    as any station's heartbeat shows that the limit has passed, and closes when the station resumes.
    It is withdrawn if a delayed reading shows it to be a false positive.
    """

    table = "readings"
    arrival = "received_ts"
    columns = ("station_id", "measured_ts")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = StoredTable(
            spark, f"{folder}/alerts", ALERTS_SCHEMA, "last_seen_on"
        )

    def counts(self) -> Column:
        return is_on_time("measured_ts", "received_ts")

    def writers(self) -> dict[str, DataStreamWriter]:
        heartbeat = F.unix_micros(to_event_time("measured_ts")).alias("sign")
        heartbeats_df = (
            self.source().where(self.counts()).select("station_id", heartbeat).dropna()
        )
        watermarked_df = (
            heartbeats_df.mapInPandas(_compact_heartbeats, heartbeats_df.schema)
            .withColumn("clock", F.timestamp_micros("sign"))
            .withWatermark("clock", duration(WATERMARK_DELAY))
        )
        # `clock` is outside the pandas timestamp range. Copy its watermark metadata to `sign`,
        # which becomes the event-time column and reaches pandas as integers, with no per-row
        # conversion.
        event_time_df = watermarked_df.withMetadata(
            "sign", watermarked_df.schema["clock"].metadata
        ).drop("clock")
        reports_df = event_time_df.groupBy("station_id").applyInPandasWithState(
            _follow,
            _REPORT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return {"alerts": reports_df.writeStream.foreachBatch(self.store)}

    def store(self, reports_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert one micro-batch of station reports into the alerts table."""
        reports_df, (latest_heartbeat,) = checkpointed_with_totals(
            reports_df, F.max("sign")
        )
        progress = {"batch_id": batch_id}
        if latest_heartbeat is not None and latest_heartbeat > self.alerts.notes().get(
            "latest_sign", 0
        ):
            progress |= {"latest_sign": latest_heartbeat, "advanced_in_batch": batch_id}
        last_seen_ts = _heartbeat_to_timestamp(F.col("sign"))
        resumed_ts = _heartbeat_to_timestamp(F.col("next_sign"))
        changes_df = reports_df.where(F.col("news") != "seen").select(
            "station_id",
            last_seen_ts.alias("last_seen_ts"),
            resumed_ts.alias("resumed_ts"),
            (F.col("news") == "withdrawn").alias("is_withdrawn"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.to_date(last_seen_ts).alias("last_seen_on"),
        )
        merge_keys = ["station_id", "last_seen_ts"]
        upsert_latest(self.alerts, changes_df, merge_keys, ["batch_id"], **progress)

    def catch_up(self) -> None:
        """Process all available input and write every alert that is due by the end of it.

        Timeouts fire one micro-batch after the watermark advances. Spark normally runs that batch
        even without input, but not after a restart. If the job stopped between the two batches,
        deliver an empty file to trigger the second one.
        """
        super().catch_up()
        progress = self.alerts.notes()
        if progress.get("advanced_in_batch", -1) == progress.get("batch_id"):
            empty_batch_dir = Folder(self.spark, f"{self.folder}/staging").new_draft()
            literal_frame(self.spark, [], SCHEMAS[self.table]).write.parquet(
                empty_batch_dir
            )
            self.inbox.deliver(empty_batch_dir)
            super().catch_up()

    def result(self) -> DataFrame:
        """Return the alerts that have not been withdrawn.

        An ongoing outage is measured up to the latest heartbeat from any station.
        """
        latest_heartbeat = F.lit(self.alerts.notes().get("latest_sign")).cast("bigint")
        end_ts = F.coalesce("resumed_ts", _heartbeat_to_timestamp(latest_heartbeat))
        gap_micros = micros_between("last_seen_ts", end_ts)
        # Timeouts have millisecond precision, so an alert can be written up to 1 ms early.
        alerts_df = self.alerts.read().where(
            ~F.col("is_withdrawn") & (gap_micros > _MAX_HEARTBEAT_GAP_MICROS)
        )
        gap_hours = (gap_micros / (HOUR // MICROSECOND)).alias("silent_hours")
        return alerts_df.select("station_id", "last_seen_ts", "resumed_ts", gap_hours)


def _heartbeat_to_timestamp(sign: Column) -> Column:
    return from_event_time(F.timestamp_micros(sign))


def _compact_heartbeats(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each station's first and last heartbeat per `MAX_HEARTBEAT_GAP` time bucket.

    A bucket is too short to contain an outage. This also runs before the shuffle to prevent skew
    from high-volume stations.
    """
    for pdf in batches:
        station_ids = pdf["station_id"].to_numpy()
        heartbeats = pdf["sign"].to_numpy()
        order = np.lexsort((heartbeats, station_ids))
        station_ids = station_ids[order]
        buckets = heartbeats[order] // _MAX_HEARTBEAT_GAP_MICROS
        is_boundary = np.ones(len(order), bool)
        is_boundary[1:-1] = (station_ids[:-2] != station_ids[2:]) | (
            buckets[:-2] != buckets[2:]
        )
        yield pdf.take(order[is_boundary])


def _follow(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a station's state on new heartbeats or a timeout, and emit changes to its outages."""
    heartbeats, was_offline = state.getOption or ([], False)
    old_outages = _find_outages(heartbeats, was_offline)
    for pdf in () if state.hasTimedOut else _compact_heartbeats(batches):
        heartbeats = sorted({*heartbeats, *pdf["sign"].tolist()})

    watermark_millis = state.getCurrentWatermarkMs()
    timeout_millis = (
        heartbeats[-1] + (MAX_HEARTBEAT_GAP - WATERMARK_DELAY) // MICROSECOND
    ) // 1000 - 1
    is_offline = timeout_millis < watermark_millis
    # No new heartbeat can arrive behind the watermark, so keep only the latest one before it.
    n_finalized = int(np.searchsorted(heartbeats, watermark_millis * 1000))
    state.update((heartbeats[max(n_finalized - 1, 0) :], is_offline))
    if not is_offline:
        state.setTimeoutTimestamp(timeout_millis)

    new_outages = _find_outages(heartbeats, is_offline)
    reports = [("seen", heartbeats[-1], None)]
    reports += [
        ("withdrawn", start, None) for start in old_outages.keys() - new_outages.keys()
    ]
    reports += [
        ("silent", *outage) for outage in new_outages.items() - old_outages.items()
    ]
    columns = ["station_id", "news", "sign", "next_sign"]
    yield pd.DataFrame(
        [(*key, *report) for report in reports], columns=columns, dtype=object
    )


def _find_outages(heartbeats: Sequence[int], is_offline: bool) -> dict[int, int | None]:
    """Map the last heartbeat before each outage to the first one after it, or None if ongoing."""
    closed = {
        start: end
        for start, end in pairwise(heartbeats)
        if end - start > _MAX_HEARTBEAT_GAP_MICROS
    }
    return closed | ({heartbeats[-1]: None} if is_offline else {})


def stream_silent_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain outage alerts that open when a station stops reporting and close when it resumes."""
    folder = resolve_output_dir(spark, out_dir, "stream_silent_stations")
    return StationOutageAlerts(spark, folder).replay(data_dir)
