"""Tests for streaming jobs, fed one micro-batch at a time and restarted for each batch."""

import random
from datetime import timedelta
from pathlib import Path

from tallyhouse.sources.catalog import SCHEMAS
from tallyhouse.streaming import outages
from tallyhouse.streaming.alerts import PollutionAlerts
from tallyhouse.streaming.attribution import ClickAttribution
from tallyhouse.streaming.job import BACKLOG_SETTINGS, get_current_output_dir
from tallyhouse.streaming.landing import EventLanding
from tallyhouse.streaming.outages import StationOutageAlerts, stream_silent_stations
from tallyhouse.streaming.repeats import ThrottledEvents
from tallyhouse.streaming.windows import HourlyCounts, SessionCounts
from tests.support import assert_matches_definition, assert_rows, at, write_tables


def at_minute(minute):
    return at("2024-11-05") + timedelta(minutes=minute)


def make_event(event_id, event_minute, logged=None, kind="view"):
    return {
        "event_id": event_id,
        "shopper_id": 1,
        "product_id": 1,
        "event_kind": kind,
        "event_ts": None if event_minute is None else at_minute(event_minute),
        "logged_ts": at_minute(event_minute if logged is None else logged),
    }


def deliver(job, *rows):
    batch_name = str(len(job.inbox.names()))
    job.inbox.move_in(
        write_tables(Path(job.folder, "upload", batch_name), **{job.table: rows}),
        batch_name,
    )


def feed(job, *rows):
    deliver(job, *rows)
    job.catch_up()


def test_future_dated_event_does_not_advance_watermark(spark, tmp_path):
    job = HourlyCounts(spark, str(tmp_path))
    feed(
        job,
        make_event(1, 0),
        make_event(2, 9000, logged=1),
        make_event(2, 9000, logged=1),
        make_event(3, None, 2),
    )
    feed(job, make_event(4, 69))
    feed(
        job,
        make_event(4, 69),
        make_event(5, 59, logged=69),
        make_event(6, 58, logged=69),
        make_event(7, 200),
    )
    expected_counts = [(at_minute(0), 2), (at_minute(60), 1), (at_minute(180), 1)]
    assert_rows(job.result().select("window_start", "n_events"), expected_counts)
    closed_windows_df = spark.read.parquet(f"{job.folder}/counts")
    assert_rows(
        closed_windows_df.select("window_start", "n_events"), expected_counts[:2]
    )
    assert_rows(
        spark.read.parquet(f"{job.folder}/set_aside").select("event_id"), zip([2, 3, 6])
    )


def test_out_of_order_event_merges_two_sessions(spark, tmp_path):
    job = SessionCounts(spark, str(tmp_path))
    feed(job, make_event(1, 0), make_event(2, 40))
    assert job.result().count() == 2
    feed(job, make_event(3, 30, logged=40), make_event(4, 70), make_event(5, 101))
    assert_rows(
        job.result(),
        [(1, at_minute(0), at_minute(70), 4), (1, at_minute(101), at_minute(101), 1)],
    )


def test_out_of_order_event_changes_throttled_output(spark, tmp_path):
    job = ThrottledEvents(spark, str(tmp_path))
    feed(job, make_event(1, 10))
    assert_rows(job.result().select("event_id"), zip([1]))
    feed(job, make_event(2, 0, logged=10), make_event(3, 15))
    feed(job, make_event(4, 9, logged=19), make_event(5, 25), make_event(6, 26))
    assert_rows(job.result().select("event_id"), zip([2, 3, 6]))
    assert_rows(job.kept.read().select("event_id"), zip([2, 3]))


def test_attribution_joins_late_clicks_and_evicts_expired_state(spark, tmp_path):
    job = ClickAttribution(spark, str(tmp_path))
    feed(
        job,
        make_event(1, -1, kind="click"),
        make_event(2, 0, kind="click"),
        make_event(3, 60, kind="purchase"),
    )
    feed(
        job,
        make_event(4, 55, logged=65, kind="click"),
        make_event(5, 60, logged=65, kind="click"),
    )
    assert_rows(
        job.result().select("purchase_event_id", "click_event_id"), [(3, 2), (3, 4)]
    )

    deliver(job, make_event(6, 999, kind="click"), make_event(7, 999, kind="purchase"))
    (query,) = job.start(availableNow=True)
    query.awaitTermination()
    (join_state,) = [
        state
        for state in query.lastProgress.stateOperators
        if "Join" in state.operatorName
    ]
    assert join_state.numRowsRemoved > join_state.numRowsTotal


def test_landing_ingests_each_event_once_regardless_of_lateness(spark, tmp_path):
    job = EventLanding(spark, str(tmp_path))
    first_batch = [
        make_event(1, 0),
        make_event(2, None, 0),
        make_event(3, 0, logged=11),
    ]
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        for batch in (
            first_batch,
            [make_event(4, 99_999)],
            [*first_batch, make_event(5, 1)],
        ):
            deliver(job, *batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.events.read().select("event_id"), zip([1, 3, 4, 5]))
    assert_rows(job.quarantine.read().select("event_id", "verdict"), [(2, "no_time")])


def test_corrections_update_and_withdraw_alerts(spark, frame, tmp_path):
    job = PollutionAlerts(
        spark, str(tmp_path), frame([(1, "Ay", "P", "E")], SCHEMAS["cities"])
    )

    def feed_and_get_alerts(reading_id, received, pm25):
        reading = {
            "reading_id": reading_id,
            "station_id": 1,
            "city_id": 1,
            "pm25": pm25,
        }
        feed(
            job,
            {
                **reading,
                "measured_ts": at_minute(5),
                "received_ts": at_minute(received),
            },
        )
        return [(row.reading_id, row.city_name) for row in job.result().collect()]

    assert feed_and_get_alerts(1, received=10, pm25=80.0) == [(1, "Ay")]
    assert feed_and_get_alerts(2, received=20, pm25=90.0) == [(2, "Ay")]
    assert feed_and_get_alerts(3, received=9999, pm25=None) == []
    assert feed_and_get_alerts(4, received=30, pm25=99.0) == []


def sign(station_id, measured_minute, delay=0):
    timestamps = {
        "measured_ts": at_minute(measured_minute),
        "received_ts": at_minute(measured_minute + delay),
    }
    return {
        "reading_id": hash((station_id, measured_minute, delay)),
        "station_id": station_id,
        **timestamps,
    }


def test_ongoing_outage_is_stored_then_closed_or_withdrawn(spark, tmp_path):
    def feed_and_get_alerts(*heartbeats):
        feed(StationOutageAlerts(spark, str(tmp_path)), *heartbeats)
        return sorted(
            row[:3] for row in job.alerts.read().filter("NOT is_withdrawn").collect()
        )

    job = StationOutageAlerts(spark, str(tmp_path))
    assert (
        feed_and_get_alerts(
            sign(1, 0), sign(2, 0), sign(3, 0), sign(3, 179), sign(3, 999, -820)
        )
        == []
    )
    assert feed_and_get_alerts(sign(3, 186)) == [
        (1, at_minute(0), None),
        (2, at_minute(0), None),
    ]
    assert_rows(job.result().select("silent_hours"), [(3.1,), (3.1,)])
    assert feed_and_get_alerts(sign(2, 180, delay=10), sign(1, 179, delay=11)) == [
        (1, at_minute(0), None)
    ]
    feed_and_get_alerts(sign(1, 360))
    assert_rows(job.result(), [(1, at_minute(0), at_minute(360), 6.0)])
    feed_and_get_alerts(sign(1, 351, delay=10), sign(3, 361))
    assert_rows(
        job.result(),
        [(1, at_minute(0), at_minute(351), 5.85), (2, at_minute(180), None, 181 / 60)],
    )


def test_pending_alerts_are_stored_after_restart(spark, tmp_path):
    job = StationOutageAlerts(spark, str(tmp_path))
    deliver(job, sign(1, 0), sign(2, 240))
    with job.running(settings=BACKLOG_SETTINGS, availableNow=True) as (query,):
        query.awaitTermination()
    assert job.result().isEmpty()
    job.catch_up()
    assert_rows(job.result(), [(1, at_minute(0), None, 4.0)])


def test_heartbeats_reach_state_function_as_int64_unless_too_late(
    spark, tmp_path, monkeypatch
):
    def update_with_dtype_check(key, batches, state):
        batches = list(batches)
        if not state.hasTimedOut and any(
            (batch.dtypes != "int64").any() for batch in batches
        ):
            raise TypeError("a column was converted row by row")
        return original_update(key, batches, state)

    original_update = outages._follow
    job = StationOutageAlerts(spark, str(tmp_path))
    monkeypatch.setattr(outages, "_follow", update_with_dtype_check)
    feed(job, *[sign(1, minute) for minute in (20, 0, 30, 10, 270)])
    feed(job, sign(1, -500), sign(2, -500), sign(1, 280))
    assert_rows(job.result(), [(1, at_minute(30), at_minute(270), 4.0)])


def test_handles_heartbeats_centuries_apart(spark, tmp_path):
    timestamps = [at("1500-03-01"), at("1969-12-31"), at("2500-01-01")]
    readings = [
        {"station_id": 1, "measured_ts": ts, "received_ts": ts} for ts in timestamps
    ]
    result = stream_silent_stations(spark, write_tables(tmp_path, readings=readings))
    assert_rows(
        result.select("last_seen_ts", "resumed_ts"), zip(timestamps, timestamps[1:])
    )


def test_backfilled_row_triggers_rebuild_only_if_received_on_time(spark, tmp_path):
    def run_and_get_output_dir(name, readings):
        data_dir = write_tables(tmp_path / name, readings=readings)
        result = stream_silent_stations(spark, data_dir, output_dir)
        assert_matches_definition(result, stream_silent_stations, data_dir)
        return get_current_output_dir(spark, output_dir)

    rng = random.Random(0)
    output_dir = str(tmp_path / "out")
    microsecond = 1 / 60_000_000
    minutes = [
        60 * rng.randrange(40) + rng.choice([0, 0, microsecond, -microsecond, 7])
        for _ in range(300)
    ]
    heartbeats = [
        sign(rng.randrange(15), minute, rng.choice([0, 3, 10, 11, -1]))
        for minute in minutes
    ]
    assert run_and_get_output_dir("first", heartbeats) == output_dir
    assert (
        run_and_get_output_dir("late", [*heartbeats, sign(1, -500, delay=11)])
        == output_dir
    )
    assert (
        run_and_get_output_dir("on_time", [*heartbeats, sign(1, -500)])
        == f"{output_dir}/rebuilt"
    )
