"""Batch and streaming jobs produce the same results after a crash, restart or rerun."""

import gzip
import itertools
import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs.air_quality import air_quality_report, clean_readings
from tallyhouse.jobs.daily_activity import DailyActivitySummary, refresh_daily_activity
from tallyhouse.jobs.offer_prices import PriceTracker, track_offer_prices
from tallyhouse.jobs.offers import OfferStore, load_offer_files, offer_price_study
from tallyhouse.jobs.purchase_facts import (
    ReconciliationError,
    build_purchase_facts,
    reconcile,
)
from tallyhouse.jobs.shoppers import (
    ShopperAccounts,
    build_shopper_profiles,
    upsert_shoppers,
)
from tallyhouse.sources.catalog import SCHEMAS, SchemaMismatch, read_table
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.alerts import stream_reading_alerts
from tallyhouse.streaming.attribution import stream_interval_match
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.landing import stream_activity_to_table
from tallyhouse.streaming.outages import stream_silent_stations
from tallyhouse.streaming.repeats import stream_drop_duplicates
from tallyhouse.streaming.windows import stream_session_counts, stream_tumbling_counts
from tests.support import (
    assert_matches_definition,
    assert_rows,
    at,
    query_duckdb,
    read_table_rows,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def inject_crash_at_call(monkeypatch, target, method_name, call_number):
    """Patch a method to raise SimulatedCrash instead of running on call `call_number` (1-based)."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, crashing_wrapper)


@pytest.mark.parametrize(
    ("job", "failing_commit"),
    [
        (load_offer_files, 2),
        (track_offer_prices, 5),
        (build_purchase_facts, 2),
        (upsert_shoppers, 3),
        (refresh_daily_activity, 6),
        (stream_activity_to_table, 4),
        (stream_drop_duplicates, 4),
        (stream_reading_alerts, 4),
        (stream_silent_stations, 2),
    ],
)
def test_recovers_from_crash_between_commits(
    spark, awkward_dir, tmp_path, monkeypatch, job, failing_commit
):
    inject_crash_at_call(monkeypatch, Folder, "publish_text", failing_commit)
    with pytest.raises((SimulatedCrash, StreamingQueryException)):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)


@pytest.mark.parametrize(
    "job", [stream_tumbling_counts, stream_session_counts, stream_interval_match]
)
def test_recovers_from_crash_with_unprocessed_files(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    inject_crash_at_call(monkeypatch, StreamJob, "catch_up", 1)
    with pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        load_offer_files,
        clean_readings,
        build_purchase_facts,
        build_shopper_profiles,
        upsert_shoppers,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)


@pytest.mark.parametrize("job", [offer_price_study, air_quality_report])
def test_rerun_overwrites_report(spark, awkward_dir, sample_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    report = job(spark, sample_dir, str(tmp_path))
    exported = spark.read.csv(str(tmp_path / "report"), report.schema, header=True)
    assert_rows(exported, report.collect())


def test_reloading_corrected_file_does_not_duplicate_lines(spark, frame, tmp_path):
    store = OfferStore(spark, str(tmp_path))
    original = ["s,k,2024-11-01,N/A,", "s,k,2024-11-01,1,"]
    corrected = ["s,k,2024-11-01,2,", "s,k,2024-12-01,1,", "s,k,2024-12-02,3,"]
    for lines in (original, corrected):
        rows = [("a.csv", *line) for line in enumerate(lines, 2)]
        store.load(frame(rows, "file_name string, line_no int, raw_line string"))
    assert_rows(
        store.read().select("line_no", "verdict"),
        [(2, "bad_price"), (3, "ok"), (4, "ok")],
    )


def test_late_file_inserts_updates_and_deletes_price_changes(spark, tmp_path):
    input_dir = tmp_path / "files"
    tracker = PriceTracker(spark, str(tmp_path))
    input_dir.mkdir()

    def load_and_get_changes(name, **prices):
        lines = [f"s,k,2024-11-0{day[1]},{price}," for day, price in prices.items()]
        (input_dir / name).write_text(
            "\n".join(["seller,sku,seen_on,price,remark", *lines])
        )
        os.utime(input_dir / name, (1, 1))
        tracker.catch_up(str(input_dir))
        return sorted((row.seen_on.day, *row[3:]) for row in tracker.read().collect())

    assert load_and_get_changes("m.csv", d1=5, d2=5, d4=7) == [
        (1, 500, None),
        (4, 700, 500),
    ]
    assert load_and_get_changes("a [1].csv", d3=7, d1=9) == [
        (1, 500, None),
        (3, 700, 500),
    ]
    assert load_and_get_changes("m.csv", d3=5) == [(1, 500, None), (4, 700, 500)]
    assert tracker.loaded.read().count() == 3


def test_loads_files_with_unusual_names(spark, tmp_path):
    archived_names = ["b.csv.gz", "b.csv._COPYING_", "_b.csv", "b" * 300]
    lines = [
        {"file_name": n, "line_no": 1, "raw_line": f"{n},k,2024-11-01,1,"}
        for n in archived_names
    ]
    data_dir = write_tables(tmp_path / "tables", offer_lines=lines)
    out_dir = tmp_path / "out"
    incoming_names = [
        "_late.csv",
        ".a",
        "a._COPYING_",
        "plain.gz",
        "real.gz",
        "_real.gz",
        "10:30.csv",
    ]
    incoming_names += ["_new/a.csv", "day=1/a b%20.csv", "{a}*.csv", "价格.csv"]
    for name in incoming_names:
        line = f"{name},k,2024-11-01,1,".encode()
        (out_dir / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (out_dir / "files" / name).write_bytes(
            gzip.compress(line) if "real" in name else line
        )
    sellers = track_offer_prices(spark, data_dir, str(out_dir)).select("seller")
    assert_rows(sellers, zip(archived_names + incoming_names))


def test_small_load_reads_and_writes_only_affected_keys(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sinks.keyed.BYTES_PER_BUCKET", 4000)
    tracker = PriceTracker(spark, str(tmp_path))
    schema = "raw_line string"
    tracker.apply(frame([(f"s,k{sku},2024-11-02,5,",) for sku in range(200)], schema))
    folders_before = set(tracker.histories.stored.folders())
    key_history = tracker.histories.rows_of(
        frame([("s", "k7")], "seller string, sku string")
    )
    assert len(folders_before) > 5 and len(key_history.inputFiles()) == 1

    tracker.apply(frame([("s,k7,2024-11-01,4,",)], schema))
    assert folders_before < set(tracker.histories.stored.folders())
    assert_rows(
        tracker.histories.stored.read().filter("is_appended").select("sku"), [("k7",)]
    )
    price_changes = tracker.read().filter("prev_cents IS NOT NULL")
    assert_rows(price_changes, [("s", "k7", date(2024, 11, 2), 500, 400)])


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_edits_are_appended_until_compaction_threshold(
    spark, frame, tmp_path, monkeypatch, broadcast_limit
):
    def apply_edits(first_id, n_shoppers):
        day = at("2025-01-01")
        edits = [
            (first_id + i, i, day, day, False, 1, "gold", 0) for i in range(n_shoppers)
        ]
        accounts.apply(frame(edits, SCHEMAS["shopper_edits"]))
        expected = [(i, first_id + i if i < n_shoppers else None) for i in range(100)]
        assert_rows(accounts.read().select("shopper_id", "last_edit_id"), expected)
        return accounts.table.stored.read().count()

    monkeypatch.setattr(
        "tallyhouse.operators.joins.MAX_BROADCAST_BYTES", broadcast_limit
    )
    accounts = ShopperAccounts(spark, str(tmp_path))
    schema = "shopper_id long, city_id long, tier string, balance_cents long"
    accounts.start_from(frame([(i, 1, "basic", 0) for i in range(100)], schema))
    assert (
        apply_edits(1000, n_shoppers=10) == 110
        and not accounts.table.stored.unused_folders()
    )
    assert apply_edits(2000, n_shoppers=90) == 100


def test_quarantine_preserves_raw_lines(spark, awkward_dir, tmp_path):
    n_invalid = (
        load_offer_files(spark, awkward_dir, str(tmp_path))
        .filter("verdict <> 'ok'")
        .count()
    )
    lines = set(
        query_duckdb(
            awkward_dir, "SELECT file_name, line_no, raw_line FROM offer_lines"
        )
    )
    assert (
        len(
            {row[:3] for row in read_table_rows(spark, tmp_path / "quarantine")} & lines
        )
        == n_invalid
    )


def test_null_timestamp_events_are_quarantined_once(spark, awkward_dir, tmp_path):
    daily = DailyActivitySummary(spark, str(tmp_path))
    for _ in range(2):
        daily.apply(read_table(spark, awkward_dir, "activity"))
    expected = query_duckdb(
        awkward_dir, "SELECT DISTINCT * FROM activity WHERE event_ts IS NULL"
    )
    assert_rows(daily.quarantine.read().drop("logged_month"), expected)


def test_rejects_readings_with_wrong_column_type(spark, awkward_dir, tmp_path):
    readings = read_table(spark, awkward_dir, "readings")
    invalid_df = readings.withColumn("pm25", readings.pm25.cast("string"))
    invalid_df.write.parquet(str(tmp_path / "readings.parquet"))
    with pytest.raises(SchemaMismatch, match="pm25 should be double but is string"):
        clean_readings(spark, str(tmp_path), str(tmp_path / "out"))
    assert not Path(tmp_path / "out").exists()


@pytest.mark.parametrize(
    "stored", [[1], [1, 2, 2], [1, 2, 3]], ids=["lost", "twice", "invented"]
)
def test_reconciliation_detects_missing_duplicate_and_extra_rows(frame, stored):
    with pytest.raises(ReconciliationError):
        reconcile(frame(zip([1, 1, 2]), "id int"), frame(zip(stored), "id int"), "id")


def test_only_newer_edit_restores_deleted_shopper(spark, frame, tmp_path):
    accounts = ShopperAccounts(spark, str(tmp_path))
    accounts.start_from(frame([], SCHEMAS["shoppers"]))

    def apply_edit(edit_id, day, is_delete):
        edit = (
            edit_id,
            7,
            at(f"2025-01-0{day}"),
            at("2025-01-09"),
            is_delete,
            None,
            "gold",
            1,
        )
        accounts.apply(frame([edit], SCHEMAS["shopper_edits"]))
        return [row.last_edit_id for row in accounts.read().collect()]

    assert apply_edit(1, day=2, is_delete=True) == []
    assert apply_edit(2, day=1, is_delete=False) == []
    assert apply_edit(3, day=3, is_delete=False) == [3]
    assert apply_edit(1, day=2, is_delete=True) == [3]


def test_load_rewrites_only_affected_date_partitions(spark, frame, tmp_path):
    def make_event(event_id, event_date, days_late=0):
        logged_ts = at(event_date) + timedelta(days=days_late)
        return event_id, 1, at(event_date), logged_ts, "view", None, 10, None

    daily = DailyActivitySummary(spark, str(tmp_path))
    daily.apply(
        frame(
            [make_event(1, "2024-11-01"), make_event(2, "2024-11-02")],
            SCHEMAS["activity"],
        )
    )
    second_day_folders = daily.summary.folders(["2024-11-02"])
    daily.apply(
        frame(
            [make_event(1, "2024-11-01"), make_event(3, "2024-11-01", 2)],
            SCHEMAS["activity"],
        )
    )
    assert daily.summary.folders(["2024-11-02"]) == second_day_folders
    expected = [
        (date(2024, 11, 1), "view", 2, 1, 20, 1),
        (date(2024, 11, 2), "view", 1, 1, 10, 0),
    ]
    assert_rows(daily.summary.read(), expected)
