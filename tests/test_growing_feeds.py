"""Test that resuming a job after rows are appended gives the same result as a full run."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tallyhouse.jobs.daily_activity import refresh_daily_activity
from tallyhouse.jobs.shoppers import upsert_shoppers
from tallyhouse.registry import discover_analyses
from tests.support import assert_matches_definition, at, write_tables

JOBS = [
    *discover_analyses("streaming").values(),
    refresh_daily_activity,
    upsert_shoppers,
]


def write_feeds(folder, arrival_minutes):
    """Write source tables with a click, a purchase, shopper edits and high PM2.5 readings per arrival."""
    rows = []
    for entity_id, minutes in enumerate(arrival_minutes):
        arrival_ts = at("2024-11-05 12:00") + timedelta(minutes=minutes)
        for kind, delay in (("click", 10), ("purchase", 0)):
            event_ts = arrival_ts - timedelta(minutes=delay)
            rows.append(
                dict.fromkeys(["event_id", "edit_id", "reading_id"], len(rows))
                | dict.fromkeys(["shopper_id", "station_id", "product_id"], entity_id)
                | dict.fromkeys(["logged_ts", "arrived_ts", "received_ts"], arrival_ts)
                | dict.fromkeys(["event_ts", "edited_ts", "measured_ts"], event_ts)
                | {"event_kind": kind, "is_delete": False, "pm25": 99.0}
            )
    feeds = dict.fromkeys(["activity", "shopper_edits", "readings"], rows)
    return write_tables(folder, shoppers=[], cities=[], **feeds)


def resume_twice(spark, job, folder):
    # Append rows tied with the latest arrival time, then rows backdated by one day.
    for arrivals in ([0], [0, 0], [0, 0, -1440]):
        data_dir = write_feeds(folder / f"feeds{len(arrivals)}", arrivals)
        assert_matches_definition(
            job(spark, data_dir, str(folder / "out")), job, data_dir
        )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run the resume checks concurrently, as they mostly wait on small Spark jobs."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                resume_twice, spark.newSession(), job, tmp_path_factory.mktemp("feed")
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_resumed_job_processes_late_arriving_rows(runs, job):
    runs[job].result()
