"""Tests for trailing totals with one DataFrame as both probes and events. All data is synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.timeline import Timeline, with_trailing_totals
from tallyhouse.plans.behaviour import rolling_mean
from tests.support import (
    assert_matches_definition,
    assert_rows,
    at,
    get_final_plan,
    write_tables,
)

NOON = at("2024-05-01 12:00")
HOUR = timedelta(hours=1)
COLUMNS = ("event_id", "shopper_id", "event_ts", "dwell_ms")


def make_edge_case_events():
    """Generate events with a hot shopper key, sparse keys, tied timestamps, nulls and duplicates."""
    rng, events = random.Random(0), []
    for event_id in range(600):
        shopper_id = rng.choice([1, 1, 1, rng.randrange(2, 40), None])
        event_ts = rng.choice([NOON, None, *[NOON + rng.randrange(-50, 50) * HOUR] * 3])
        events.append(
            (event_id, shopper_id, event_ts, rng.choice([None, 0, -5, 70, 2**31 - 1]))
        )
    return events + events[::7]


@pytest.mark.parametrize("events", [make_edge_case_events(), []])
def test_rolling_mean_is_exact_across_slices(spark, tmp_path, fine_slices, events):
    data_dir = write_tables(
        tmp_path, activity=[dict(zip(COLUMNS, row)) for row in events]
    )
    assert_matches_definition(rolling_mean(spark, data_dir), rolling_mean, data_dir)


def test_shared_dataframe_matches_two_equivalent_dataframes(frame, fine_slices):
    events_df = frame(
        make_edge_case_events(), "id long, key int, ts timestamp_ntz, x int"
    )
    args = (events_df, Timeline(("key",), "ts", "id"), 3 * HOUR, {"total": F.col("x")})
    options = {"include_same_time": False, "with_extent": True}
    expected = with_trailing_totals(events_df.select("*"), *args, **options).collect()
    assert_rows(with_trailing_totals(events_df, *args, **options), expected)


def test_events_are_exploded_only_after_shuffle(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, activity=[dict(zip(COLUMNS, row)) for row in make_edge_case_events()]
    )
    post_shuffle_plan = get_final_plan(rolling_mean(spark, data_dir)).partition(
        "Exchange"
    )[0]
    assert "Generate inline" in post_shuffle_plan
