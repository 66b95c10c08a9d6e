"""Test pruned change point detection against an unpruned reference search."""

import math
import time
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.domain.readings import read_hourly_pm25
from tallyhouse.operators.change_points import find_segment_ends
from tallyhouse.plans.trends import pollution_level_shifts
from tests.support import assert_rows, at, write_tables


def assert_optimal(values, segment_ends, min_length, penalty_factor):
    penalty = penalty_factor * math.log(len(values)) * values.var(ddof=1)
    min_costs = np.r_[-penalty, np.full(len(values), np.inf)]
    for end in range(min_length, len(values) + 1):
        reversed_values = values[:end][::-1] - values[end - 1]
        costs = np.cumsum(reversed_values**2) - np.cumsum(
            reversed_values
        ) ** 2 / np.arange(1, end + 1)
        min_costs[end] = (min_costs[:end][::-1] + costs)[
            min_length - 1 :
        ].min() + penalty
    segments = [values[start:end] for start, end in pairwise([0, *segment_ends])]
    assert segment_ends[-1] == len(values) and min(map(len, segments)) >= min_length
    actual_cost = (
        sum(segment.var() * len(segment) + penalty for segment in segments) - penalty
    )
    assert actual_cost == pytest.approx(min_costs[-1], rel=1e-9)


@pytest.mark.parametrize("min_length", [1, 2, 6])
@pytest.mark.parametrize("factor", [0.02, 0.3, 3.0])
def test_pruning_preserves_optimality(min_length, factor):
    rng = np.random.default_rng(min_length)
    for _ in range(60):
        levels = np.repeat(rng.normal(0, 3, 12), rng.integers(1, 14, 12))
        values = 1e6 + np.round(levels + rng.standard_t(2, len(levels)))
        assert_optimal(
            values, find_segment_ends(values, min_length, factor), min_length, factor
        )


def test_long_series_with_many_shifts_avoids_quadratic_runtime():
    values = np.repeat(np.arange(600) % 2, 100) * 1e300
    start = time.process_time()
    assert find_segment_ends(values, 6, 3.0) == list(range(100, 60_001, 100))
    assert time.process_time() - start < 10


def test_level_shifts_handle_corrections_gaps_and_unsplittable_series(spark, tmp_path):
    def hour_to_ts(offset):
        return at("2024-03-10") + timedelta(hours=offset)

    series = {
        1: [10.0] * 6 + [-999.0, None] + [50.0] * 7,
        2: [0.1] * 30,
        3: [0.0] * 5 + [99.0] * 6,
    }
    rows = [
        (station_id, *point, 1)
        for station_id in series
        for point in enumerate(series[station_id])
    ]
    readings = [
        {
            "reading_id": i,
            "station_id": station_id,
            "measured_ts": hour_to_ts(hour),
            "pm25": pm25,
        }
        | {"received_ts": hour_to_ts(100 + delay)}
        for i, (station_id, hour, pm25, delay) in enumerate(
            [*rows, (1, 3, 900.0, 0), (1, 6, 10.0, 0)]
        )
    ]
    assert_rows(
        pollution_level_shifts(spark, write_tables(tmp_path, readings=readings)),
        [
            (1, 1, hour_to_ts(0), hour_to_ts(5), 6, 10.0),
            (1, 2, hour_to_ts(8), hour_to_ts(14), 7, 50.0),
            (2, 1, hour_to_ts(0), hour_to_ts(29), 30, 0.1),
            (3, 1, hour_to_ts(0), hour_to_ts(10), 11, 54.0),
        ],
    )


def test_segmentation_is_optimal_for_every_station(spark, data_dir):
    hourly_pdf = read_hourly_pm25(spark, data_dir).toPandas().sort_values("hour")
    segments_pdf = (
        pollution_level_shifts(spark, data_dir).toPandas().sort_values("segment_no")
    )
    for station_id, station_pdf in hourly_pdf.groupby("station_id"):
        segment_ends = (
            segments_pdf[segments_pdf.station_id == station_id]
            .n_hours.cumsum()
            .tolist()
        )
        if len(station_pdf) < 12:
            assert segment_ends == [len(station_pdf)]
        else:
            assert_optimal(station_pdf.pm25.to_numpy(), segment_ends, 6, 3.0)
