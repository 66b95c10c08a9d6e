"""Test the isolation forest against exact expected scores and injected anomalies."""

import math
from datetime import datetime
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.domain.readings import METRICS
from tallyhouse.models.anomalies import (
    fit_isolation_forest,
    reading_anomaly_scores,
    score_anomalies,
)
from tests.support import assert_rows, read_table_rows, write_tables


def average_path_length(n):
    return 2 * sum(1 / k for k in range(1, n + 1)) - 2


@cache
def expected_path(row, rows, depth=0):
    """Return the mean path length over all possible trees, weighting splits by probability."""
    splittable_axes = [
        axis for axis in range(len(row)) if len({other[axis] for other in rows}) > 1
    ]
    if depth == 8 or not splittable_axes:
        return depth + average_path_length(len(rows))
    total = 0.0
    for axis in splittable_axes:
        values = sorted({other[axis] for other in rows})
        for low, high in pairwise(values):
            child_rows = tuple(
                other for other in rows if (other[axis] <= low) == (row[axis] <= low)
            )
            total += (
                (high - low)
                / (values[-1] - values[0])
                * expected_path(row, child_rows, depth + 1)
            )
    return total / len(splittable_axes)


def test_scores_approximate_expected_values_regardless_of_partitioning(frame):
    rows = (*[(2.0**n, n % 3 * 1.0, 7.0) for n in range(14)], *[(1.0, 0.0, 7.0)] * 6)
    df = frame(
        [(i, *row) for i, row in enumerate(rows)],
        "id long, a double, b double, c double",
    )
    features = df.columns[1:]
    forest = fit_isolation_forest(df, "id", features)
    for i, *_, score in score_anomalies(df.coalesce(1), forest, features).collect():
        expected = 2 ** (-expected_path(rows[i], rows) / average_path_length(len(rows)))
        assert score == pytest.approx(expected, abs=0.03)
    assert_rows(
        fit_isolation_forest(df.repartition(3), "id", features), forest.collect()
    )


def make_readings(values):
    defaults = {"station_id": 1, "measured_ts": datetime(2024, 12, 11)}
    return [
        {"reading_id": i, **defaults, **dict(zip(METRICS, row))}
        for i, row in enumerate(values)
    ]


def test_detects_and_stores_injected_anomalies(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = rng.normal(50, 5, (3000, 6))
    values[:10] += rng.choice([-20, 20], (10, 6))
    incomplete = [
        [missing, *[50.0] * 5] for missing in (None, math.nan, math.inf, -999.0)
    ]
    readings = make_readings([*values.tolist(), *incomplete])
    data_dir = write_tables(tmp_path, readings=readings + readings[:20])
    scored = sorted(
        reading_anomaly_scores(spark, data_dir, str(tmp_path / "out")).collect()
    )
    assert [row.reading_id for row in scored] == list(range(3000))
    anomaly_ids = {row.reading_id for row in scored if row.is_anomaly}
    assert set(range(10)) <= anomaly_ids and len(anomaly_ids) < 25
    stored = read_table_rows(spark, tmp_path / "out" / "anomalies")
    assert {row.reading_id: row.no2 for row in stored} == {
        i: values[i, 5] for i in anomaly_ids
    }


@pytest.mark.parametrize(("n_readings", "scores"), [(1, []), (2, [0.5, 0.5])])
def test_single_reading_is_unscored_and_identical_readings_are_inliers(
    spark, tmp_path, n_readings, scores
):
    data_dir = write_tables(tmp_path, readings=make_readings([[1.0] * 6] * n_readings))
    assert_rows(
        reading_anomaly_scores(spark, data_dir).select("anomaly_score"), zip(scores)
    )
