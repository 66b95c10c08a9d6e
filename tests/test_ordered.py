"""Test that sliced running aggregates match window functions regardless of slice boundaries."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    group_total,
    next_value,
    previous_value,
    running_count,
    running_sum,
)
from tests.support import assert_rows


@pytest.mark.parametrize("keys", [[], ["a"], ["a", "b"]])
@pytest.mark.parametrize("sample_one_in", [1, 16, 10**6])
def test_running_aggregates_match_window_functions(
    frame, monkeypatch, keys, sample_one_in
):
    monkeypatch.setattr(ordered, "SAMPLE_ONE_IN", sample_one_in)
    choice = random.Random(5).choice
    sort_values = [None, math.nan, -math.inf, math.inf, -0.0, 0.0, 0.1, 0.1, 1e300]
    key_values = [None, None, "", 'q"', "é"]
    rows = [
        (
            choice(key_values),
            choice([1, None]),
            choice(sort_values),
            i,
            choice([i, *[None] * 8]),
        )
        for i in range(700)
    ]
    df = frame(rows, "a string, b int, at double, id long, value long")
    result = with_running_aggregates(
        df,
        keys,
        ["at", "id"],
        place=running_count(),
        so_far=running_sum("value"),
        total=group_total("value"),
        before=previous_value("value"),
        after=next_value("value"),
    )

    window = Window.partitionBy(*keys).orderBy("at", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    value_or_zero = F.coalesce("value", F.lit(0))
    expected = df.select(
        "id",
        F.row_number().over(window),
        F.sum(value_or_zero).over(window),
        F.sum(value_or_zero).over(window.rowsBetween(start, end)),
        F.last("value", True).over(window.rowsBetween(start, -1)),
        F.first("value", True).over(window.rowsBetween(1, end)),
    )
    assert_rows(result.drop("a", "b", "at", "value"), expected.collect())


@pytest.mark.parametrize(
    "time",
    ["id", "0", "explode(array(0, 1, 2))"],
    ids=["spread in time", "all at one time", "each id at three times"],
)
def test_hot_key_is_split_into_balanced_slices(spark, time):
    key_expr = "IF(id % 3 = 0, 0, id % 5000) AS key"
    df = spark.range(300_000).selectExpr(key_expr, f"{time} AS at", "id")
    slice_args = (df, ["key"], ["at", "id"])
    sliced_df = ordered._with_slices(
        *slice_args, *ordered._sample_slice_boundaries(*slice_args)
    )
    sizes_df = sliced_df.groupBy("key", "_slice").count()
    max_size, n_rows, n_slices = sizes_df.agg(
        F.max("count"), F.sum("count"), F.count("*")
    ).first()
    assert max_size < n_rows / 12
    assert n_slices < 5000 + 32
