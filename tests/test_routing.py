"""Tests for routing new records to stored tables. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.sinks.merges import route_new_records
from tallyhouse.sinks.stored import StoredTable
from tests.support import assert_rows

SCHEMA = "id long, day string, ok boolean"


@pytest.fixture
def routes(spark, tmp_path):
    valid_table, invalid_table = (
        StoredTable(spark, str(tmp_path / name), SCHEMA, "day") for name in "ab"
    )
    return {valid_table: F.col("ok"), invalid_table: ~F.col("ok")}


def test_batch_is_read_once(spark, routes):
    def count_row(row):
        n_read.add(1)
        return row

    n_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([(1, "mon", True), (2, "mon", False)], 1)
    route_new_records(spark.createDataFrame(rdd.map(count_row), SCHEMA), ["id"], routes)
    assert n_read.value == 2


def test_handles_empty_batches_null_keys_and_conflicting_duplicates(frame, routes):
    first_batch = [
        (1, "mon", True),
        (1, "mon", True),
        (2, None, False),
        (None, "sun", True),
    ]
    second_batch = [
        (1, "tue", False),
        (1, "mon", True),
        (2, None, False),
        (None, "sun", True),
    ]
    for batch in ([], first_batch, second_batch, [(3, "mon", None)]):
        route_new_records(frame(batch, SCHEMA), ["id"], routes)
    valid_table, invalid_table = routes
    assert_rows(
        valid_table.read(), [(1, "mon", True), (None, "sun", True), (None, "sun", True)]
    )
    assert_rows(invalid_table.read(), [(2, None, False)])
