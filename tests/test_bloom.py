"""Test that the Bloom filter has no false negatives and filtered lookups match regular joins."""

import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import bloom, joins
from tallyhouse.operators.bloom import BloomFilter
from tests.support import assert_rows


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.mark.parametrize(
    ("max_words", "max_share"), [(2**21, 0.01), (625, 0.45), (1, 1)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_words, max_share
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    bloom_filter = BloomFilter.of(spark.range(20_000), "id", 20_000)
    positives, negatives = (
        {key for (key,) in df.collect()}
        for df in bloom_filter.split(spark.range(60_000), "id")
    )
    assert bloom_filter.words.count() <= max_words
    assert (
        positives >= set(range(20_000)) and negatives == set(range(60_000)) - positives
    )
    assert len(positives) - 20_000 <= max_share * 40_000


def test_rejects_mismatched_key_type(spark):
    bloom_filter = BloomFilter.of(spark.range(3), "id", 3)
    with pytest.raises(ValueError, match="hashes differently"):
        bloom_filter.split(spark.range(3).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(("hot_keys", "max_keys"), [(True, 99), (False, 99), (True, 0)])
def test_bloom_lookup_join_matches_regular_join(
    frame, monkeypatch, no_broadcast, how, hot_keys, max_keys
):
    # A single-word filter passes many false positives to the join.
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    monkeypatch.setattr(joins, "MAX_USEFUL_KEYS", max_keys)
    keys = [None, 0, 0, 0, 1, 1] * 30 + list(range(90))
    df = frame([(i % 50, key) for i, key in enumerate(keys)], "id long, key long")
    lookup_df = frame(
        [(key, str(key)) for key in [None, 0, *range(0, 60, 2)]],
        "key long, name string",
    )
    result = joins.bloom_lookup_join(df, lookup_df, "key", how, hot_keys)
    assert_rows(result, df.join(lookup_df, "key", how).collect())


def test_handles_edge_case_keys_and_unhashable_columns(frame, no_broadcast):
    key = F.struct("x").alias("key")
    numbers = frame(enumerate([None, -0.0, math.nan, 1.5]), "id long, x double")
    df = numbers.select(
        "id", key, F.expr("array(map('a', id))"), F.parse_json(F.lit("1"))
    )
    lookup_df = frame([(None,), (0.0,), (math.nan,)], "x double").select(key)
    assert_rows(
        joins.bloom_lookup_join(df, lookup_df, "key", "anti").select("id"), [(3,)]
    )
    assert joins.bloom_lookup_join(df, lookup_df.limit(0), "key", "anti").count() == 4
    assert joins.bloom_lookup_join(df.limit(0), lookup_df, "key", "left").isEmpty()


def test_unmatched_rows_are_not_shuffled(spark, no_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = session.range(0, 50_000, 10).withColumn("found", F.lit(True))
    joined = joins.bloom_lookup_join(
        session.range(50_000, numPartitions=1), lookup_df, "id", "left"
    )
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) > 0.99 * 45_000
