"""Tests that query plans scale to large and skewed datasets."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.purchase_facts import build_purchase_facts
from tallyhouse.models.recommendations import PreferenceModel, recommend
from tallyhouse.operators import joins, quality
from tallyhouse.operators.quality import find_orphans
from tallyhouse.plans.behaviour import market_basket, running_total, sessionize
from tallyhouse.plans.quality import impute_group_median, iqr_outliers
from tallyhouse.plans.statistics import (
    ab_conversion_test,
    group_describe,
    group_ols,
    kruskal_wallis,
    spearman,
)
from tallyhouse.plans.summaries import top_k_per_group
from tallyhouse.sinks.merges import upsert_latest
from tallyhouse.sinks.stored import StoredTable
from tests.support import assert_matches_definition, assert_rows, get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key, in a session with automatic
    broadcast joins and forced skew join optimization disabled.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_group_aggregates_use_skew_join(skewed):
    df = joins.with_group_aggregates(skewed, ["key"], mean=F.avg("id"))
    regrouped = df.groupBy("key").agg(F.max(F.col("id") - F.col("mean")))
    assert "skew=true" in get_final_plan(regrouped)


def test_find_orphans_splits_hot_key_without_aqe(skewed, monkeypatch):
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    parent_keys = skewed.filter("key % 2 = 1").select("key")
    # Skip the final deduplication so the orphan rows keep the join's partitioning.
    monkeypatch.setattr(type(skewed), "distinct", lambda df: df)
    orphans = find_orphans(skewed, "id", "key", parent_keys)
    partition_sizes = [
        n for _, n in orphans.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 100_000 - parent_keys.count()
        and max(partition_sizes) < 10_000
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**9, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(skewed, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    counts = joins.broadcast_if_small(skewed.groupBy("key").count())
    assert join in get_final_plan(
        joins.join_group_values(skewed, counts, ["key"]).agg(F.sum("count"))
    )


@pytest.mark.parametrize("hot", ["key", "nullif(key, 0)"])
def test_large_lookup_join_salts_hot_key_without_aqe(skewed, monkeypatch, hot):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = skewed.selectExpr("id AS key", "-id AS value")
    joined = joins.lookup_join(
        skewed.withColumn("key", F.expr(hot)), lookup_df, "key", "left"
    )
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("keys", [[], [None, 0, 0, 0, 1, 1] * 30 + list(range(40))])
def test_salted_lookup_join_matches_unsalted_join(frame, monkeypatch, how, keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = frame([(i % 50, key) for i, key in enumerate(keys)], "id long, key long")
    lookup_df = frame(
        [(key, str(key)) for key in [None, 0, *range(0, 60, 2)]],
        "key int, value string",
    )
    assert_rows(
        joins.lookup_join(df, lookup_df, "key", how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(
    ("limit", "join", "n_passes"),
    [
        (10**9, "BroadcastHashJoin", 1),
        (10**6, "SortMergeJoin", 1),
        (100, "SortMergeJoin", 0),
    ],
)
def test_lookup_join_does_not_checkpoint_stored_table(
    skewed, tmp_path, monkeypatch, limit, join, n_passes
):
    # 5 MB of data that compresses to a few KB on disk.
    padded = skewed.filter("id < 100").selectExpr(
        "id", "key", "repeat('x', 50000) AS padding"
    )
    padded.write.parquet(f"{tmp_path}/table")
    lookup_df = skewed.sparkSession.read.parquet(f"{tmp_path}/table").drop("key")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.delattr(joins, "checkpointed_with_totals")
    monkeypatch.setattr(joins, "size_of", Mock(wraps=joins.size_of))
    result = joins.lookup_join(skewed, lookup_df, "id").agg(F.sum(F.length("padding")))
    assert join in get_final_plan(result) and joins.size_of.call_count == n_passes
    assert_rows(result, [(5_000_000,)])


@pytest.mark.parametrize("analysis", [build_purchase_facts, group_ols, market_basket])
def test_results_are_correct_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, analysis
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_definition(analysis(spark, awkward_dir), analysis, awkward_dir)


@pytest.mark.parametrize(
    ("analysis", "key"),
    [
        (iqr_outliers, "event_kind"),
        (impute_group_median, "city_id"),
        (spearman, "distance_km"),
        (kruskal_wallis, "income"),
    ],
)
def test_small_aggregates_are_broadcast_to_avoid_shuffle(
    skewed, sample_dir, analysis, key
):
    plan = get_final_plan(analysis(skewed.sparkSession, sample_dir))
    assert (
        "BroadcastHashJoin" in plan and f"hashpartitioning(coalesce({key}" not in plan
    )


def test_recommend_joins_products_without_shuffle(skewed):
    ids = skewed.sparkSession.range(30)
    affinities = ids.selectExpr(
        "id AS product_id", "0 AS taste_group", "id / 30 AS score"
    )
    interactions = ids.selectExpr("id AS shopper_id", "id AS product_id")
    model = PreferenceModel(
        affinities, ids.selectExpr("id AS shopper_id", "0 AS taste_group")
    )
    plan = get_final_plan(
        recommend(model, interactions.select("shopper_id"), interactions, 3)
    )
    assert "hashpartitioning" not in plan


def test_upsert_copies_unchanged_rows_without_shuffle(skewed, tmp_path, monkeypatch):
    table = StoredTable(
        skewed.sparkSession, str(tmp_path), "id long, key long, part long", "part"
    )
    df = skewed.withColumn("part", F.col("id") % 2)
    table.replace(df)
    unchanged_dfs = []
    monkeypatch.setattr(
        StoredTable, "replace", lambda *_, carried: unchanged_dfs.append(carried)
    )
    upsert_latest(table, df.filter("id < 5"), ["id"], ["key"])
    assert "hashpartitioning" not in get_final_plan(unchanged_dfs[0])


@pytest.mark.parametrize("n_rows", [20_000, 60_000])
def test_profiling_partition_count_scales_with_table_size(spark, monkeypatch, n_rows):
    monkeypatch.setattr(quality, "CELLS_PER_TASK", 2000)
    monkeypatch.setattr(quality, "checkpointed", Mock(wraps=quality.checkpointed))
    df = spark.range(n_rows).selectExpr("id", "nullif(id % 2, 0) AS odd")
    profile = quality.profile_columns(df).select("column_name", "n_null", "n_distinct")
    assert_rows(profile, [("id", 0, n_rows), ("odd", n_rows // 2, 1)])
    plan = get_final_plan(*quality.checkpointed.call_args.args)
    assert re.search(
        rf"hashpartitioning\(number#.*, text#\d+, {n_rows // 1000}\)", plan
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(top_k_per_group(spark, sample_dir))
    )


def test_running_total_partitions_by_shopper_and_slice(spark, sample_dir, fine_slices):
    plan = get_final_plan(running_total(spark, sample_dir))
    assert re.search(r"hashpartitioning\(shopper_id#\w+, _slice#", plan)


def test_group_describe_reuses_exchange_and_scans_once(spark, sample_dir):
    plan = get_final_plan(group_describe(spark, sample_dir))
    assert "ReusedExchange" in plan and plan.count("FileScan") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "props" not in get_final_plan(sessionize(spark, sample_dir))
    assert "EqualTo(event_kind,purchase)" in get_final_plan(
        ab_conversion_test(spark, sample_dir)
    )
