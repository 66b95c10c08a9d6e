"""Shopper behaviour analytics: sessions, funnels, retention and market basket analysis."""

from dataclasses import replace
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.shop import (
    CLICK_SPAN,
    SESSION_GAP,
    SHOPPER_TIMELINE,
    is_event_kind,
    not_cancelled,
)
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.text import clean_label
from tallyhouse.operators import baskets, centrality, engagement, journeys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    running_count,
    running_sum,
)
from tallyhouse.operators.ranking import with_ntile_scores, top_k
from tallyhouse.operators.sequences import find_frequent_sequences
from tallyhouse.operators.timeline import (
    Timeline,
    join_as_of,
    with_trailing_totals,
    with_next_time,
)
from tallyhouse.operators.triangles import triangle_counts
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.scratch import checkpointed

FUNNEL_STEPS = ("view", "click", "purchase")


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated events with a non-null shopper id and timestamp."""
    events = read_deduplicated(
        spark, data_dir, "activity", "shopper_id", "event_ts", *columns
    )
    return SHOPPER_TIMELINE.placed(events)


def _build_browsing_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (one product id per view) and edges (product-to-product transitions)."""
    events = _events(spark, data_dir, "event_kind", "product_id")
    views = checkpointed(
        events.filter(is_event_kind("view") & F.isnotnull("product_id"))
    )
    edges = journeys.extract_transition_edges(
        views, SHOPPER_TIMELINE, SESSION_GAP, "product_id"
    )
    return views.select("product_id"), edges


def _read_lines_with_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchase lines joined to their product's cleaned brand name."""
    brands = read_table(spark, data_dir, "products").select(
        "product_id", clean_label("brand").alias("brand")
    )
    lines = read_table(spark, data_dir, "purchase_lines").select(
        "purchase_id", "product_id"
    )
    return lookup_join(lines, brands, "product_id")


def rolling_mean(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the shopper's mean dwell time over the `span` up to and including each event."""
    events = _events(spark, data_dir, "dwell_ms")
    totals = {
        "n_values": F.isnotnull("dwell_ms").cast("int"),
        "sum_ms": F.col("dwell_ms"),
    }
    trailing = with_trailing_totals(
        events, events, SHOPPER_TIMELINE, span, totals, include_same_time=True
    ).drop("dwell_ms")
    return trailing.withColumn(
        "mean_dwell_ms", F.try_divide("sum_ms", "n_values")
    ).drop("sum_ms")


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each shopper's purchases and compute their cumulative spend."""
    purchases = (
        read_table(spark, data_dir, "purchases")
        .filter(F.isnotnull("shopper_id"))
        .select("purchase_id", "shopper_id", "placed_ts", "total_cents")
    )
    return with_running_aggregates(
        purchases,
        ["shopper_id"],
        ["placed_ts", "purchase_id"],
        purchase_no=running_count(),
        running_cents=running_sum("total_cents"),
    ).drop("total_cents")


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shopper's events into sessions at inactivity gaps of more than 30 minutes."""
    events = _events(spark, data_dir, "event_kind")
    count_conditions = {
        "n_events": F.lit(True),
        "n_purchases": is_event_kind("purchase"),
    }
    return journeys.sessions(
        events, SHOPPER_TIMELINE, SESSION_GAP, "event_kind", count_conditions
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event kinds within sessions, including entries and exits."""
    events = _events(spark, data_dir, "event_kind")
    return journeys.count_transitions(
        events, SHOPPER_TIMELINE, SESSION_GAP, "event_kind"
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over the graph of view-to-view transitions.

    A transition is two consecutive views of different products by one shopper within 30 minutes.
    """
    ranks = centrality.pagerank(*_build_browsing_graph(spark, data_dir))
    return ranks.withColumnRenamed("node", "product_id")


def product_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's triangle count and clustering coefficient in the browsing graph.

    Two products are neighbours if any shopper has moved from viewing one to viewing the other.
    """
    counts = triangle_counts(*_build_browsing_graph(spark, data_dir))
    return counts.withColumnRenamed("node", "product_id")


def frequent_event_sequences(
    spark: SparkSession,
    data_dir: str,
    min_support: Fraction = Fraction(1, 20),
    min_sessions: int = 50,
) -> DataFrame:
    """Find all frequent sequences of event kinds within sessions.

    A sequence must occur in at least `min_support` of all sessions and in at least `min_sessions`.
    """
    events = _events(spark, data_dir, "event_kind").filter(F.isnotnull("event_kind"))
    steps = journeys.assign_session_steps(
        events, SHOPPER_TIMELINE, SESSION_GAP, "event_kind"
    )
    session_keys = ["shopper_id", "session_start"]
    return find_frequent_sequences(
        steps, session_keys, "event_kind", min_support, min_sessions
    )


def funnel(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Count the shoppers who convert from view to click to purchase, each step within `max_gap`.

    Duplicate rows cannot change who qualifies, so the events are not deduplicated first.
    """
    events = read_table(spark, data_dir, "activity")
    steps = journeys.compute_funnel_steps(
        events, SHOPPER_TIMELINE, "event_kind", FUNNEL_STEPS, max_gap
    )
    return steps.withColumnRenamed("n_reached", "n_shoppers")


def asof_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase event to the same shopper's latest view at or before it."""
    events = _events(spark, data_dir, "event_kind", "product_id")
    return join_as_of(
        events.filter(is_event_kind("purchase")).select(
            "event_id", "shopper_id", "event_ts"
        ),
        events.filter(is_event_kind("view")),
        SHOPPER_TIMELINE,
        view_event_id="event_id",
        view_ts="event_ts",
        view_product_id="product_id",
    )


def interval_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the shopper's clicks in the hour before each purchase event."""
    events = _events(spark, data_dir, "event_kind", "product_id")
    purchases = events.filter(is_event_kind("purchase")).drop("event_kind")
    clicks = events.filter(is_event_kind("click"))
    shopper_totals = with_trailing_totals(
        purchases.drop("product_id"),
        clicks,
        SHOPPER_TIMELINE,
        CLICK_SPAN,
        {"n_clicks": F.lit(1)},
        include_same_time=False,
        with_extent=True,
    )
    product_totals = with_trailing_totals(
        purchases,
        clicks,
        replace(SHOPPER_TIMELINE, keys=("shopper_id", "product_id")),
        CLICK_SPAN,
        {"n_same_product": F.lit(1)},
        include_same_time=False,
    )
    return shopper_totals.join(
        product_totals.select("event_id", "n_same_product"), "event_id", "left"
    ).select(
        "event_id",
        "shopper_id",
        "event_ts",
        "n_clicks",
        F.coalesce("n_same_product", F.lit(0)).alias("n_same_product"),
        F.col("first_ts").alias("first_click_ts"),
        F.col("last_ts").alias("last_click_ts"),
    )


def active_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active shoppers and first-time visitors for every day."""
    events = read_table(spark, data_dir, "activity")
    window_days = {"n_day": 1, "n_week": 7, "n_month": 30}
    return (
        engagement.count_active_keys(events, "shopper_id", "event_ts", window_days)
        .withColumnRenamed("day", "event_date")
        .withColumn("stickiness", F.col("n_day") / F.col("n_month"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for shopper cohorts defined by month of first purchase."""
    purchases = read_table(spark, data_dir, "purchases")
    return engagement.monthly_retention(purchases, "shopper_id", "placed_ts")


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for time to second purchase, by first purchase channel.

    Shoppers without a second purchase are right-censored at the last purchase date in the data.
    """
    purchases = read_table(spark, data_dir, "purchases")
    valid_purchases = purchases.filter(F.isnotnull("shopper_id") & not_cancelled())
    first_two = top_k(
        valid_purchases, ["shopper_id"], [F.asc("placed_ts"), F.asc("purchase_id")], 2
    )
    shoppers = first_two.groupBy("shopper_id").agg(
        F.min_by("channel", "rank_no").alias("first_channel"),
        F.to_date(F.min("placed_ts")).alias("first_on"),
        F.to_date(F.max(F.when(F.col("rank_no") == 2, F.col("placed_ts")))).alias(
            "second_on"
        ),
    )
    censoring_date = purchases.agg(F.to_date(F.max("placed_ts"))).scalar()
    durations = shoppers.select(
        "first_channel",
        F.datediff(F.coalesce("second_on", censoring_date), "first_on").alias(
            "days_since"
        ),
        F.isnotnull("second_on").alias("came_back"),
    )
    curves = engagement.survival_curves(
        durations, ["first_channel"], "days_since", "came_back"
    )
    return curves.withColumnsRenamed(
        {"n_events": "n_came_back", "survival": "waiting_share"}
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue change into new, reactivation, expansion, contraction and churn."""
    purchases = read_table(spark, data_dir, "purchases").filter(not_cancelled())
    bridge = engagement.monthly_bridge(
        purchases, "shopper_id", "placed_ts", "total_cents"
    )
    return bridge.toDF(
        "month_start", *[f"{component}_cents" for component in bridge.columns[1:]]
    )


def shopper_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the shopper accounts and their change feed.

    An account's initial version has a null `edit_id` and `valid_from`, so any older fact joins to
    it. The current version has a null `valid_to`. A delete closes a version without opening a new
    one, and versions superseded at the same timestamp are omitted.
    """
    attributes = ["city_id", "tier", "balance_cents"]
    edits = read_deduplicated(
        spark,
        data_dir,
        "shopper_edits",
        "shopper_id",
        "edited_ts",
        "is_delete",
        *attributes,
    )
    versions = with_next_time(
        edits, Timeline(("shopper_id",), "edited_ts", "edit_id"), "valid_to"
    )
    is_effective = ~F.col("is_delete") & ~F.col("valid_to").eqNullSafe(
        F.col("edited_ts")
    )
    edited_versions = versions.filter(is_effective).select(
        "shopper_id",
        "edit_id",
        F.col("edited_ts").alias("valid_from"),
        "valid_to",
        *attributes,
    )
    first_edits = edits.groupBy("shopper_id").agg(F.min("edited_ts").alias("valid_to"))
    accounts = read_table(spark, data_dir, "shoppers").select("shopper_id", *attributes)
    initial_versions = accounts.join(first_edits, "shopper_id", "left")
    return edited_versions.unionByName(initial_versions, allowMissingColumns=True)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every shopper from 1 to 5 (best) on recency, frequency and monetary value."""
    shoppers = (
        read_table(spark, data_dir, "purchases")
        .filter(F.isnotnull("shopper_id") & not_cancelled())
        .groupBy("shopper_id")
        .agg(
            F.to_date(F.max("placed_ts")).alias("last_purchase_on"),
            F.count("*").alias("n_purchases"),
            sum_or_zero("total_cents").alias("spend_cents"),
        )
    )
    measures = {
        "r_score": F.unix_date("last_purchase_on"),
        "f_score": F.col("n_purchases"),
        "m_score": F.col("spend_cents"),
    }
    return with_ntile_scores(shoppers, "shopper_id", measures, n_tiles=5)


def market_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which brands are bought together, with support, confidence and lift for every pair."""
    pairs = baskets.pair_associations(
        _read_lines_with_brands(spark, data_dir), "purchase_id", "brand"
    )
    return pairs.withColumnsRenamed({"a": "brand_a", "b": "brand_b"})


def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent brand itemsets with at least 0.5% support and at least five purchases."""
    itemsets = baskets.find_frequent_itemsets(
        _read_lines_with_brands(spark, data_dir),
        "purchase_id",
        "brand",
        Fraction(5, 1000),
        min_baskets=5,
    )
    return itemsets.withColumnRenamed("items", "brands")
