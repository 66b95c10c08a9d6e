"""Approximate statistics based on sketches, sampling and bootstrapping."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.shop import is_rated
from tallyhouse.operators import sampling, sketches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.catalog import read_deduplicated, read_table

DWELL_PERCENTS = (25, 50, 75, 95, 99)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time quartiles and tail percentiles per event kind, within 0.1% rank error."""
    events = read_deduplicated(spark, data_dir, "activity", "event_kind", "dwell_ms")
    estimates = sketches.estimate_percentiles(
        events, ["event_kind"], "dwell_ms", DWELL_PERCENTS, rank_error=0.001
    )
    return estimates.select(
        "event_kind", "pct", "n_values", F.col("estimate").alias("dwell_estimate")
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of raw events with a non-null product ID."""
    events = read_table(spark, data_dir, "activity")
    heavy_hitters = sketches.find_heavy_hitters(events, "product_id", Fraction(5, 1000))
    return heavy_hitters.withColumnRenamed("n_rows", "rows_estimate")


def stratified_sample(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of purchases, stratified by channel and outcome."""
    strata = ["channel", "outcome"]
    purchases = read_table(spark, data_dir, "purchases")
    return sampling.sample_strata(
        purchases.select("purchase_id", *strata, "total_cents"),
        strata,
        "purchase_id",
        share,
        seed,
    )


def bootstrap_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean rating of each product category."""
    categories = read_table(spark, data_dir, "products").select(
        "product_id", "category"
    )
    reviews = read_deduplicated(
        spark, data_dir, "reviews", "product_id", "stars"
    ).filter(is_rated())
    ratings = lookup_join(reviews, categories, "product_id")
    return sampling.bootstrap_mean(ratings, ["category"], "stars").withColumnsRenamed(
        {"n_rows": "n_reviews", "mean": "mean_stars"}
    )
