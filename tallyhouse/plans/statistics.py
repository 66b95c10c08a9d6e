"""Descriptive statistics, correlations and significance tests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.readings import METRICS, read_measurements
from tallyhouse.domain.shop import not_cancelled, was_returned
from tallyhouse.functions.timestamps import micros_between
from tallyhouse.operators import correlation, distribution, significance
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.scratch import checkpointed


def group_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of dwell time per event kind."""
    events = read_deduplicated(spark, data_dir, "activity", "event_kind", "dwell_ms")
    return distribution.describe(events, ["event_kind"], "dwell_ms").withColumnsRenamed(
        {name: f"{name}_ms" for name in ("mean", "sd", "min", "median", "max")}
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of station metrics using pairwise-complete readings."""
    return correlation.correlation_matrix(
        read_measurements(spark, data_dir, *METRICS), METRICS
    )


def spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between delivery distance and duration."""
    deliveries = (
        read_table(spark, data_dir, "purchases")
        .filter(F.col("delivered_ts") >= F.col("placed_ts"))
        .withColumn("duration", micros_between("placed_ts", "delivered_ts"))
    )
    return correlation.rank_correlation(deliveries, "distance_km", "duration")


def group_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of quantity on discount for each product category."""
    categories = read_table(spark, data_dir, "products").select(
        "product_id", "category"
    )
    columns = ["product_id", "quantity", "discount_pct"]
    is_valid_sale = (F.col("quantity") > 0) & F.col("discount_pct").between(0, 100)
    sales = read_deduplicated(spark, data_dir, "purchase_lines", *columns).filter(
        is_valid_sale
    )
    lines = lookup_join(sales, categories, "product_id")
    fits = correlation.fit_grouped_regression(
        lines, ["category"], "discount_pct", "quantity"
    )
    return fits.withColumnRenamed("n_rows", "n_lines")


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between payment method and sales channel."""
    purchases = read_table(spark, data_dir, "purchases")
    result = significance.independence_test(purchases, "channel", "payment")
    return result.withColumnRenamed("n_rows", "n_purchases")


def welch_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean purchase totals for each pair of channels with Welch's t-test."""
    purchases = read_table(spark, data_dir, "purchases")
    return significance.welch_tests(
        purchases, "channel", "total_cents"
    ).withColumnsRenamed({"group_a": "channel_a", "group_b": "channel_b"})


def one_way_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean income differs between shopper tiers."""
    shoppers = read_table(spark, data_dir, "shoppers")
    result = significance.analysis_of_variance(shoppers, "tier", "income")
    return result.withColumnRenamed("n_rows", "n_shoppers")


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare income across tiers with the Kruskal-Wallis test, which is robust to outliers."""
    shoppers = read_table(spark, data_dir, "shoppers")
    result = significance.kruskal_wallis_test(shoppers, "tier", "income")
    return result.withColumnRenamed("n_rows", "n_shoppers")


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test per channel for higher mean purchase totals among arm B shoppers.

    Arms are assigned by shopper, so each shopper contributes one observation per channel.
    """
    subjects = read_table(spark, data_dir, "shoppers").filter(
        F.col("test_arm").isin("A", "B")
    )
    means = (
        read_table(spark, data_dir, "purchases")
        .groupBy("shopper_id", "channel")
        .agg(F.avg("total_cents").alias("mean_cents"))
        .join(subjects.select("shopper_id", "test_arm"), "shopper_id")
    )
    in_b = F.col("test_arm") == "B"
    result = significance.rank_sum_test(
        checkpointed(means), ["channel"], "mean_cents", in_first=in_b
    )
    return result.withColumnsRenamed({"n_first": "n_b", "n_second": "n_a"})


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of shopper spend per channel."""
    spending = (
        read_table(spark, data_dir, "purchases")
        .filter(
            F.isnotnull("shopper_id") & not_cancelled() & (F.col("total_cents") > 0)
        )
        .groupBy("channel", "shopper_id")
        .agg(F.sum("total_cents").alias("cents"))
    )
    result = distribution.compute_concentration(
        checkpointed(spending), ["channel"], "cents", top=0.1
    )
    return result.withColumnsRenamed(
        {"n_rows": "n_shoppers", "top_share": "top_tenth_share"}
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each purchase feature and return status."""
    features = {
        "channel": F.col("channel"),
        "payment": F.col("payment"),
        "city": F.col("city_id"),
        "weekday": F.weekday("placed_ts"),
        "digits_of_total": F.length(F.abs("total_cents")),
    }
    purchases = read_table(spark, data_dir, "purchases")
    return correlation.compute_mutual_information(purchases, was_returned(), features)


def distribution_shift(
    spark: SparkSession, data_dir: str, split_on: date = date(2024, 1, 1)
) -> DataFrame:
    """Compute each channel's KS distance between purchase totals before and after `split_on`."""
    purchases = read_table(spark, data_dir, "purchases")
    distances = significance.compute_ks_distance(
        purchases, ["channel"], "total_cents", in_first=F.col("placed_ts") < split_on
    )
    return distances.withColumnsRenamed(
        {"n_first": "n_before", "n_second": "n_after", "at_value": "at_cents"}
    )


def ab_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether arm B of the checkout experiment has a higher conversion rate than arm A."""
    buyers = (
        read_table(spark, data_dir, "activity")
        .filter(F.col("event_kind") == "purchase")
        .select("shopper_id")
        .distinct()
        .withColumn("converted", F.lit(True))
    )
    subjects = read_table(spark, data_dir, "shoppers").filter(
        F.col("test_arm").isin("A", "B")
    )
    return significance.two_proportion_test(
        subjects.join(buyers, "shopper_id", "left"),
        F.col("test_arm") == "B",
        F.col("converted"),
    )
