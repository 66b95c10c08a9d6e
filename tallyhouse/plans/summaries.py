"""Sales summaries: totals, subtotals, crosstabs, rankings and bins."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.readings import METRICS, read_measurements
from tallyhouse.functions.numeric import finite_or_null, sum_or_zero
from tallyhouse.functions.text import clean_label
from tallyhouse.functions.timestamps import month_start
from tallyhouse.operators import distribution, ranking, reshape
from tallyhouse.sources.catalog import read_deduplicated, read_table

OUTCOMES = ("completed", "returned", "cancelled", "open")
ABC_LIMITS = {"A": Fraction(80, 100), "B": Fraction(95, 100)}


def _read_nation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    nations = read_table(spark, data_dir, "nation")
    regions = read_table(spark, data_dir, "region")
    return nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey")).select(
        F.col("n_nationkey").alias("c_nationkey"), "r_name"
    )


def star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum discounted revenue by customer region and part brand.

    Orders are joined to regions first so that `lineitem`, by far the largest table, goes through
    only two joins. Lines with a null or non-finite amount are counted but add no revenue.
    """
    customers = read_table(spark, data_dir, "customer").join(
        _read_nation_regions(spark, data_dir), "c_nationkey"
    )
    orders = read_table(spark, data_dir, "orders").join(
        customers, F.col("o_custkey") == F.col("c_custkey")
    )
    revenue = finite_or_null("l_extendedprice") * (1 - finite_or_null("l_discount"))
    return (
        read_table(spark, data_dir, "lineitem")
        .select("l_orderkey", "l_partkey", revenue.alias("revenue"))
        .join(
            read_table(spark, data_dir, "part"),
            F.col("l_partkey") == F.col("p_partkey"),
        )
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("r_name", "p_brand")
        .agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue"))
    )


def subtotals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and sum balances by region and segment, with subtotals and a grand total.

    `total_level` is 0 for a region and segment, 1 for a region subtotal and 2 for the grand total.
    """
    customers = read_table(spark, data_dir, "customer").join(
        _read_nation_regions(spark, data_dir), "c_nationkey", "left"
    )
    totals = reshape.aggregate_with_subtotals(
        customers,
        ["r_name", "c_mktsegment"],
        n_customers=F.count("*"),
        total_balance=F.sum(finite_or_null("c_acctbal")),
    )
    return totals.select(F.bit_count("margin_code").alias("total_level"), "*").drop(
        "margin_code"
    )


def subtotals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases over a cube of area, channel and payment method.

    `margin_code` is a bitmask of the rolled-up dimensions: 4 for area, 2 for channel and 1 for
    payment.
    """
    purchases = read_table(spark, data_dir, "purchases")
    return reshape.aggregate_with_subtotals(
        purchases.join(read_table(spark, data_dir, "cities"), "city_id", "left"),
        ["area", "channel", "payment"],
        all_margins=True,
        n_purchases=F.count("*"),
        n_shoppers=F.count_distinct("shopper_id"),
        revenue_cents=sum_or_zero("total_cents"),
    )


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot purchase counts to one row per channel and one column per outcome."""
    purchases = read_table(spark, data_dir, "purchases")
    return reshape.cross_tabulate(purchases, ["channel"], "outcome", OUTCOMES)


def melt_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the six station metrics in long format, with one row per station and metric."""
    readings = read_measurements(spark, data_dir, "station_id", *METRICS)
    return reshape.summarize_metrics(readings, ["station_id"], METRICS)


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` products by revenue for each category and month.

    Revenue is pre-aggregated by product before joining `products` to avoid skew from hot keys.
    """
    columns = ["purchase_id", "product_id", "amount_cents"]
    revenue = (
        read_deduplicated(spark, data_dir, "purchase_lines", *columns)
        .filter(F.isnotnull("amount_cents"))
        .join(read_table(spark, data_dir, "purchases"), "purchase_id")
        .groupBy(month_start("placed_ts").alias("month_start"), "product_id")
        .agg(F.sum("amount_cents").alias("revenue_cents"))
        .join(read_table(spark, data_dir, "products"), "product_id")
    )
    keys = ["month_start", "category"]
    top_products = ranking.top_k(
        revenue, keys, [F.desc("revenue_cents"), F.asc("product_id")], k
    )
    return top_products.select(*keys, "rank_no", "product_id", "revenue_cents")


def equal_width_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of line amounts between their minimum and maximum."""
    lines = read_deduplicated(spark, data_dir, "purchase_lines", "amount_cents")
    return distribution.equal_width_bins(
        lines, "amount_cents", n_bins
    ).withColumnRenamed("n_rows", "n_lines")


def quantile_bins(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Split purchases into equal-frequency bins by total, and summarise each bin."""
    purchases = read_table(spark, data_dir, "purchases")
    return distribution.equal_count_bins(
        purchases, "total_cents", n_bins
    ).withColumnsRenamed(
        {
            "n_rows": "n_purchases",
            "min": "min_cents",
            "max": "max_cents",
            "sum": "sum_cents",
        }
    )


def pareto_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share: A up to 80%, B up to 95%, C for the rest."""
    revenue = (
        read_deduplicated(
            spark, data_dir, "purchase_lines", "product_id", "amount_cents"
        )
        .filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum("amount_cents").alias("revenue_cents"))
        .filter(F.col("revenue_cents") > 0)
    )
    classes = ranking.classify_by_cumulative_share(
        revenue, "product_id", "revenue_cents", ABC_LIMITS, "C"
    )
    return classes.withColumnRenamed("share_class", "abc_class")


def tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise list price and carton volume per product tag; untagged products get a null tag."""
    tags = F.array_distinct(F.array_compact(F.transform("tags", clean_label)))
    length, width, height = (
        F.col(f"carton.{dim}_mm") for dim in ("length", "width", "height")
    )
    litres = F.when(
        (length > 0) & (width > 0) & (height > 0),
        length.cast("double") * width * height / 1e6,
    )
    return (
        read_table(spark, data_dir, "products")
        .select(
            F.explode_outer(tags).alias("tag"), "list_cents", litres.alias("litres")
        )
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_products"),
            F.avg("list_cents").alias("mean_list_cents"),
            F.count("litres").alias("n_measured"),
            F.avg("litres").alias("mean_litres"),
        )
    )
