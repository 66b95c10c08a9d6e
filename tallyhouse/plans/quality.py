"""Data quality: profiling, duplicates, referential integrity, rules, outliers and nulls."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.domain.readings import METRICS, read_hourly_pm25, read_measurements
from tallyhouse.functions.numeric import to_wide_decimal
from tallyhouse.functions.text import clean_label, clean_phone
from tallyhouse.functions.timestamps import HOUR, period_start
from tallyhouse.operators import outliers, quality
from tallyhouse.operators.linking import link_records
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.operators.series import find_consecutive_runs
from tallyhouse.operators.spelling import find_similar_strings, cluster_by_edit_distance
from tallyhouse.sources.catalog import read_deduplicated, read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw activity table: nulls, distinct values and ranges."""
    return quality.profile_columns(read_table(spark, data_dir, "activity"))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null patterns in station metrics to distinguish sensor faults from random data loss."""
    patterns = quality.count_null_patterns(
        read_measurements(spark, data_dir, *METRICS), METRICS
    )
    return patterns.toDF("missing_metrics", "n_readings", "reading_share")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and spelling variants per normalised brand.

    Brands are matched ignoring case and surrounding spaces. Blank brands are treated as null.
    """
    products = read_table(spark, data_dir, "products")
    return quality.count_values(
        products, "brand", clean_label("brand")
    ).withColumnsRenamed({"n_rows": "n_products", "share": "product_share"})


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (purchase_id, line_no) keys, distinguishing exact duplicates from conflicts.

    Rows with the same `line_id` are identical, so the other columns need not be compared.
    """
    keys = ["purchase_id", "line_no"]
    lines = read_table(spark, data_dir, "purchase_lines").select(*keys, "line_id")
    return quality.find_duplicate_keys(lines, keys, "line_id").withColumnRenamed(
        "first_id", "first_line_id"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per shopper and product, treating null timestamps as oldest."""
    keys = ["shopper_id", "product_id"]
    events = (
        read_table(spark, data_dir, "activity")
        .filter(F.isnotnull("shopper_id") & F.isnotnull("product_id"))
        .select(*keys, "event_id", "event_ts", "event_kind", "dwell_ms")
    )
    return keep_latest(events, keys, ["event_ts", "event_id"])


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase lines and purchases with no matching row in a related table."""
    lines = read_table(spark, data_dir, "purchase_lines")
    purchases = read_table(spark, data_dir, "purchases")
    products = read_table(spark, data_dir, "products")
    shoppers = read_table(spark, data_dir, "shoppers")
    line_purchase_ids = lines.select("purchase_id").distinct()
    checks = {
        "line_without_purchase": (lines, "line_id", "purchase_id", purchases),
        "line_without_product": (lines, "line_id", "product_id", products),
        "purchase_without_shopper": (purchases, "purchase_id", "shopper_id", shoppers),
        "purchase_without_line": (
            purchases,
            "purchase_id",
            "purchase_id",
            line_purchase_ids,
        ),
    }
    orphans = [
        quality.find_orphans(*check_args).select(F.lit(name).alias("check_name"), "*")
        for name, check_args in checks.items()
    ]
    return reduce(DataFrame.union, orphans)


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate six business rules and report checked, skipped and failed row counts for each.

    A row is skipped when a value required by the rule is null.
    """
    columns = ["purchase_id", "quantity", "discount_pct", "amount_cents", "shipped_on"]
    lines = read_deduplicated(spark, data_dir, "purchase_lines", *columns)
    purchases = read_table(spark, data_dir, "purchases")
    has_all_amounts = F.count("amount_cents") == F.count("*")
    line_totals = lines.groupBy("purchase_id").agg(
        F.when(has_all_amounts, F.sum(to_wide_decimal("amount_cents"))).alias(
            "lines_cents"
        )
    )
    reports = [
        quality.check_rules(
            lines.join(purchases, "purchase_id", "left"),
            {
                "quantity_positive": F.col("quantity") > 0,
                "discount_in_range": F.col("discount_pct").between(0, 100),
                "shipped_in_order": F.col("shipped_on") >= F.to_date("placed_ts"),
            },
        ),
        quality.check_rules(
            purchases.join(line_totals, "purchase_id", "left"),
            {
                "delivered_in_order": F.col("delivered_ts") >= F.col("placed_ts"),
                "total_matches_lines": F.col("total_cents") == F.col("lines_cents"),
            },
        ),
        quality.check_rules(
            read_table(spark, data_dir, "shoppers"),
            {"balance_not_negative": F.col("balance_cents") >= 0},
        ),
    ]
    return reduce(DataFrame.union, reports)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose dwell time is outside the IQR fences for their event kind."""
    events = read_deduplicated(spark, data_dir, "activity", "event_kind", "dwell_ms")
    events_with_dwell = events.filter(F.isnotnull("dwell_ms"))
    return outliers.find_iqr_outliers(events_with_dwell, ["event_kind"], "dwell_ms")


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pm25 readings more than three standard deviations from their station's mean."""
    readings = read_measurements(spark, data_dir, "station_id", "pm25").filter(
        F.isnotnull("pm25")
    )
    return outliers.with_z_scores(readings, ["station_id"], "pm25").filter(
        F.abs("z_score") > 3
    )


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pm25 statistics per station, repeating three-sigma clipping until convergence."""
    readings = read_measurements(spark, data_dir, "station_id", "pm25")
    return outliers.sigma_clip(readings, ["station_id"], "pm25").withColumnsRenamed(
        {"n_passes": "n_rounds", "mean": "mean_pm25", "sd": "sd_pm25"}
    )


def stuck_sensors(spark: SparkSession, data_dir: str, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which a station's pm25 is constant."""
    runs = find_consecutive_runs(
        read_hourly_pm25(spark, data_dir), ["station_id", "pm25"], "hour", "pm25"
    )
    return runs.filter(F.col("n_steps") >= min_hours).select(
        "station_id",
        period_start("first_step", HOUR).alias("start_ts"),
        F.col("n_steps").alias("n_hours"),
        "pm25",
    )


def winsorized_totals(
    spark: SparkSession, data_dir: str, tail: float = 0.01
) -> DataFrame:
    """Winsorize purchase totals per channel to limit the effect of data entry errors.

    By default, totals are clipped to the 1st and 99th percentiles.
    """
    purchases = read_table(spark, data_dir, "purchases")
    totals = purchases.select("purchase_id", "channel", "total_cents")
    return outliers.winsorize(
        totals, ["channel"], "total_cents", tail
    ).withColumnRenamed("winsorized", "winsorized_cents")


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing incomes with the median for the same city and tier, and flag imputed rows."""
    shoppers = read_table(spark, data_dir, "shoppers")
    return quality.fill_with_median(shoppers, ["city_id", "tier"], "income").select(
        "shopper_id", F.col("filled").alias("income_filled"), "fill_source"
    )


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts that are transitively linked by a shared email or phone number."""
    shoppers = read_table(spark, data_dir, "shoppers")
    return link_records(
        shoppers, "shopper_id", [clean_label("email"), clean_phone("phone")]
    )


def similar_emails(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match account emails to find likely typos, and return the closest match for each."""
    shoppers = read_table(spark, data_dir, "shoppers")
    emails = shoppers.withColumn("clean_email", clean_label("email"))
    return find_similar_strings(emails, "shopper_id", "clean_email", max_edits)


def mistyped_email_groups(
    spark: SparkSession, data_dir: str, max_edits: int = 1
) -> DataFrame:
    """Cluster accounts by email edit distance and return each cluster's canonical spelling."""
    shoppers = read_table(spark, data_dir, "shoppers")
    emails = shoppers.withColumn("clean_email", clean_label("email"))
    return cluster_by_edit_distance(emails, "shopper_id", "clean_email", max_edits)
