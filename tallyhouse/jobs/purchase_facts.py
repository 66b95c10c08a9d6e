"""Build the purchase line fact table, enriched with purchase, shopper, product and city data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.timestamps import month_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import cached, resolve_output_dir

INPUT_TABLES = ("purchase_lines", "purchases", "shoppers", "products", "cities")
LINE_COLUMNS = ("line_id", "purchase_id", "product_id", "quantity", "amount_cents")
PURCHASE_COLUMNS = ("purchase_id", "shopper_id", "city_id", "placed_ts")


class ReconciliationError(RuntimeError):
    """Raised when a job's outputs do not contain each input row exactly once."""


def build_line_facts(
    purchase_lines: DataFrame,
    purchases: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Build one fact row per distinct line, with a `verdict` and nulls for unmatched lookups.

    The verdict is the first of 'no_purchase', 'no_product' and 'no_amount' that applies, or 'ok'.
    Shoppers and cities are joined to purchases first because there are fewer purchases than lines.
    """
    tiers = shoppers.select("shopper_id", "tier")
    categories = products.select(
        "product_id", "category", F.lit(True).alias("has_product")
    )
    purchase_facts = (
        lookup_join(purchases.select(*PURCHASE_COLUMNS), tiers, "shopper_id", "left")
        .join(cities.select("city_id", "province"), "city_id", "left")
        .withColumns({"placed_on": F.to_date("placed_ts"), "has_purchase": F.lit(True)})
    )
    error_conditions = {
        "no_purchase": F.isnull("has_purchase"),
        "no_product": F.isnull("has_product"),
        "no_amount": F.isnull("quantity") | F.isnull("amount_cents"),
    }
    return (
        lookup_join(
            purchase_lines.select(*LINE_COLUMNS).distinct(),
            categories,
            "product_id",
            "left",
        )
        .join(purchase_facts, "purchase_id", "left")
        .withColumn("verdict", first_matching_label(error_conditions, "ok"))
        .select(
            *LINE_COLUMNS,
            "placed_on",
            "shopper_id",
            "tier",
            "province",
            "category",
            "verdict",
        )
    )


def reconcile(source: DataFrame, target: DataFrame, id_col: str) -> None:
    """Raise `ReconciliationError` unless `target` has each `source` id once and no other ids."""
    ids = source.select(id_col, F.lit(False).alias("is_stored")).union(
        target.select(id_col, F.lit(True))
    )
    is_valid = (F.count_if("is_stored") == 1) & ~F.bool_and("is_stored")
    n_invalid = (
        ids.groupBy(id_col)
        .agg(is_valid.alias("is_right"))
        .filter("NOT is_right")
        .count()
    )
    if n_invalid:
        raise ReconciliationError(
            f"{n_invalid} values of {id_col} were lost, repeated or invented"
        )


def build_purchase_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the purchase line fact table, partitioned by month, and quarantine invalid lines."""
    inputs = {table: read_validated(spark, data_dir, table) for table in INPUT_TABLES}
    job_dir = resolve_output_dir(spark, out_dir, "build_purchase_facts")
    is_ok = F.col("verdict") == "ok"
    with cached(build_line_facts(**inputs)) as facts:
        valid_facts = facts.filter(is_ok).withColumn(
            "placed_month", month_start("placed_on")
        )
        table = save_table(valid_facts, f"{job_dir}/purchase_facts", "placed_month")
        quarantine = save_table(facts.filter(~is_ok), f"{job_dir}/quarantine")
    stored = table.drop("placed_month").unionByName(quarantine)
    reconcile(inputs["purchase_lines"], stored, "line_id")
    return stored
