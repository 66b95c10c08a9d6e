"""Parse competitor offers from raw CSV lines into a typed table and a price comparison report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.parsing import parse_csv_fields, parse_iso_date, price_cents
from tallyhouse.functions.text import trim_to_null
from tallyhouse.functions.timestamps import month_start
from tallyhouse.operators.distribution import exact_quantiles
from tallyhouse.operators.joins import join_group_values
from tallyhouse.operators.ranking import keep_latest, top_k
from tallyhouse.sinks.merges import route_new_records
from tallyhouse.sinks.reports import export_csv
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import cached, checkpointed, resolve_output_dir

OFFER_FIELDS = ("seller", "sku", "seen_on", "price", "remark")
OFFER_COLUMNS = ("seller", "sku", "seen_on", "price_cents", "remark")
LINE_KEY = ("file_name", "line_no")

OFFERS_SCHEMA = """
    file_name string, line_no int, verdict string, seller string, sku string, seen_on date,
    price_cents bigint, remark string, seen_month date"""
QUARANTINE_SCHEMA = "file_name string, line_no int, raw_line string, verdict string"


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(F.col("line_no") > 1)


def parse_offers(lines: DataFrame) -> DataFrame:
    """Parse and validate each `raw_line`, adding a `verdict` and, if it is 'ok', the typed fields.

    Failure verdicts, in order of precedence: 'bad_shape' (not a well-formed five-field record),
    'missing_key' (no seller or SKU), 'bad_date' and 'bad_price'.
    """
    # Wrap the parser in a generator (explode) so it runs once per line. With a plain column, Spark
    # would repeat the parsing inside every filter on the verdict.
    parsed_fields = F.explode(F.array(parse_csv_fields("raw_line", len(OFFER_FIELDS))))
    trimmed_fields = {
        name: trim_to_null(F.get("fields", i)) for i, name in enumerate(OFFER_FIELDS)
    }
    error_conditions = {
        "bad_shape": F.isnull("fields"),
        "missing_key": F.isnull("seller") | F.isnull("sku"),
        "bad_date": F.isnull("seen_on"),
        "bad_price": F.isnull("price_cents"),
    }
    is_ok = F.col("verdict") == "ok"
    return (
        lines.withColumn("fields", parsed_fields)
        .withColumns(trimmed_fields)
        .withColumns(
            {"seen_on": parse_iso_date("seen_on"), "price_cents": price_cents("price")}
        )
        .withColumn("verdict", first_matching_label(error_conditions, "ok"))
        .select(
            *lines.columns,
            "verdict",
            *[F.when(is_ok, F.col(name)).alias(name) for name in OFFER_COLUMNS],
        )
    )


class OfferStore:
    """Stores valid offers partitioned by month, and quarantined lines partitioned by verdict."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.offers = StoredTable(
            spark, f"{base_dir}/offers", OFFERS_SCHEMA, "seen_month"
        )
        self.quarantine = StoredTable(
            spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA, "verdict"
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest the lines (`file_name`, `line_no`, `raw_line`) that have not been loaded yet.

        Use `sources.text_files.read_lines` to read a CSV directory in this format. A line keeps the
        verdict from its first load, so a corrected file must be delivered under a new name.
        """
        parsed = parse_offers(drop_header_lines(lines)).withColumn(
            "seen_month", month_start("seen_on")
        )
        is_ok = F.col("verdict") == "ok"
        with cached(parsed):
            route_new_records(
                parsed,
                LINE_KEY,
                {self.offers: is_ok, self.quarantine: ~is_ok},
                moves=True,
            )

    def read(self) -> DataFrame:
        """Return all loaded lines and their verdicts from the offers and quarantine tables."""
        combined = self.offers.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined.select(*LINE_KEY, "verdict", *OFFER_COLUMNS)


def load_offer_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV offers into a typed table, quarantine bad lines, and return each line's verdict."""
    store = OfferStore(spark, resolve_output_dir(spark, out_dir, "load_offer_files"))
    store.load(read_validated(spark, data_dir, "offer_lines"))
    return store.read()


def compare_prices(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each seller's latest price for a SKU with its list price, aggregated by category.

    A relisted SKU maps to the lowest `product_id` that has a positive list price.
    """
    latest = keep_latest(
        offers.select("seller", "sku", "seen_on", "offer_line_id", "price_cents"),
        ["seller", "sku"],
        ["seen_on", "offer_line_id"],
    )
    priced_products = products.filter(F.col("list_cents") > 0)
    sku_lookup = top_k(priced_products, ["sku"], [F.asc("product_id")], 1)
    price = F.col("price_cents")
    list_price = F.col("list_cents")
    matched = checkpointed(
        join_group_values(latest, sku_lookup, ["sku"]).select(
            "category",
            "product_id",
            (price < list_price).alias("is_cheaper"),
            (price / list_price).alias("ratio"),
        )
    )
    counts = matched.groupBy("category").agg(
        F.count("*").alias("n_offers"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_if("is_cheaper").alias("n_cheaper"),
    )
    medians = exact_quantiles(matched, ["category"], "ratio", median_ratio=0.5)
    return join_group_values(counts, medians, ["category"])


def offer_price_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the latest competitor prices with list prices by category and export the report."""
    lines = parse_offers(
        drop_header_lines(read_validated(spark, data_dir, "offer_lines"))
    )
    offers = lines.filter(F.col("verdict") == "ok")
    report = checkpointed(
        compare_prices(offers, read_validated(spark, data_dir, "products"))
    )
    export_csv(report, resolve_output_dir(spark, out_dir, "offer_price_study"))
    return report
