"""Input table catalog: one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Expected table schemas. The first column is the primary key: rows that share it are duplicates.
SCHEMAS = {
    "activity": """
        event_id bigint, shopper_id bigint, event_ts timestamp_ntz, logged_ts timestamp_ntz,
        event_kind string, product_id bigint, dwell_ms int, props string""",
    "purchases": """
        purchase_id bigint, shopper_id bigint, city_id bigint, placed_ts timestamp_ntz,
        channel string, payment string, outcome string, total_cents bigint, distance_km int,
        delivered_ts timestamp_ntz""",
    "purchase_lines": """
        line_id bigint, purchase_id bigint, line_no int, product_id bigint, quantity int,
        unit_cents bigint, discount_pct int, amount_cents bigint, shipped_on date""",
    "shoppers": """
        shopper_id bigint, email string, phone string, city_id bigint, birth_year int,
        income bigint, tier string, test_arm string, balance_cents bigint,
        signup_ts timestamp_ntz""",
    "shopper_edits": """
        edit_id bigint, shopper_id bigint, edited_ts timestamp_ntz, arrived_ts timestamp_ntz,
        is_delete boolean, city_id bigint, tier string, balance_cents bigint""",
    "products": """
        product_id bigint, sku string, title string, brand string, category string,
        list_cents bigint, tags array<string>,
        carton struct<length_mm: int, width_mm: int, height_mm: int>""",
    "reviews": """
        review_id bigint, shopper_id bigint, product_id bigint, posted_ts timestamp_ntz,
        stars int, review_text string""",
    "offer_lines": "offer_line_id bigint, file_name string, line_no int, raw_line string",
    "readings": """
        reading_id bigint, station_id bigint, city_id bigint, measured_ts timestamp_ntz,
        received_ts timestamp_ntz, temp_c double, humidity double, wind double, pm25 double,
        pm10 double, no2 double""",
    "cities": "city_id bigint, city_name string, province string, area string",
}


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table, including duplicates."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_deduplicated(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read a table's primary key and the given columns, dropping duplicates.

    Only these columns are shuffled, and partial aggregation drops duplicates before the shuffle.
    """
    id_column = SCHEMAS[table].split()[0]
    return read_table(spark, data_dir, table).select(id_column, *columns).distinct()


def read_validated(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and validate a table's declared columns, for jobs that must not persist bad input."""
    return validate_schema(read_table(spark, data_dir, table), SCHEMAS[table], table)


def validate_schema(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Select the columns in `schema`, or raise `SchemaMismatch` listing every mismatch."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual = dict(df.dtypes)
    mismatches = [
        f"column {name} should be {data_type} but is {actual.get(name, 'missing')}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"table {table}: " + "; ".join(mismatches))
    return df.select(*expected)
