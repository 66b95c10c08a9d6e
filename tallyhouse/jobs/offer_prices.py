"""Track competitor price changes by incrementally loading a directory of CSV files."""

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.offers import parse_offers
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.reports import export_csv
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.feeds import MIN_DELIVERIES
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import (
    checkpointed,
    checkpointed_with_totals,
    resolve_output_dir,
)
from tallyhouse.sources.text_files import list_files, read_files, restore_files

SELLER_SKU_KEY = ["seller", "sku"]
# Array sizes are bounded: each (seller, sku) pair has at most one entry per day.
HISTORY_SCHEMA = """
    seller string, sku string, revision bigint,
    days array<struct<seen_on: date, price_cents: bigint>>,
    changes array<struct<seen_on: date, price_cents: bigint, prev_cents: bigint>>"""
MAX_FILES_PER_EARLY_LOAD = 10_000


class PriceTracker:
    """Tracks the dates on which a seller's minimum price for a SKU first appeared or changed.

    A late-arriving file can alter any day's price, and therefore the next change too. Daily minimum
    prices are stored as well, so each batch can recompute the changes for its (seller, sku) keys.
    Files are marked as loaded last and loading is idempotent, so an interrupted batch is replayed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.histories = KeyedTable(
            spark,
            f"{base_dir}/price_histories",
            HISTORY_SCHEMA,
            SELLER_SKU_KEY,
            order=["revision"],
        )
        self.loaded = StoredTable(
            spark, f"{base_dir}/loaded_files", "file_version string"
        )

    def catch_up(self, csv_dir: str) -> None:
        """Recursively load all unprocessed files in `csv_dir`, regardless of name or age.

        Files that were appended to or replaced since their last load are reloaded.
        """
        files = list_files(self.spark, csv_dir)
        new_files = files.join(self.loaded.read(), "file_version", "left_anti")
        new_files, (n_files,) = checkpointed_with_totals(new_files, F.count("*"))
        versions = (row.file_version for row in new_files.toLocalIterator())
        for batch_size in plan_load_sizes(n_files):
            batch = list(islice(versions, batch_size))
            self.apply(read_files(self.spark, csv_dir, batch))
            self.loaded.append(
                literal_frame(self.spark, zip(batch), self.loaded.schema)
            )

    def apply(self, lines: DataFrame) -> None:
        """Parse the `raw_line` column and upsert valid offers into the price history."""
        offers = parse_offers(lines).filter(F.col("verdict") == "ok")
        updates = checkpointed(
            offers.groupBy(*SELLER_SKU_KEY, "seen_on")
            .agg(F.min("price_cents").alias("price_cents"))
            .groupBy(*SELLER_SKU_KEY)
            .agg(F.collect_list(F.struct("seen_on", "price_cents")).alias("new_days"))
        )
        joined = updates.join(self.histories.rows_of(updates), SELLER_SKU_KEY, "left")
        sorted_prices = F.sort_array(
            F.concat("new_days", F.coalesce("days", F.array()))
        )
        first_per_day = _detect_changes(sorted_prices, "seen_on")
        daily_min_prices = F.transform(
            first_per_day, lambda entry: entry.dropFields("prev_cents")
        )
        revision = (F.zeroifnull("revision") + 1).alias("revision")
        history = joined.select(
            *SELLER_SKU_KEY, revision, daily_min_prices.alias("days")
        )
        self.histories.merge(
            history.withColumn("changes", _detect_changes(F.col("days"), "price_cents"))
        )

    def read(self) -> DataFrame:
        """Return the price changes from all files loaded so far."""
        return self.histories.read().select(*SELLER_SKU_KEY, F.inline("changes"))


def plan_load_sizes(n_files: int) -> list[int]:
    """Return the batch sizes for loading a backlog of `n_files` files.

    A large batch scans most of the stored table. To keep the total scan cost proportional to the
    backlog, each batch after the initial ones takes as many files as all previous batches combined.
    """
    n_initial_files = min(n_files, MIN_DELIVERIES * MAX_FILES_PER_EARLY_LOAD)
    n_initial_batches = min(n_files, MIN_DELIVERIES)
    batch_sizes = [
        (n_initial_files + i) // n_initial_batches for i in range(n_initial_batches)
    ]
    while (n_assigned := sum(batch_sizes)) < n_files:
        batch_sizes.append(min(n_assigned, n_files - n_assigned))
    return batch_sizes


def _detect_changes(entries: Column, field: str) -> Column:
    """Keep entries whose `field` differs from the prior entry, adding its price as `prev_cents`."""

    def keep_if_changed(current: Column, previous: Column) -> Column:
        has_changed = ~current[field].eqNullSafe(previous[field])
        return F.when(
            has_changed, current.withField("prev_cents", previous["price_cents"])
        )

    return F.array_compact(
        F.zip_with(entries, F.concat(F.array(F.lit(None)), entries), keep_if_changed)
    )


def track_offer_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the seller price change table and CSV report from CSV offer files.

    Input is read from the `files` subdirectory of the job's output directory. Files archived in
    `offer_lines` are restored there first, and more files can be added at any time.
    """
    job_dir = resolve_output_dir(spark, out_dir, "track_offer_prices")
    lines = read_validated(spark, data_dir, "offer_lines")
    restore_files(lines, f"{job_dir}/files", f"{job_dir}/staging")
    tracker = PriceTracker(spark, job_dir)
    tracker.catch_up(f"{job_dir}/files")
    export_csv(tracker.read(), job_dir)
    return tracker.read()
