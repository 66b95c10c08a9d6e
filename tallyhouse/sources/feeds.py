"""Replay a stored feed in arrival order, as in a backfill."""

import math
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import count_at_most
from tallyhouse.functions.timestamps import MICROSECOND, epoch_micros, period_start
from tallyhouse.operators.joins import join_group_values, broadcast_if_small
from tallyhouse.sources.folders import Folder

MIN_DELIVERIES = 3
# Limits the work lost when a batch fails, and the streaming state that one batch adds.
MAX_DELIVERY_ROWS = 500_000_000

_DELIVERY_NAME = "delivery-{:010d}"


class Inbox(Folder):
    """A landing directory for a feed's batches (deliveries), numbered consecutively from 1.

    It also serves as the delivery log. Rows added to the feed later are therefore detected by ID,
    regardless of arrival time, and a consumer's offset is a single batch ID.
    """

    def n_deliveries(self) -> int:
        """Return the ID of the last delivered batch, or 0 if there is none."""
        return sum(bool(re.fullmatch(r"delivery-\d+", name)) for name in self.names())

    def delivery(self, batch_id: int) -> str:
        """Return the path of a batch's Parquet directory."""
        return f"{self.path}/{_DELIVERY_NAME.format(batch_id)}"

    def deliver(self, *staged_paths: str) -> None:
        """Move fully written staging directories into the inbox as the next batches."""
        for batch_id, path in enumerate(staged_paths, self.n_deliveries() + 1):
            self.move_in(path, _DELIVERY_NAME.format(batch_id))

    def undelivered(
        self, feed: DataFrame, id_column: str, arrival_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return all undelivered rows, and the subset that arrived before the last delivered row.

        Only IDs are compared, and only for rows that arrived no later than the last delivered one.
        """
        if not self.n_deliveries():
            return feed, feed.limit(0)
        delivered = feed.sparkSession.read.schema(feed.schema).parquet(
            f"{self.path}/delivery-*"
        )
        (max_micros,) = delivered.agg(epoch_micros(F.max(arrival_column))).first()
        arrival_ts = F.col(arrival_column)
        high_watermark = period_start(F.lit(max_micros), MICROSECOND)
        older_rows = feed.filter(arrival_ts <= high_watermark)
        feed_ids, delivered_ids = (
            df.select(id_column).distinct() for df in (older_rows, delivered)
        )
        missing_ids = broadcast_if_small(
            feed_ids.join(delivered_ids, id_column, "left_anti")
        )
        missing = join_group_values(older_rows, missing_ids, [id_column], "left_semi")
        return feed.filter(arrival_ts > high_watermark).union(missing), missing.filter(
            arrival_ts < high_watermark
        )


def open_inbox(spark: SparkSession, job_dir: str) -> Inbox:
    """Open the inbox under `job_dir`, creating it if needed."""
    inbox = Inbox(spark, f"{job_dir}/inbox")
    inbox.create()
    return inbox


def stage_deliveries(
    df: DataFrame,
    arrival_column: str,
    staging_dir: str,
    max_rows: int = MAX_DELIVERY_ROWS,
    drop_copies: bool = False,
) -> list[str]:
    """Stage `df` in batches of roughly equal size and return their paths in arrival order.

    Targets `MIN_DELIVERIES` batches, or enough to keep each near `max_rows`. Rows with the same
    arrival time stay in the same batch. Set `drop_copies` to drop duplicate rows.
    """
    n_rows = df.count()
    if n_rows == 0:
        return []
    n_batches = max(MIN_DELIVERIES, math.ceil(n_rows / max_rows))
    quantiles = [index / n_batches for index in range(1, n_batches)]
    arrival_micros = epoch_micros(arrival_column)
    (boundaries,) = df.agg(
        F.percentile_approx(arrival_micros, quantiles, 100 * n_batches)
    ).first()
    batch_index = count_at_most(F.lit(boundaries), len(boundaries), arrival_micros - 1)

    folder = Folder(df.sparkSession, f"{staging_dir}/{uuid.uuid4().hex}")
    batched = (df.distinct() if drop_copies else df).withColumn("part", batch_index)
    batched.hint("rebalance", "part").write.partitionBy("part").parquet(folder.path)
    names = sorted(folder.names(), key=lambda name: int(name.removeprefix("part=")))
    return [f"{folder.path}/{name}" for name in names]


def iter_new_batches(
    last_batch_id: int, feed: DataFrame, arrival_column: str, job_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    """Deliver new rows from `feed`, then yield the ID and rows of each batch after `last_batch_id`.

    The feed's first column is its primary key. `job_dir` is the job's working directory.
    """
    spark = feed.sparkSession
    inbox = open_inbox(spark, job_dir)
    new_rows, _ = inbox.undelivered(feed, feed.columns[0], arrival_column)
    inbox.deliver(*stage_deliveries(new_rows, arrival_column, f"{job_dir}/staging"))
    for batch_id in range(last_batch_id + 1, inbox.n_deliveries() + 1):
        yield batch_id, spark.read.schema(feed.schema).parquet(inbox.delivery(batch_id))
