"""A merge-on-read table for relatively small upsert batches spread across the key space."""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    join_group_values,
    broadcast_if_fits,
    fits_broadcast,
    size_of,
)
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.scratch import checkpointed_with_totals

BYTES_PER_BUCKET = 2**29
# Small files slow down reads, so compact after roughly this many appends per bucket.
MAX_APPENDS = 64


class KeyedTable:
    """Stores the latest row per key according to `order`, regardless of batch arrival order.

    Batches are appended and deduplicated on read. Once the appended data outgrows the compacted
    data or `MAX_APPENDS` is exceeded, the table is compacted into hash buckets whose count scales
    with its size. Deferring compaction limits write amplification. Merges are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self.keys, self.order = keys, order
        stored_schema = f"{schema}, is_appended boolean, bucket int"
        self.stored = StoredTable(spark, path, stored_schema, "bucket")

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the batches, plus the bucket count and data sizes."""
        return {
            "n_buckets": 1,
            "settled_bytes": 0,
            "appended_bytes": 0,
        } | self.stored.notes()

    def read(self) -> DataFrame:
        """Return the latest row per key.

        If the appended keys are small enough to broadcast, only rows with those keys are shuffled.
        """
        stored_df = self.stored.read()
        appended_bytes = self.notes()["appended_bytes"]
        df = stored_df.drop("is_appended", "bucket")
        if appended_bytes == 0:
            return df
        if not fits_broadcast(appended_bytes):
            return self._latest(df)
        appended_keys = F.broadcast(stored_df.filter("is_appended").select(*self.keys))
        matched, unmatched = (
            join_group_values(df, appended_keys, self.keys, how)
            for how in ("semi", "anti")
        )
        return unmatched.union(self._latest(matched))

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in `keys_df`, reading only their buckets."""
        keys, (buckets, size) = checkpointed_with_totals(
            keys_df.select(*self.keys),
            F.collect_set(self._bucket(self.notes()["n_buckets"]).cast("string")),
            size_of("*"),
        )
        df = self.stored.read(set(buckets)).drop("is_appended", "bucket")
        return self._latest(
            join_group_values(df, broadcast_if_fits(keys, size), self.keys, "semi")
        )

    def merge(self, batch: DataFrame, **notes: Any) -> None:
        """Upsert a batch matching the table's schema, and save `notes` in the same commit."""
        metadata = self.notes()
        df, (size,) = checkpointed_with_totals(
            self._latest(batch), F.zeroifnull(size_of("*"))
        )
        n_buckets = metadata["n_buckets"]
        appended_bytes = metadata["appended_bytes"] + size
        within_append_limit = len(self.stored.folders()) <= MAX_APPENDS * n_buckets
        if appended_bytes <= metadata["settled_bytes"] and within_append_limit:
            bucketed = self._placed(df, n_buckets, is_appended=True)
            self.stored.append(bucketed, appended_bytes=appended_bytes, **notes)
            return
        if self.stored.folders():
            combined = self.stored.read().select(*df.columns).union(df)
            df, (size,) = checkpointed_with_totals(self._latest(combined), size_of("*"))
        n_buckets = math.ceil(size / BYTES_PER_BUCKET)
        layout = {"n_buckets": n_buckets, "settled_bytes": size, "appended_bytes": 0}
        self.stored.replace(
            self._placed(df, n_buckets, is_appended=False), **layout, **notes
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys, self.order)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), n_buckets).cast("int")

    def _placed(self, df: DataFrame, n_buckets: int, is_appended: bool) -> DataFrame:
        flagged = df.withColumn("is_appended", F.lit(is_appended))
        return flagged.withColumn("bucket", self._bucket(n_buckets))
