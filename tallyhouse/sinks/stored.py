"""Versioned output tables that failed or retried runs cannot corrupt."""

import itertools
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import default_settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.literal import literal_frame

log = logging.getLogger(__name__)

# Spark's directory name for a null partition value; also used for unpartitioned tables.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSION_FILE = "{:010d}.json"
# Per-file overhead makes a write to many partitions worth parallelizing even if the data is small.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with atomic commits.

    Spark's overwrite mode deletes the old rows before writing the new ones, and cannot read from
    the path it overwrites. Here each write goes to a new directory under `data/` and is committed
    by a numbered manifest under `versions/` that lists the active directories. Nothing is deleted.

    Commit metadata (`notes`), such as a feed offset, is saved in the same manifest, so it is always
    consistent with the data. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open the existing table at `path`."""
        layout = cls(spark, path, schema="")._latest().get("layout")
        if layout is None:
            raise FileNotFoundError(f"there is no stored table at {path}")
        return cls(spark, path, **layout)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to partitions named by `partitions_of`."""
        folders = self.folders(partitions)
        if not folders:
            return literal_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).select(*self._columns())

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current snapshot's data directories, so that other tools can read them."""
        return [
            f"{self.path}/data/{folder}"
            for partition, folders in self._latest()["folders"].items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, with the latest value for each key."""
        return self._latest()["notes"]

    def partition_name(self) -> Column:
        """Return an expression for a row's partition name."""
        return F.coalesce(
            F.col(self.partition_column).cast("string"), F.lit(NULL_PARTITION)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names in `df`, one per output directory."""
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append `df` to the table."""
        self.replace(df, partitions=(), **notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        carried: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the whole table, or only the given `partitions`, with `df`.

        `carried` holds additional rows read from this table, which are rewritten without a shuffle.
        """
        latest = self._latest()
        folders = {
            partition: partition_folders
            for partition, partition_folders in latest["folders"].items()
            if partitions is not None and partition not in partitions
        }
        for partition, folder in self._write(df, carried).items():
            folders.setdefault(partition, []).append(folder)
        version = latest["number"] + 1
        manifest = {
            "number": version,
            "layout": {
                "schema": " ".join(self.schema.split()),
                "partition_column": self.partition_column,
            },
            "folders": folders,
            "notes": latest["notes"] | notes,
        }
        self._versions().publish_text(
            VERSION_FILE.format(version), json.dumps(manifest)
        )
        log.info("committed version %d of %s", version, self.path)

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Compact the small files left by repeated appends."""
        self.replace(self.read(partitions), partitions)

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes, to expire while no job runs."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        active = set(self.folders())
        paths = [f"{data_dir.path}/{change_dir}" for change_dir in data_dir.names()]
        if self.partition_column is not None:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in Folder(self.spark, parent).names()
            ]
        return [folder for folder in paths if folder not in active]

    def _write(self, df: DataFrame, carried: DataFrame | None) -> dict[str, str]:
        """Write the rows to a new directory and return each partition's path under `data/`."""
        change_dir = f"change={uuid.uuid4()}"
        partition_column = self.partition_column
        target = f"{self.path}/data/{change_dir}"
        output_df = df.select(*self._columns())
        if partition_column is not None:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", partition_column)
        if carried is not None:
            output_df = output_df.unionByName(carried)
        with default_settings(
            df.sparkSession, SMALL_WRITE_SETTINGS if partition_column else {}
        ):
            output_df.write.parquet(target, partitionBy=partition_column)
        if partition_column is None:
            return {NULL_PARTITION: change_dir}
        partition_dirs = Folder(self.spark, target).names()
        return {
            unquote(name.partition("=")[2]): f"{change_dir}/{name}"
            for name in partition_dirs
        }

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")

    def _latest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so exponential search finds it."""
        versions = self._versions()

        def is_missing(version: int) -> bool:
            return not versions.has(VERSION_FILE.format(version))

        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return {"number": 0, "folders": {}, "notes": {}}
        return json.loads(versions.read_text(VERSION_FILE.format(version)))


def save_table(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema.toDDL(), partition_column)
    table.replace(df)
    return table.read()
