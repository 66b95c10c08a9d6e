"""Base class for streaming jobs: input directory, checkpoints and query lifecycle."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import default_settings
from tallyhouse.sources.catalog import SCHEMAS, read_validated
from tallyhouse.sources.feeds import open_inbox, stage_deliveries
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.literal import literal_frame

log = logging.getLogger(__name__)

STREAM_SETTINGS = {
    # RocksDB keeps state off-heap and spills to disk; each batch uploads only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # HDFS and object stores already checksum files; Spark's checksums would double the file count.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Merge sessions within each partition before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Skip the extra no-data micro-batch that Spark runs to emit newly closed windows.
BACKLOG_SETTINGS = STREAM_SETTINGS | {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


def get_current_output_dir(spark: SparkSession, folder: str) -> str:
    """Return the current output directory of the job at `folder`, following any rebuilds."""
    while Folder(spark, folder).has("rebuilt"):
        folder = f"{folder}/rebuilt"
    return folder


class StreamJob(ABC):
    """A streaming job that stores its input, checkpoints and outputs under one directory.

    Move fully written Parquet files, or directories of them, into `inbox` in arrival-time order.
    A new instance on the same directory resumes from the existing checkpoints.
    """

    table = "activity"
    arrival = "logged_ts"
    # Columns to stage for a replay in addition to the ID and arrival time; None stages all.
    columns: tuple[str, ...] | None = None
    # Whether the job finalizes results as arrival time advances, and so requires ordered input.
    closes_the_past = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.inbox = open_inbox(spark, folder)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, which also names the checkpoint directory."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far. Call only between micro-batches."""

    def counts(self) -> Column:
        """Return a predicate matching the input rows that can affect the output."""
        return F.lit(True)

    def source(self) -> DataFrame:
        """Read the inbox as a stream with the table's declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.option("recursiveFileLookup", "true").parquet(self.inbox.path)

    def start(
        self, settings: Mapping[str, str] = STREAM_SETTINGS, **trigger: Any
    ) -> list[StreamingQuery]:
        """Start the queries with the given trigger, e.g. `processingTime="1 minute"`.

        `settings` are defaults; values already set on the session take precedence.
        """
        queries = []
        with default_settings(self.spark, settings), ExitStack() as on_failure:
            for name, writer in self.writers().items():
                query = writer.trigger(**trigger).start(
                    checkpointLocation=self.checkpoint(name)
                )
                on_failure.callback(query.stop)
                queries.append(query)
            on_failure.pop_all()
        return queries

    @contextmanager
    def running(self, **options: Any) -> Iterator[list[StreamingQuery]]:
        """Start the queries and stop them when the `with` block exits; see `start`."""
        queries = self.start(**options)
        try:
            yield queries
        finally:
            for query in queries:
                query.stop()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def staged(self, source_df: DataFrame) -> DataFrame:
        """Select the columns that the job reads."""
        if self.columns is None:
            return source_df
        return source_df.select(source_df.columns[0], self.arrival, *self.columns)

    def replay(self, data_dir: str) -> DataFrame:
        """Replay the source table through the job in arrival order and return the result.

        Replaying into the same directory resumes the previous run and picks up any new rows. If a
        new row matches `counts` and falls in an already finalized period, the whole table is
        reprocessed in the `rebuilt` subdirectory, which holds the outputs from then on. Use
        `get_current_output_dir` to locate them.
        """
        source_df = self.staged(read_validated(self.spark, data_dir, self.table))
        new_df, late_df = self.inbox.undelivered(
            source_df, source_df.columns[0], self.arrival
        )
        if self.closes_the_past and not late_df.filter(self.counts()).isEmpty():
            log.warning(
                "%s has gained older rows; using %s/rebuilt", self.table, self.folder
            )
            return type(self)(self.spark, f"{self.folder}/rebuilt").replay(data_dir)

        # Deduplicate while staging: the stream would shuffle all of an event's copies to one task.
        staging_dir = f"{self.folder}/staging"
        batches = stage_deliveries(
            new_df, self.arrival, staging_dir, drop_copies=self.closes_the_past
        )
        log.info(
            "replaying %d deliveries of %s into %s",
            len(batches),
            self.table,
            self.folder,
        )
        # Process the backlog in one run, with one micro-batch per staged batch. Then restart from
        # the checkpoints with the regular settings for the final batch.
        with self.running(
            settings=BACKLOG_SETTINGS, processingTime="0 seconds"
        ) as queries:
            for batch in batches[:-1]:
                self.inbox.deliver(batch)
                for query in queries:
                    query.processAllAvailable()
        self.inbox.deliver(*batches[-1:])
        self.catch_up()
        return self.result()

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for query `name`."""
        return f"{self.folder}/checkpoints/{name}"

    def file_sink(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends to the Parquet table `name` with exactly-once semantics."""
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def read_sink(self, name: str, schema: str) -> DataFrame:
        """Read the rows that query `name` has committed to its `file_sink`."""
        if not self.has_run(name):
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def has_run(self, name: str) -> bool:
        """Return whether the query has committed at least one micro-batch."""
        return bool(Folder(self.spark, f"{self.checkpoint(name)}/commits").names())
